"""Shared building blocks of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators.cleanse import keep_earliest, validate
from fleetlake.operators.enrich import to_silver
from fleetlake.session import ensure_utc
from fleetlake.sources.tables import TableRoot


def tables(spark: SparkSession, root: str) -> TableRoot:
    ensure_utc(spark)
    return TableRoot(spark, root)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Validate, keep the earliest-ingested valid row per reading key, derive.

    Filters run first, so an invalid row never hides a valid twin.
    """
    return to_silver(keep_earliest(validate(bronze)))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new table and return a scan of what was written."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
