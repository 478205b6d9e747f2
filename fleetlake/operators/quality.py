"""Data-quality reports over bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import config

# Columns whose disagreement marks a repeated reading as conflicting.
COMPARED = ("producer_id", "speed_kmph", "engine_temp_c", "fuel_level_pct", "latitude", "longitude")


def _not_all_equal(col: str) -> F.Column:
    """Within a group: values differ, where NULL equals NULL and NaN equals NaN.

    Mixed NULL and non-NULL differ; otherwise the extremes differ. Spark orders
    NaN above every number and compares NaN equal to NaN, so min/max handle it.
    """
    c = F.col(col)
    non_null = F.count(c)
    mixed_null = (non_null > 0) & (non_null < F.count(F.lit(1)))
    return mixed_null | F.coalesce(F.min(c) != F.max(c), F.lit(False))


def duplicate_readings(valid: DataFrame) -> DataFrame:
    """Keys held by two or more valid rows: how often each arrives, in how many
    micro-batches, and whether the copies disagree."""
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | _not_all_equal(c)
    grouped = valid.groupBy(*config.READING_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("ingestion_time").alias("batches"),
        differs.alias("differing"),
    )
    return grouped.where(F.col("row_count") >= 2).select(
        "vehicle_id", "event_time", "row_count", F.col("batches").cast("bigint").alias("batches"), "differing"
    )


def geo_flagged(silver: DataFrame) -> DataFrame:
    """Curated readings whose coordinates are flagged invalid or unknown."""
    return silver.where(~F.coalesce(F.col("is_geo_valid"), F.lit(False))).select(
        "vehicle_id", "event_time", "latitude", "longitude", "is_geo_valid"
    )


def delay_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC hour of ingestion: exact row count and approximate p50, p95, p99
    of ``ingestion_delay_sec``.

    ``percentile_approx`` keeps a bounded sketch per group, so a busy hour costs
    no more memory than a quiet one; its rank error is at most 1/accuracy.
    """
    q = F.percentile_approx("ingestion_delay_sec", [0.5, 0.95, 0.99], accuracy)
    agg = silver.groupBy(F.date_trunc("hour", "ingestion_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("row_count"), q.alias("q")
    )
    return agg.select(
        "hour_start",
        "row_count",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p95"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
