"""Validation and deduplication of bronze readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.functions.rules import (
    has_required_fields,
    rejection_reason,
    speed_in_range,
    temperature_in_range,
    valid_predicate,
)

# Columns that order duplicates after the ingestion clock, so the surviving row
# of a key is the same on every run of the same input.
TIE_BREAK = ("producer_id", "speed_kmph", "engine_temp_c", "fuel_level_pct", "latitude", "longitude")


def widen(df: DataFrame) -> DataFrame:
    """Speed and temperature as doubles, the curated layer's type."""
    return df.withColumns(
        {
            "speed_kmph": F.col("speed_kmph").cast("double"),
            "engine_temp_c": F.col("engine_temp_c").cast("double"),
        }
    )


def validate(bronze: DataFrame) -> DataFrame:
    """Bronze rows passing the required-field and range rules, widened; repeats kept.

    The rules are plain predicates, so on a Parquet scan they become pushed filters.
    """
    return widen(bronze.where(valid_predicate()))


def reject(bronze: DataFrame) -> DataFrame:
    """Bronze rows failing a rule, unchanged, with the first rule each breaks."""
    return bronze.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def keep_earliest(df: DataFrame, keys=config.READING_KEY, order: str = "ingestion_time") -> DataFrame:
    """One row per key: the one with the earliest ``order`` value.

    Ties are broken on the payload columns, so reruns keep the same row.
    ``row_number() == 1`` lets Spark insert a partial group limit ahead of the
    shuffle, so repeated keys are thinned on the map side.
    """
    ordering = [F.col(order).asc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def stage_counts(bronze: DataFrame) -> DataFrame:
    """Rows of bronze left after each silver stage, from one scan."""
    required = has_required_fields()
    speed = required & speed_in_range()
    temperature = speed & temperature_in_range()
    key_if_valid = [F.when(temperature, F.col(c)) for c in config.READING_KEY]
    both = bronze.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count(F.when(required, 1)).alias("required_fields"),
        F.count(F.when(speed, 1)).alias("speed_range"),
        F.count(F.when(temperature, 1)).alias("temperature_range"),
        # Distinct over (vehicle_id, event_time) of valid rows only: both are NULL otherwise.
        F.count_distinct(*key_if_valid).alias("deduplicated"),
    )
    stages = ["bronze", "required_fields", "speed_range", "temperature_range", "deduplicated"]
    return both.unpivot([], stages, "stage", "row_count").select(
        F.col("stage"), F.col("row_count").cast("bigint").alias("row_count")
    )
