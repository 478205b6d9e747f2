"""Validation rules of the curated layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake import config


# Why a reading may be rejected, in the order in which the rules apply.
REJECTION_REASONS = ("missing_field", "speed_out_of_range", "temperature_out_of_range")


def has_required_fields(fields=config.REQUIRED_FIELDS) -> Column:
    """All required fields present."""
    cond = F.lit(True)
    for name in fields:
        cond = cond & F.col(name).isNotNull()
    return cond


def speed_in_range(
    col: str = "speed_kmph",
    low_exclusive: float = config.SPEED_MIN_EXCLUSIVE,
    high_inclusive: float = config.SPEED_MAX_INCLUSIVE,
) -> Column:
    """Speed in (low, high]; speed 0, a parked vehicle, fails."""
    c = F.col(col).cast("double")
    return (c > F.lit(low_exclusive)) & (c <= F.lit(high_inclusive))


def temperature_in_range(
    col: str = "engine_temp_c",
    low: float = config.TEMP_MIN_INCLUSIVE,
    high: float = config.TEMP_MAX_INCLUSIVE,
) -> Column:
    """Engine temperature in [low, high]."""
    return F.col(col).cast("double").between(F.lit(low), F.lit(high))


def valid_predicate() -> Column:
    """All rules as one conjunction of plain comparisons, which Parquet scans can push down.
    NULL for some rows with a missing field; a filter drops those like false."""
    return has_required_fields() & speed_in_range() & temperature_in_range()


def rejection_reason() -> Column:
    """First rule a reading breaks, or NULL when it passes all of them."""
    missing, speed, temperature = REJECTION_REASONS
    return F.when(~has_required_fields(), missing).when(~speed_in_range(), speed).when(~temperature_in_range(), temperature)
