"""Tumbling event-time windows per vehicle and their metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake import config

# Aggregate of each metric over a window's readings.
METRIC_AGGREGATES = {
    "avg_speed": lambda: F.avg(F.col("speed_kmph").cast("double")),
    "max_engine_temp": lambda: F.max(F.col("engine_temp_c").cast("double")),
    "event_count": lambda: F.count(F.lit(1)),
}
ALL_METRICS = ("avg_speed", "max_engine_temp", "event_count")


def window_of(col: str = "event_time", duration: str = config.WINDOW_DURATION) -> Column:
    """Epoch-aligned, half-open [start, start + duration) window of a timestamp."""
    return F.window(F.col(col).cast("timestamp"), duration)


def window_metrics(
    readings: DataFrame,
    metrics: tuple[str, ...] = ALL_METRICS,
    duration: str = config.WINDOW_DURATION,
    columns_first: bool = True,
) -> DataFrame:
    """Metrics per vehicle and window, all from one aggregation over one scan.

    A window with no reading has no row. Partial aggregates are combined on the
    map side, so even a vehicle sending a large share of all readings only ships
    one partial row per window and task.
    """
    grouped = readings.groupBy(window_of("event_time", duration).alias("window"), F.col("vehicle_id"))
    agg = grouped.agg(*[METRIC_AGGREGATES[m]().alias(m) for m in metrics])
    bounds = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
    if columns_first:
        return agg.select("vehicle_id", *bounds, *metrics)
    return agg.select("vehicle_id", *metrics, *bounds)


def single_metric(readings: DataFrame, metric: str, duration: str = config.WINDOW_DURATION) -> DataFrame:
    """One gold table's rows: (vehicle_id, metric, window_start, window_end)."""
    return window_metrics(readings, (metric,), duration, columns_first=False)
