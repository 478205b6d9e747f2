"""Keyed replace-upserts of gold windows, merge-on-read resolution and compaction.

Gold values are running totals, so an upsert replaces a window's metric rather
than adding to it, and replaying a batch is harmless. Every operator here is a
union followed by one keyed aggregation: one shuffle, hash-aggregated with
fixed-width buffers, no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.schemas import METRIC_TYPES

KEY = list(config.WINDOW_KEY)


def latest_per_window(batches: DataFrame, metrics=("avg_speed", "max_engine_temp", "event_count")) -> DataFrame:
    """Current value of each window in per-batch output: its row with the greatest
    batch_id. Replayed rows of one batch are identical, so ties are harmless;
    earlier batches are ignored even when their values are larger."""
    return batches.groupBy(*KEY).agg(
        *[F.max_by(F.col(m), F.col("batch_id")).alias(m) for m in metrics]
    ).select(*KEY, *metrics)


def replace_upsert(target: DataFrame | None, source: DataFrame, metric: str) -> DataFrame:
    """Merge per-batch source rows into a single-metric target table.

    Source rows are applied in ascending batch_id: a window present in the
    source takes the value of its latest batch, even a lower one; other target
    windows are kept as they are; new windows are inserted. Nothing is summed
    or deleted. With no target, the result is the source alone.
    """
    src = source.select(*KEY, F.col("batch_id").cast("bigint").alias("batch_id"), F.col(metric))
    if target is None:
        merged = src.groupBy(*KEY).agg(F.max_by(metric, "batch_id").alias(metric))
        return merged.select("vehicle_id", metric, "window_start", "window_end")
    tgt = target.select(*KEY, F.lit(None).cast("bigint").alias("batch_id"), F.col(metric))
    both = src.withColumn("_from_source", F.lit(True)).unionByName(tgt.withColumn("_from_source", F.lit(False)))
    merged = both.groupBy(*KEY).agg(
        F.max_by(F.when(F.col("_from_source"), F.col(metric)), F.col("batch_id")).alias("_new"),
        F.max(F.col("_from_source")).alias("_matched"),
        F.max(F.when(~F.col("_from_source"), F.col(metric))).alias("_old"),
    )
    value = F.when(F.col("_matched"), F.col("_new")).otherwise(F.col("_old")).cast(METRIC_TYPES[metric])
    return merged.select("vehicle_id", value.alias(metric), "window_start", "window_end")


def fold_snapshot(
    speed: DataFrame | None,
    engine_temp: DataFrame | None,
    event_count: DataFrame | None,
    batches: DataFrame,
) -> DataFrame:
    """A new all-metric snapshot: per-batch output folded on top of the current
    single-metric gold tables.

    A window found in the batches takes all three metrics from its latest batch.
    Otherwise each metric comes from its own table, NULL where that table lacks
    the window.
    """
    parts = [
        batches.select(
            *KEY,
            F.col("batch_id").cast("bigint").alias("batch_id"),
            "avg_speed",
            "max_engine_temp",
            F.col("event_count").cast("bigint").alias("event_count"),
        )
    ]
    for table, metric in ((speed, "avg_speed"), (engine_temp, "max_engine_temp"), (event_count, "event_count")):
        if table is None:
            continue
        cols = {m: F.lit(None).cast(METRIC_TYPES[m]) for m in METRIC_TYPES}
        cols[metric] = F.col(metric).cast(METRIC_TYPES[metric])
        parts.append(
            table.select(*KEY, F.lit(None).cast("bigint").alias("batch_id"), *[cols[m].alias(m) for m in METRIC_TYPES])
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    from_batch = F.col("batch_id").isNotNull()
    merged = union.groupBy(*KEY).agg(
        F.max("batch_id").alias("_latest"),
        *[F.max_by(F.col(m), F.col("batch_id")).alias(f"_b_{m}") for m in METRIC_TYPES],
        *[F.max(F.when(~from_batch, F.col(m))).alias(f"_t_{m}") for m in METRIC_TYPES],
    )
    has_batch = F.col("_latest").isNotNull()
    return merged.select(
        *KEY,
        *[F.when(has_batch, F.col(f"_b_{m}")).otherwise(F.col(f"_t_{m}")).alias(m) for m in METRIC_TYPES],
    )
