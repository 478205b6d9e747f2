"""Event-time lateness, defined per ingestion micro-batch.

Bronze stamps every row of a micro-batch with one ``ingestion_time``, so the
stream's batches can be recovered from the data. Batch k (0-based, in
ingestion order) uses the cutoff

    cutoff(k) = max(event_time over batches 0 .. k-2) - lateness

which is the watermark Spark's stateful operators use for late rows: the one
computed before the previous batch. The first two batches have no cutoff.
Readings drop when ``event_time <= cutoff`` (deduplication) and windows stop
changing when ``window_end <= cutoff`` (aggregation).

Because the cutoff depends only on the batches and not on how they are grouped
into triggers, a stream, a restart and a batch backfill all give the same
answer. The per-batch summary holds one row per micro-batch, not per reading;
its prefix maximum is computed per day of ingestion, then over days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake import config


def batch_maxima(rows: DataFrame, counted: Column | None = None, batch_col: str = "ingestion_time") -> DataFrame:
    """One row per micro-batch: the greatest event time among its counted rows.

    Every batch appears, even one without a counted row (NULL maximum): it still
    moves the two-batch lag along.
    """
    t = F.col("event_time") if counted is None else F.when(counted, F.col("event_time"))
    return rows.groupBy(F.col(batch_col).alias("ingestion_time")).agg(F.max(t).alias("batch_max"))


def batch_cutoffs(maxima: DataFrame, lateness: str = config.LATENESS) -> DataFrame:
    """Index, running maximum and cutoff of every micro-batch in ``maxima``, which holds all from the first."""
    day = F.date_trunc("day", "ingestion_time")
    in_day = Window.partitionBy("_day").orderBy("ingestion_time")
    local = maxima.withColumn("_day", day).select(
        "ingestion_time",
        "_day",
        (F.row_number().over(in_day) - 1).alias("_local_index"),
        F.max("batch_max").over(in_day.rowsBetween(Window.unboundedPreceding, 0)).alias("_local_max"),
    )
    # One row per day of ingestion; the running totals over days are tiny.
    days = local.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"), F.max("_local_max").alias("_day_max"))
    over_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "_day",
        F.coalesce(F.sum("_n").over(over_days), F.lit(0)).alias("_offset"),
        F.max("_day_max").over(over_days).alias("_before_day"),
    )
    indexed = local.join(days, "_day").select(
        "ingestion_time",
        (F.col("_offset") + F.col("_local_index")).cast("bigint").alias("batch_index"),
        F.greatest("_before_day", "_local_max").alias("prefix_max"),
    )
    earlier = indexed.select((F.col("batch_index") + 2).alias("batch_index"), F.col("prefix_max").alias("_lagged"))
    with_cutoff = indexed.join(earlier, "batch_index", "left")
    return with_cutoff.select(
        "ingestion_time",
        "batch_index",
        "prefix_max",
        (F.col("_lagged") - F.expr(f"INTERVAL {lateness}")).alias("cutoff"),
    )


def attach_cutoffs(rows: DataFrame, cutoffs: DataFrame, batch_col: str = "ingestion_time") -> DataFrame:
    """Each row with its micro-batch's index and cutoff.

    The cutoff table has one row per micro-batch; adaptive execution broadcasts
    it when its measured size is under the broadcast threshold and shuffles
    otherwise.
    """
    c = cutoffs.select(F.col("ingestion_time").alias(batch_col), "batch_index", "cutoff")
    return rows.join(c, batch_col, "left")


def on_time_reading() -> Column:
    """Deduplication keeps a reading whose event time is after the cutoff."""
    return F.col("cutoff").isNull() | (F.col("event_time") > F.col("cutoff"))


def on_time_window() -> Column:
    """Aggregation keeps a reading whose window ends after the cutoff."""
    return F.col("cutoff").isNull() | (F.col("window_end") > F.col("cutoff"))


WINDOW_KEY = ["vehicle_id", "window_start", "window_end"]


def window_partials(kept: DataFrame) -> DataFrame:
    """Mergeable partial metrics per window and micro-batch: speed sum, highest
    temperature and row count. One map-side-combined aggregation."""
    return kept.groupBy(*WINDOW_KEY, "batch_index").agg(
        F.sum(F.col("speed_kmph").cast("double")).alias("speed_sum"),
        F.max(F.col("engine_temp_c").cast("double")).alias("temp_max"),
        F.count(F.lit(1)).alias("n"),
    )


def running_window_updates(partials: DataFrame) -> DataFrame:
    """Per micro-batch and window it touched: the window's metrics over its kept
    rows in all batches up to and including that one.

    The running totals are a window function partitioned by the gold key, so
    each window's history is processed on its own. Earlier totals may come as
    rows with index -1; they feed the totals but are not emitted.
    """
    w = Window.partitionBy(*WINDOW_KEY).orderBy("batch_index").rowsBetween(Window.unboundedPreceding, 0)
    running = partials.select(
        "batch_index", *WINDOW_KEY, F.sum("speed_sum").over(w).alias("speed_sum"),
        F.max("temp_max").over(w).alias("max_engine_temp"), F.sum("n").over(w).alias("event_count"),
    )
    return running.where("batch_index >= 0").withColumn("avg_speed", F.col("speed_sum") / F.col("event_count"))
