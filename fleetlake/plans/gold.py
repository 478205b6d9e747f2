"""Keeping the stored gold tables right: upserts, repair of late windows and audits."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.operators.upsert import replace_upsert
from fleetlake.operators.windows import METRIC_AGGREGATES, window_metrics, window_of
from fleetlake.plans.common import tables, write_and_read
from fleetlake.plans.reports import SILVER_WITH_CUTOFFS_SQL, WINDOW_METRICS_SQL, with_stored_cutoffs
from fleetlake.plans.serving import GOLD_TABLES
from fleetlake.schemas import METRIC_TYPES
from fleetlake.session import run_folder
from fleetlake.sources.dated_table import DatedTable, days_of, in_days

KEY = list(config.WINDOW_KEY)

# Averages that differ by less than this share are the same: sums depend on the order of rows.
TOLERANCE = 1e-9


def differ(a: Column, b: Column) -> Column:
    """Values that disagree: one is missing, or they are further apart than rounding explains."""
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & F.coalesce(apart, F.lit(True))


def maintained_table(spark: SparkSession, root: str, job: str, name: str) -> DatedTable:
    """A job's own gold table, begun with the one stored under ``root`` if there is one."""
    stored = tables(spark, root)
    table = DatedTable(spark, f"maintained.{job}_{name}_{zlib.crc32(stored.root.encode()):08x}", "window_start")
    if not table.exists() and stored.read_if_present(name) is not None:
        table.create_over(stored.path(name), stored.schema(name).fieldNames())
    return table


def merge_windows(table: DatedTable, changes: DataFrame, metric: str) -> None:
    """Give the windows in ``changes`` (with batch_id) their latest values, and insert new ones.

    Only days in which a value really changes are written, so merging twice changes nothing.
    """
    spark = table.spark
    latest = write_and_read(replace_upsert(None, changes, metric), f"{run_folder(spark, 'merge')}/latest")
    days = days_of(latest, "window_start")
    target = None
    if table.exists():
        old = table.rows().where(in_days(days)).select(*KEY, F.col(metric).alias("old"))
        days = days_of(latest.join(old, KEY, "left").where(differ(F.col(metric), F.col("old"))), "window_start")
        target = table.rows().where(in_days(days))
    touched = latest.where(F.unix_date(F.to_date("window_start")).isin(days)).withColumn("batch_id", F.lit(0))
    table.replace_days(replace_upsert(target, touched, metric), days)


def _upsert(spark: SparkSession, root: str, name: str, metric: str) -> DataFrame:
    table = maintained_table(spark, root, "upsert", name)
    merge_windows(table, tables(spark, root).read("gold_window_batches"), metric)
    if not table.exists():
        return tables(spark, root).empty(name)
    return table.rows().drop("day")


def upsert_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Merge per-batch speed windows into the gold speed table."""
    return _upsert(spark, root, "gold_speed_5min", "avg_speed")


def upsert_max_engine_temp(spark: SparkSession, root: str) -> DataFrame:
    """Merge per-batch temperature windows into the gold temperature table."""
    return _upsert(spark, root, "gold_engine_temp_5min", "max_engine_temp")


def upsert_event_count(spark: SparkSession, root: str) -> DataFrame:
    """Merge per-batch count windows into the gold count table."""
    return _upsert(spark, root, "gold_event_count_5min", "event_count")


def matched_by_window(parts: dict[str, DataFrame]) -> DataFrame:
    """One row per window of any part, with each part's value or NULL: one shuffle, no join.

    ``parts`` maps a new column name to a table of KEY and ``value``, at most one row per window.
    """
    rows = None
    for name, part in parts.items():
        named = part.select(*KEY, F.col("value").alias(name))
        rows = named if rows is None else rows.unionByName(named, allowMissingColumns=True)
    return rows.groupBy(*KEY).agg(*[F.max(name).alias(name) for name in parts])


def windows_with_late_readings(silver: DataFrame) -> DataFrame:
    """Metrics over all readings of every window from which the gold stream dropped some as late."""
    late = F.col("cutoff").isNotNull() & (window_of()["end"] <= F.col("cutoff"))
    read = silver.select("vehicle_id", "event_time", "speed_kmph", "engine_temp_c", "ingestion_time")
    windows = with_stored_cutoffs(read).groupBy("vehicle_id", window_of().alias("window")).agg(
        *[METRIC_AGGREGATES[m]().alias(m) for m in METRIC_TYPES], F.bool_or(late).alias("late")
    )
    return windows.where("late").select("vehicle_id", "window.start", "window.end", *METRIC_TYPES).toDF(*KEY, *METRIC_TYPES)


def gold_late_repair(spark: SparkSession, root: str) -> DataFrame:
    """Fold readings that came too late for the gold stream into the three gold tables.

    Only windows with such a reading change. Returns every window of the tables after
    the repair, and whether it was repaired.
    """
    found = windows_with_late_readings(tables(spark, root).read("silver_readings"))
    repaired = write_and_read(found, f"{run_folder(spark, 'gold_late_repair')}/windows")
    parts = {}
    for kind, name in GOLD_TABLES.items():
        metric = config.METRIC_COLUMNS[kind]
        table = maintained_table(spark, root, "late_repair", name)
        merge_windows(table, repaired.withColumn("batch_id", F.lit(0)), metric)
        if table.exists():
            parts[metric] = table.rows().withColumnRenamed(metric, "value")
    parts["repaired"] = repaired.withColumn("value", F.lit(True))
    windows = matched_by_window(parts)
    metrics = [(F.col(m) if m in parts else F.lit(None)).cast(t).alias(m) for m, t in METRIC_TYPES.items()]
    return windows.select(*KEY, *metrics, F.coalesce("repaired", F.lit(False)).alias("repaired"))


def disagreeing_windows(silver: DataFrame, gold: dict[str, DataFrame]) -> DataFrame:
    """Windows in which a stored metric differs from the silver readings, or one side lacks it.

    ``gold`` maps each metric to its table.
    """
    metrics = window_metrics(silver)
    parts = {f"gold_{m}": table.withColumnRenamed(m, "value") for m, table in gold.items()}
    computed = metrics.select(*KEY, *[F.col(m).alias(f"silver_{m}") for m in METRIC_TYPES])
    sides = [f"{side}_{m}" for m in METRIC_TYPES for side in ("silver", "gold")]
    stored = matched_by_window(parts)
    both = computed.unionByName(stored, allowMissingColumns=True).groupBy(*KEY).agg(*[F.max(c).alias(c) for c in sides])
    wrong = F.lit(False)
    for m in METRIC_TYPES:
        a, b = F.col(f"silver_{m}"), F.col(f"gold_{m}")
        wrong = wrong | (differ(a, b) if m == "avg_speed" else ~a.eqNullSafe(b))
    return both.where(wrong)


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every window whose stored metrics disagree with silver. Empty if the gold tables are complete."""
    stored = tables(spark, root)
    gold = {config.METRIC_COLUMNS[kind]: stored.read(name) for kind, name in GOLD_TABLES.items()}
    return disagreeing_windows(stored.read("silver_readings"), gold)


# Reference SQL (DuckDB dialect) stating what the jobs above return.


def _upsert_sql(target: str, metric: str) -> str:
    return f"""
WITH src AS (SELECT vehicle_id, window_start, window_end, arg_max({metric}, batch_id) AS v
             FROM gold_window_batches GROUP BY vehicle_id, window_start, window_end)
SELECT coalesce(s.vehicle_id, t.vehicle_id) AS vehicle_id,
  CASE WHEN s.vehicle_id IS NOT NULL THEN s.v ELSE t.{metric} END AS {metric},
  coalesce(s.window_start, t.window_start) AS window_start, coalesce(s.window_end, t.window_end) AS window_end
FROM {target} t FULL OUTER JOIN src s
  ON t.vehicle_id = s.vehicle_id AND t.window_start = s.window_start AND t.window_end = s.window_end
"""


UPSERT_AVG_SPEED_SQL = _upsert_sql("gold_speed_5min", "avg_speed")
UPSERT_MAX_ENGINE_TEMP_SQL = _upsert_sql("gold_engine_temp_5min", "max_engine_temp")
UPSERT_EVENT_COUNT_SQL = _upsert_sql("gold_event_count_5min", "event_count")

_STORED_WINDOWS_SQL = """
SELECT vehicle_id, window_start, window_end, avg_speed, max_engine_temp, event_count
FROM (SELECT DISTINCT * FROM gold_speed_5min)
  FULL JOIN (SELECT DISTINCT * FROM gold_engine_temp_5min) USING (vehicle_id, window_start, window_end)
  FULL JOIN (SELECT DISTINCT * FROM gold_event_count_5min) USING (vehicle_id, window_start, window_end)
"""

LATE_REPAIR_SQL = f"""
WITH late AS (SELECT DISTINCT vehicle_id, window_start, window_end FROM ({SILVER_WITH_CUTOFFS_SQL}) WHERE window_end <= cutoff),
fixed AS (SELECT * FROM ({WINDOW_METRICS_SQL}) SEMI JOIN late USING (vehicle_id, window_start, window_end))
SELECT *, true AS repaired FROM fixed
UNION ALL SELECT *, false FROM ({_STORED_WINDOWS_SQL}) ANTI JOIN late USING (vehicle_id, window_start, window_end)
"""

RECONCILIATION_SQL = f"""
SELECT vehicle_id, window_start, window_end, s.avg_speed AS silver_avg_speed, g.avg_speed AS gold_avg_speed,
  s.max_engine_temp AS silver_max_engine_temp, g.max_engine_temp AS gold_max_engine_temp,
  s.event_count AS silver_event_count, g.event_count AS gold_event_count
FROM ({WINDOW_METRICS_SQL}) s FULL JOIN ({_STORED_WINDOWS_SQL}) g USING (vehicle_id, window_start, window_end)
WHERE s.event_count IS DISTINCT FROM g.event_count OR s.max_engine_temp IS DISTINCT FROM g.max_engine_temp
  OR coalesce(abs(s.avg_speed - g.avg_speed) > 1e-9 * abs(s.avg_speed), (s.avg_speed IS NULL) <> (g.avg_speed IS NULL))
"""
