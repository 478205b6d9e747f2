"""Batch jobs that write tables: quarantines, silver, gold and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.cleanse import reject
from fleetlake.operators.enrich import with_event_date
from fleetlake.operators.ingest import to_bronze, unreadable_messages
from fleetlake.operators.upsert import fold_snapshot
from fleetlake.operators.windows import window_metrics
from fleetlake.plans.common import silver_from_bronze, tables, write_and_read
from fleetlake.schemas import SILVER_COLUMNS, WINDOW_METRICS_COLUMNS
from fleetlake.session import run_folder


def parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine messages whose body yields no field, keeping their raw bytes."""
    failed = unreadable_messages(tables(spark, root).read("telemetry_messages"))
    return write_and_read(failed, f"{run_folder(spark, 'parse_failures')}/quarantine")


def rejected_readings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every bronze row failing validation, with the first rule broken."""
    rejected = reject(tables(spark, root).read("bronze_readings"))
    return write_and_read(rejected, f"{run_folder(spark, 'rejected_readings')}/quarantine")


def silver_transform_batch(spark: SparkSession, root: str) -> DataFrame:
    """Build the silver table from all bronze rows in one batch run."""
    silver = silver_from_bronze(tables(spark, root).read("bronze_readings"))
    return write_and_read(silver, f"{run_folder(spark, 'silver_transform_batch')}/silver")


def silver_by_event_date(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite silver partitioned by the UTC date of event_time.

    A date-bounded read then lists and scans only its days' folders.
    """
    silver = with_event_date(tables(spark, root).read("silver_readings"))
    # Range-partition on (date, time): each task writes a contiguous slice, so a
    # date folder gets few files, and a busy date is split over many tasks
    # instead of landing in one.
    clustered = silver.repartitionByRange("event_date", "event_time")
    out = write_and_read(clustered, f"{run_folder(spark, 'silver_by_event_date')}/silver", ["event_date"])
    return out.select(*SILVER_COLUMNS, "event_date")


def write_gold_tables(metrics: DataFrame, folder: str) -> dict[str, str]:
    """Write the three single-metric gold tables from an all-metric result."""
    paths = {}
    for name, metric in (("speed", "avg_speed"), ("engine_temp", "max_engine_temp"), ("event_count", "event_count")):
        path = f"{folder}/gold_{name}_5min"
        metrics.select("vehicle_id", metric, "window_start", "window_end").write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def _gold_from_written_silver(spark: SparkSession, silver_path: str, folder: str) -> DataFrame:
    metrics = window_metrics(spark.read.parquet(silver_path))
    gold_path = f"{folder}/gold_window_metrics"
    metrics.write.mode("errorifexists").parquet(gold_path)
    written = spark.read.parquet(gold_path)
    write_gold_tables(written, folder)
    return written.select(*WINDOW_METRICS_COLUMNS)


def window_metrics_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Batch refresh from bronze: write silver, then the three gold tables."""
    folder = run_folder(spark, "window_metrics_from_bronze")
    silver = silver_from_bronze(tables(spark, root).read("bronze_readings"))
    silver.write.mode("errorifexists").parquet(f"{folder}/silver")
    return _gold_from_written_silver(spark, f"{folder}/silver", folder)


def end_to_end_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer from the retained messages in one batch."""
    folder = run_folder(spark, "end_to_end_batch")
    bronze = to_bronze(tables(spark, root).read("telemetry_messages"))
    bronze.write.mode("errorifexists").parquet(f"{folder}/bronze")
    silver = silver_from_bronze(spark.read.parquet(f"{folder}/bronze"))
    silver.write.mode("errorifexists").parquet(f"{folder}/silver")
    return _gold_from_written_silver(spark, f"{folder}/silver", folder)


def compact_gold_batches(spark: SparkSession, root: str) -> DataFrame:
    """Fold per-batch gold output into a new all-metric snapshot on top of the
    current gold tables, partitioned by the UTC date of window_start.

    The snapshot goes to a new folder and is published by replacing one view, so
    readers see the old or the new one.
    """
    t = tables(spark, root)
    snapshot = fold_snapshot(
        t.read("gold_speed_5min"),
        t.read("gold_engine_temp_5min"),
        t.read("gold_event_count_5min"),
        t.read("gold_window_batches"),
    ).withColumn("window_date", F.to_date("window_start"))
    path = f"{run_folder(spark, 'compact_gold_batches')}/snapshot"
    clustered = snapshot.repartitionByRange("window_date", "window_start", "vehicle_id")
    clustered.write.mode("errorifexists").partitionBy("window_date").parquet(path)
    publish_snapshot(spark, "default.vehicle_window_metrics_5min", path)
    return spark.table("default.vehicle_window_metrics_5min").select(*WINDOW_METRICS_COLUMNS)


def publish_snapshot(spark: SparkSession, name: str, path: str) -> None:
    """Let a view read a snapshot folder, in one statement."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

PARTITIONED_SILVER_SQL = "SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM silver_readings"

COMPACTED_SNAPSHOT_SQL = """
WITH k AS (
  SELECT vehicle_id, window_start, window_end FROM gold_speed_5min
  UNION SELECT vehicle_id, window_start, window_end FROM gold_engine_temp_5min
  UNION SELECT vehicle_id, window_start, window_end FROM gold_event_count_5min
  UNION SELECT vehicle_id, window_start, window_end FROM gold_window_batches),
b AS (SELECT vehicle_id, window_start, window_end, arg_max(avg_speed, batch_id) AS a,
        arg_max(max_engine_temp, batch_id) AS m, arg_max(event_count, batch_id) AS c
      FROM gold_window_batches GROUP BY vehicle_id, window_start, window_end)
SELECT k.vehicle_id, k.window_start, k.window_end,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.a ELSE s.avg_speed END AS avg_speed,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.m ELSE e.max_engine_temp END AS max_engine_temp,
  CASE WHEN b.vehicle_id IS NOT NULL THEN b.c ELSE n.event_count END AS event_count
FROM k
LEFT JOIN b USING (vehicle_id, window_start, window_end)
LEFT JOIN (SELECT DISTINCT * FROM gold_speed_5min) s USING (vehicle_id, window_start, window_end)
LEFT JOIN (SELECT DISTINCT * FROM gold_engine_temp_5min) e USING (vehicle_id, window_start, window_end)
LEFT JOIN (SELECT DISTINCT * FROM gold_event_count_5min) n USING (vehicle_id, window_start, window_end)
"""
