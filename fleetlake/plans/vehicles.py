"""Per-vehicle reports for fleet operations."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.derive import vehicle_key
from fleetlake.functions.rules import valid_predicate
from fleetlake.operators.activity import SUMMARY, activity_by_period, hourly_summaries, merged
from fleetlake.operators.lateness import on_time_reading
from fleetlake.plans.common import tables, write_and_read
from fleetlake.plans.movement import VEHICLE_KEY_SQL
from fleetlake.plans.reports import _VALID, SILVER_WITH_CUTOFFS_SQL, late_readings_report, with_stored_cutoffs
from fleetlake.session import run_folder
from fleetlake.sources.dated_table import DatedTable, days_of, in_days

WINDOW_MINUTES = 5
WINDOWS_PER_HOUR = 60 // WINDOW_MINUTES


def _longest_run(bits: Column) -> Column:
    """Length of the longest run of set bits among the windows of an hour."""

    def run_of(length: int) -> Column:
        return reduce(Column.bitwiseAND, [F.shiftright(bits, k) for k in range(length)])

    return reduce(Column.__add__, [(run_of(n) != 0).cast("bigint") for n in range(1, WINDOWS_PER_HOUR + 1)])


def hot_engine_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a hot engine per vehicle and hour, and the longest unbroken hot time.

    Each 5-minute window of the hour is one bit, set by any hot reading, so a
    single aggregation gives both figures.
    """
    hot = tables(spark, root).read("silver_readings").where("is_engine_hot")
    window_bit = F.expr(f"shiftleft(1, CAST(floor(minute(event_time) / {WINDOW_MINUTES}) AS INT))")
    hours = hot.groupBy("vehicle_id", F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("hot_readings"), F.bit_or(window_bit).alias("windows")
    )
    return hours.select("vehicle_id", "hour_start", "hot_readings", (WINDOW_MINUTES * _longest_run(F.col("windows"))).alias("longest_hot_minutes"))


def lateness_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    """Readings dropped as late per vehicle and day of ingestion, by silver and by gold.

    A vehicle that leads this list has a clock that lags, or a poor connection.
    """
    bronze = tables(spark, root).read("bronze_readings").select("vehicle_id", "event_time", "speed_kmph", "engine_temp_c", "ingestion_time")
    late_for_silver = with_stored_cutoffs(bronze, counted=valid_predicate()).where(valid_predicate() & ~on_time_reading())
    dropped = late_for_silver.select("vehicle_id", "ingestion_time", F.lit(1).alias("silver"), F.lit(0).alias("gold")).union(
        late_readings_report(spark, root).select("vehicle_id", "ingestion_time", F.lit(0), F.lit(1))
    )
    return dropped.groupBy("vehicle_id", F.to_date("ingestion_time").alias("day")).agg(
        F.sum("silver").alias("silver_dropped"), F.sum("gold").alias("gold_dropped")
    )


def vehicle_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The three gold tables rolled up per vehicle and day, with speed averaged over readings.

    Speed counts where a window has both a mean and a count; the other figures
    need their own table only.
    """
    gold = tables(spark, root)
    window = ["vehicle_id", "window_start", "window_end"]
    speed, temperature, count = (gold.read(t) for t in ("gold_speed_5min", "gold_engine_temp_5min", "gold_event_count_5min"))
    windows = (
        speed.unionByName(temperature, allowMissingColumns=True).unionByName(count, allowMissingColumns=True)
        .groupBy(*window).agg(*[F.max(m).alias(m) for m in ("avg_speed", "max_engine_temp", "event_count")])
    )
    weight = F.when(F.col("avg_speed").isNotNull(), F.col("event_count"))
    return windows.groupBy("vehicle_id", F.to_date("window_start").alias("day")).agg(
        F.try_divide(F.sum(F.col("avg_speed") * weight), F.sum(weight)).alias("avg_speed"),
        F.max("max_engine_temp").alias("max_engine_temp"),
        F.sum("event_count").alias("event_count"),
        F.count_distinct("window_start", "window_end").alias("active_windows"),
    )


def add_activity(table: DatedTable, readings: DataFrame) -> None:
    """Add readings to the stored hourly summaries; earlier readings are not needed again."""
    new = write_and_read(hourly_summaries(readings), f"{run_folder(table.spark, 'activity')}/hours")
    days = days_of(new, "hour")
    if table.exists():
        new = merged(new.unionByName(table.rows().where(in_days(days)).select(*SUMMARY)), "hour")
    table.replace_days(new, days)


def fleet_activity_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Active vehicles and typical speeds per day and week, answered from stored hourly summaries."""
    readings = tables(spark, root).read("silver_readings")
    table = DatedTable(spark, f"maintained.activity_{uuid.uuid4().hex[:12]}", "hour")
    add_activity(table, readings)
    stored = table.rows() if table.exists() else hourly_summaries(readings)
    return activity_by_period(stored)


def vehicle_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write the vehicle dimension: every spelling of a vehicle id with the key of its vehicle.

    The figures cover all spellings of the vehicle. Readings are summed up per spelling
    before spellings meet.
    """
    silver = tables(spark, root).read("silver_readings")
    spellings = silver.groupBy("vehicle_id").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"))
    together = Window.partitionBy("vehicle_key")
    dimension = spellings.withColumn("vehicle_key", vehicle_key()).select(
        "vehicle_id", "vehicle_key", F.min("first").over(together).alias("first_seen"),
        F.max("last").over(together).alias("last_seen"), F.sum("n").over(together).alias("reading_count"),
    )
    return write_and_read(dimension, f"{run_folder(spark, 'vehicle_dimension')}/vehicles")


# Reference SQL (DuckDB dialect) of the reports above, used by the test suite.

HOT_ENGINE_MINUTES_SQL = """
WITH hot AS (
  SELECT vehicle_id, date_trunc('hour', event_time) AS hour_start,
    time_bucket(INTERVAL 5 MINUTE, event_time) AS w, count(*) AS n
  FROM silver_readings WHERE is_engine_hot GROUP BY ALL),
runs AS (
  SELECT *, w - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY vehicle_id, hour_start ORDER BY w) AS run FROM hot),
lengths AS (SELECT vehicle_id, hour_start, run, sum(n) AS n, count(*) AS windows FROM runs GROUP BY ALL)
SELECT vehicle_id, hour_start, CAST(sum(n) AS BIGINT) AS hot_readings, 5 * max(windows) AS longest_hot_minutes
FROM lengths GROUP BY ALL
"""

LATENESS_BY_VEHICLE_SQL = f"""
WITH cutoffs AS (
  SELECT ingestion_time, max(batch_max) OVER (ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
    - INTERVAL 10 MINUTE AS cutoff
  FROM (SELECT ingestion_time, max(event_time) FILTER (WHERE {_VALID}) AS batch_max FROM bronze_readings GROUP BY 1)),
dropped AS (
  SELECT vehicle_id, ingestion_time, 1 AS silver, 0 AS gold
  FROM bronze_readings JOIN cutoffs USING (ingestion_time) WHERE {_VALID} AND event_time <= cutoff
  UNION ALL SELECT vehicle_id, ingestion_time, 0, 1 FROM ({SILVER_WITH_CUTOFFS_SQL}) WHERE window_end <= cutoff)
SELECT vehicle_id, CAST(ingestion_time AS DATE) AS day, CAST(sum(silver) AS BIGINT) AS silver_dropped,
  CAST(sum(gold) AS BIGINT) AS gold_dropped
FROM dropped GROUP BY ALL
"""

VEHICLE_DAILY_SUMMARY_SQL = """
SELECT vehicle_id, CAST(window_start AS DATE) AS day,
  sum(avg_speed * event_count) / sum(event_count) FILTER (WHERE avg_speed IS NOT NULL) AS avg_speed,
  max(max_engine_temp) AS max_engine_temp, CAST(sum(event_count) AS BIGINT) AS event_count, count(*) AS active_windows
FROM gold_speed_5min FULL JOIN gold_engine_temp_5min USING (vehicle_id, window_start, window_end)
  FULL JOIN gold_event_count_5min USING (vehicle_id, window_start, window_end)
GROUP BY ALL
"""

VEHICLE_DIMENSION_SQL = f"""
WITH spellings AS (
  SELECT vehicle_id, {VEHICLE_KEY_SQL} AS vehicle_key, min(event_time) AS a, max(event_time) AS b, count(*) AS n
  FROM silver_readings GROUP BY vehicle_id)
SELECT vehicle_id, vehicle_key, min(a) OVER w AS first_seen, max(b) OVER w AS last_seen, CAST(sum(n) OVER w AS BIGINT) AS reading_count
FROM spellings WINDOW w AS (PARTITION BY vehicle_key)
"""
