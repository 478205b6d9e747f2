"""The streaming jobs over a table root, run until the backlog is drained.

Each job reads its input table as a stream, keeps a checkpoint in a new run
folder and returns a scan of the table it maintains. Deployed, the same
functions run with a processing-time trigger instead of available-now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.operators.windows import window_metrics
from fleetlake.plans.serving import publish_store, reported_metrics
from fleetlake.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, WINDOW_METRICS_COLUMNS
from fleetlake.session import ensure_utc, run_folder
from fleetlake.sources.gold_store import GoldStore
from fleetlake.sources.tables import TableRoot
from fleetlake.streaming.increments import GoldIncrement, SilverIncrement, over_finished_silver
from fleetlake.streaming.runner import (
    await_drained,
    read_stream_folder,
    start_bronze,
    start_foreach,
)

# Name under which the silver stream reports its progress.
SILVER_QUERY_NAME = "silver_vehicle_stream"

_TRIGGER = "CAST(_metadata.file_name AS BIGINT)"


class Layout:
    """Where one run of the pipeline keeps its tables, state and checkpoints."""

    def __init__(self, folder: str):
        self.folder = folder
        self.bronze = f"{folder}/bronze"
        self.silver = f"{folder}/silver"
        self.gold = f"{folder}/gold"

    def checkpoint(self, stage: str) -> str:
        return f"{self.folder}/_checkpoints/{stage}"

    def seen(self, stage: str) -> str:
        """The table of ingestion batches that a stage has seen."""
        return f"{self.folder}/seen_by_{stage}"


def _root(spark: SparkSession, root: str) -> TableRoot:
    ensure_utc(spark)
    return TableRoot(spark, root)


def run_bronze(spark: SparkSession, messages: DataFrame, layout: Layout) -> None:
    await_drained(start_bronze(messages, layout.bronze, layout.checkpoint("bronze"), query_name=None))


def run_silver(spark: SparkSession, bronze: DataFrame, layout: Layout, max_ahead: str | None = None, after_write=None, metrics_path: str | None = None) -> None:
    handler = SilverIncrement(layout.silver, layout.seen("silver"), config.LATENESS, max_ahead, after_write, metrics_path)
    await_drained(start_foreach(bronze, handler, layout.checkpoint("silver"), query_name=SILVER_QUERY_NAME))


def run_gold(spark: SparkSession, readings: DataFrame, layout: Layout, from_bronze: bool = False, after_write=None) -> None:
    handler = GoldIncrement(layout.gold, layout.seen("gold"), from_bronze=from_bronze, after_write=after_write)
    await_drained(start_foreach(readings, handler, layout.checkpoint("gold")))


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(layout.bronze)


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver rows of all finished triggers."""
    last = spark.read.text(finished_triggers(layout)).agg(F.expr(f"max({_TRIGGER})")).first()[0]
    return spark.read.parquet(layout.silver).where(F.col("silver_batch") <= F.lit(last)).select(*SILVER_COLUMNS)


def finished_triggers(layout: Layout) -> str:
    """The files in which Spark's checkpoint of the silver stream notes each finished trigger.

    As a pattern, because the folder appears with the first of them.
    """
    return f"{layout.checkpoint('silver')}/commits/[0-9]*"


def finished_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The silver stream's triggers as a stream, each once it is finished."""
    return spark.readStream.text(finished_triggers(layout)).selectExpr(f"{_TRIGGER} AS silver_batch")


def run_gold_behind_silver(spark: SparkSession, layout: Layout) -> None:
    """Gold from what the silver stream of the same layout has finished."""
    handler = over_finished_silver(GoldIncrement(layout.gold, layout.seen("gold")), layout.silver)
    await_drained(start_foreach(finished_silver(spark, layout), handler, layout.checkpoint("gold")))


# --- bronze ------------------------------------------------------------------


def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message table into bronze: every message parsed and stamped."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "bronze_ingest_stream"))
    run_bronze(spark, t.read_stream("telemetry_messages"), layout)
    return read_bronze(spark, layout)


def bronze_ingest_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole message backlog into bronze and stop; a rerun adds nothing."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "bronze_ingest_backfill"))
    run_bronze(spark, t.read_stream("telemetry_messages"), layout)
    # Same checkpoint, no new messages: the second run finds nothing to do.
    run_bronze(spark, t.read_stream("telemetry_messages"), layout)
    return read_bronze(spark, layout)


# --- silver ------------------------------------------------------------------


def silver_transform_stream(spark: SparkSession, root: str) -> DataFrame:
    """Clean the bronze stream into silver under the 10-minute lateness rule."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "silver_transform_stream"))
    run_silver(spark, t.read_stream("bronze_readings"), layout)
    return read_silver(spark, layout)


def future_skew_guard(spark: SparkSession, root: str) -> DataFrame:
    """Silver stream that first removes readings stamped more than 10 minutes
    after their own ingestion, so they cannot push the cutoff past everyone's data."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "future_skew_guard"))
    run_silver(spark, t.read_stream("bronze_readings"), layout, max_ahead=config.MAX_AHEAD)
    return read_silver(spark, layout)


def stream_quality_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch of the silver stream: rows read, rejected under each rule, late, repeated and kept."""
    t = _root(spark, root)
    folder = run_folder(spark, "stream_quality_metrics")
    run_silver(spark, t.read_stream("bronze_readings"), Layout(folder), metrics_path=f"{folder}/metrics")
    return spark.read.parquet(f"{folder}/metrics").drop("trigger")


# --- gold --------------------------------------------------------------------


def _gold_from_silver(spark: SparkSession, root: str, job: str) -> GoldStore:
    t = _root(spark, root)
    layout = Layout(run_folder(spark, job))
    run_gold(spark, t.read_stream("silver_readings"), layout)
    return GoldStore(spark, layout.gold)


def _published(store: GoldStore) -> DataFrame:
    """The store's current windows, also served by the gold tables and reporting views."""
    publish_store(store)
    return store.current()


def gold_avg_speed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the gold speed table current from the silver stream."""
    return _gold_from_silver(spark, root, "gold_avg_speed_stream").metric("avg_speed")


def gold_max_engine_temp_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the gold temperature table current from the silver stream."""
    return _gold_from_silver(spark, root, "gold_max_engine_temp_stream").metric("max_engine_temp")


def gold_event_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the gold count table current from the silver stream."""
    return _gold_from_silver(spark, root, "gold_event_count_stream").metric("event_count")


def window_metrics_stream(spark: SparkSession, root: str) -> DataFrame:
    """All three gold metrics from one read of the silver stream and one checkpoint."""
    return _published(_gold_from_silver(spark, root, "window_metrics_stream"))


def window_update_batches_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per silver micro-batch, the running metrics of every window it changed,
    as written to the per-batch gold folders."""
    store = _gold_from_silver(spark, root, "window_update_batches_stream")
    return store.batches().select(F.col("batch_id").alias("batch_index"), *WINDOW_METRICS_COLUMNS)


def dedup_and_aggregate_stream(spark: SparkSession, root: str) -> DataFrame:
    """One stream from bronze: validate, deduplicate and aggregate under one cutoff."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "dedup_and_aggregate_stream"))
    run_gold(spark, t.read_stream("bronze_readings"), layout, from_bronze=True)
    return _published(GoldStore(spark, layout.gold))


def bronze_to_views_stream(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold as two streams, and what the reporting views over their gold tables return."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "bronze_to_views_stream"))
    run_silver(spark, t.read_stream("bronze_readings"), layout)
    run_gold_behind_silver(spark, layout)
    publish_store(GoldStore(spark, layout.gold))
    return reported_metrics(spark)


def gold_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild gold from every silver row present as one micro-batch, then stop.

    One trigger holds the whole backlog, so no row is late and no state is kept;
    a rerun over the same checkpoint finds nothing new.
    """
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "gold_backfill"))

    def write(silver: DataFrame, trigger: int) -> None:
        metrics = window_metrics(silver).withColumn("batch_id", F.lit(trigger).cast("long"))
        GoldStore(silver.sparkSession, layout.gold).write_batches(metrics, trigger)

    for _ in range(2):
        await_drained(start_foreach(t.read_stream("silver_readings"), write, layout.checkpoint("gold")))
    return _published(GoldStore(spark, layout.gold))


def end_to_end_stream(spark: SparkSession, root: str) -> DataFrame:
    """All stages as chained streams: messages to bronze to silver to gold."""
    t = _root(spark, root)
    layout = Layout(run_folder(spark, "end_to_end_stream"))
    run_bronze(spark, t.read_stream("telemetry_messages"), layout)
    run_silver(spark, read_stream_folder(spark, layout.bronze, BRONZE_SCHEMA), layout)
    run_gold_behind_silver(spark, layout)
    return GoldStore(spark, layout.gold).current()


# Reference SQL (DuckDB dialect) stating what the gold streams end with: silver
# split into micro-batches by ingestion_time, each batch's late windows dropped.

_KEPT_SILVER_SQL = """
SELECT s.*, time_bucket(INTERVAL 5 MINUTE, s.event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, s.event_time) + INTERVAL 5 MINUTE AS window_end, c.batch_index
FROM silver_readings s JOIN (
  SELECT ingestion_time, row_number() OVER w - 1 AS batch_index,
    max(batch_max) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS cutoff
  FROM (SELECT ingestion_time, max(event_time) AS batch_max FROM silver_readings GROUP BY ingestion_time)
  WINDOW w AS (ORDER BY ingestion_time)) c USING (ingestion_time)
WHERE c.cutoff IS NULL OR time_bucket(INTERVAL 5 MINUTE, s.event_time) + INTERVAL 5 MINUTE > c.cutoff
"""

STREAMED_WINDOW_METRICS_SQL = f"""
SELECT vehicle_id, window_start, window_end, avg(speed_kmph) AS avg_speed,
  max(engine_temp_c) AS max_engine_temp, count(*) AS event_count
FROM ({_KEPT_SILVER_SQL}) GROUP BY vehicle_id, window_start, window_end
"""
STREAMED_AVG_SPEED_SQL = f"SELECT vehicle_id, avg_speed, window_start, window_end FROM ({STREAMED_WINDOW_METRICS_SQL})"
STREAMED_MAX_ENGINE_TEMP_SQL = (
    f"SELECT vehicle_id, max_engine_temp, window_start, window_end FROM ({STREAMED_WINDOW_METRICS_SQL})"
)
STREAMED_EVENT_COUNT_SQL = f"SELECT vehicle_id, event_count, window_start, window_end FROM ({STREAMED_WINDOW_METRICS_SQL})"

WINDOW_UPDATE_BATCHES_SQL = f"""
SELECT batch_index, vehicle_id, window_start, window_end,
  sum(s) OVER w / sum(n) OVER w AS avg_speed, max(m) OVER w AS max_engine_temp,
  CAST(sum(n) OVER w AS BIGINT) AS event_count
FROM (SELECT vehicle_id, window_start, window_end, batch_index, sum(speed_kmph) AS s,
        max(engine_temp_c) AS m, count(*) AS n
      FROM ({_KEPT_SILVER_SQL}) GROUP BY ALL)
WINDOW w AS (PARTITION BY vehicle_id, window_start, window_end ORDER BY batch_index
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# A single micro-batch over all of silver: nothing is late.
BACKFILLED_WINDOW_METRICS_SQL = """
SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
  avg(speed_kmph) AS avg_speed, max(engine_temp_c) AS max_engine_temp, count(*) AS event_count
FROM silver_readings GROUP BY 1, 2, 3
"""

STREAM_QUALITY_SQL = """
WITH labelled AS (
  SELECT *, CASE
    WHEN vehicle_id IS NULL OR event_time IS NULL OR speed_kmph IS NULL OR engine_temp_c IS NULL THEN 'missing_field'
    WHEN speed_kmph <= 0 OR speed_kmph > 250 THEN 'speed_out_of_range'
    WHEN engine_temp_c < 60 OR engine_temp_c > 120 THEN 'temperature_out_of_range' ELSE 'valid' END AS outcome
  FROM bronze_readings),
cutoffs AS (
  SELECT ingestion_time, row_number() OVER w - 1 AS batch_index,
    max(batch_max) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS cutoff
  FROM (SELECT ingestion_time, max(event_time) FILTER (WHERE outcome = 'valid') AS batch_max FROM labelled GROUP BY 1)
  WINDOW w AS (ORDER BY ingestion_time)),
decided AS (
  SELECT * EXCLUDE outcome, CASE WHEN outcome = 'valid' AND event_time <= cutoff THEN 'late' ELSE outcome END AS outcome
  FROM labelled JOIN cutoffs USING (ingestion_time)),
placed AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id, event_time, outcome ORDER BY ingestion_time) AS place FROM decided)
SELECT batch_index, ingestion_time, count(*) AS rows_read, count(*) FILTER (WHERE outcome = 'missing_field') AS missing_field,
  count(*) FILTER (WHERE outcome = 'speed_out_of_range') AS speed_out_of_range,
  count(*) FILTER (WHERE outcome = 'temperature_out_of_range') AS temperature_out_of_range,
  count(*) FILTER (WHERE outcome = 'late') AS late, count(*) FILTER (WHERE outcome = 'valid' AND place > 1) AS repeated,
  count(*) FILTER (WHERE outcome = 'valid' AND place = 1) AS kept
FROM placed GROUP BY ALL
"""
