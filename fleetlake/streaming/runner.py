"""Starting the streams: sources, sinks, checkpoints and triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake import config
from fleetlake.operators.cleanse import validate
from fleetlake.operators.enrich import to_silver
from fleetlake.operators.ingest import to_bronze
from fleetlake.operators.windows import window_of
from fleetlake.schemas import WINDOW_METRICS_COLUMNS
from fleetlake.sources.gold_store import GoldStore


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def read_stream_folder(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incremental scan of a folder table written by one of the streams."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_bronze(
    messages: DataFrame,
    bronze_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Messages to bronze: parse every body, stamp the micro-batch's processing
    time and append, bad messages included.

    Spark's file sink commits each micro-batch in its own log, so a restart from
    the checkpoint neither loses nor repeats a message, and downstream streams
    read only committed files.
    """
    writer = (
        to_bronze(messages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start(bronze_path)


def start_foreach(
    source: DataFrame,
    handler,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run a micro-batch handler over a stream, with its own checkpoint."""
    writer = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start()


def trigger_watermarked_metrics(
    readings: DataFrame,
    lateness: str = config.LATENESS,
    duration: str = config.WINDOW_DURATION,
) -> DataFrame:
    """Window metrics under Spark's own event-time watermark, in update mode.

    Each trigger emits the running values of every window it touched; late
    rows are those whose window closed before the previous trigger's
    watermark. The answer therefore depends on trigger boundaries, which is
    right for a single trigger over a whole backlog and for one trigger per
    ingestion batch.
    """
    timed = readings.withColumn("event_time", F.col("event_time").cast("timestamp"))
    agg = (
        timed.withWatermark("event_time", lateness)
        .groupBy(window_of("event_time", duration).alias("window"), F.col("vehicle_id"))
        .agg(
            F.avg(F.col("speed_kmph").cast("double")).alias("avg_speed"),
            F.max(F.col("engine_temp_c").cast("double")).alias("max_engine_temp"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )
    return agg.select(
        "vehicle_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_speed",
        "max_engine_temp",
        "event_count",
    )


def start_trigger_watermarked_gold(
    silver: DataFrame,
    store_path: str,
    checkpoint: str,
    lateness: str = config.LATENESS,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Gold under Spark's native watermark: each trigger's changed windows go to
    the gold store's folder of that trigger, with the trigger id as batch_id
    (an idempotent rewrite on replay)."""
    metrics = trigger_watermarked_metrics(silver, lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        GoldStore(batch.sparkSession, store_path).write_batches(
            batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *WINDOW_METRICS_COLUMNS), batch_id
        )

    writer = metrics.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def trigger_watermarked_silver(bronze: DataFrame, lateness: str = config.LATENESS) -> DataFrame:
    """Silver under Spark's native watermark and stateful deduplication: the
    first valid row per key in trigger order wins, and state is evicted by the
    watermark. Filters run ahead of the watermark so invalid rows never move it."""
    deduped = validate(bronze).withWatermark("event_time", lateness).dropDuplicates(list(config.READING_KEY))
    return to_silver(deduped)


def await_drained(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
