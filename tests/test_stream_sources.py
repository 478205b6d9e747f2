import pytest

from fleetlake.plans import gold
from fleetlake.sources.tables import TableRoot
from fleetlake.streaming import jobs


@pytest.mark.parametrize("name", ["telemetry_messages", "bronze_readings", "silver_readings"])
def test_stream_reads_files_and_folders_alike(spark, scratch, data_dir, name):
    source = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    source.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for root in (f"{data_dir}/sf0.001", scratch):
        stream = TableRoot(spark, root).read_stream(name)
        query = stream.writeStream.format("memory").queryName(f"seen_{name}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen_{name}").count() == source.count()


def test_window_metrics_are_equal_for_a_folder_table(spark, scratch, data_dir):
    source = spark.read.parquet(f"{data_dir}/sf0.001/silver_readings.parquet")
    source.repartition(3).write.parquet(f"{scratch}/silver_readings.parquet")
    whole = jobs.window_metrics_stream(spark, f"{data_dir}/sf0.001")
    parts = jobs.window_metrics_stream(spark, scratch).select(whole.columns)
    assert whole.count() == parts.count() > 0
    keys = ["vehicle_id", "window_start", "event_count", "max_engine_temp"]
    assert whole.select(keys).exceptAll(parts.select(keys)).isEmpty()


def test_upsert_creates_a_missing_target(spark, scratch, data_dir):
    batches = spark.read.parquet(f"{data_dir}/sf0.001/gold_window_batches.parquet")
    batches.write.parquet(f"{scratch}/gold_window_batches.parquet")
    created = gold.upsert_avg_speed(spark, scratch)
    assert created.count() == batches.select("vehicle_id", "window_start").distinct().count()
