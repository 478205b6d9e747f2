"""Hand-over from the silver to the gold stream through failures, odd clocks and
later writes. All readings are made up for the tests."""

import datetime as dt

import pytest
from fixtures import at, reading

from fleetlake.plans import jobs, serving
from fleetlake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from fleetlake.streaming.jobs import Layout, run_silver
from fleetlake.streaming.runner import read_stream_folder


def arrive(spark, folder, part, *times):
    """One bronze micro-batch of readings at the given event times."""
    stamp = at("11:00:00") + dt.timedelta(minutes=part)
    rows = [reading("A", t, 10 + part, stamp=stamp) for t in times]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{folder}/in/part={part}")


def silver(spark, folder, after_write=None):
    source = read_stream_folder(spark, f"{folder}/in", BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
    run_silver(spark, source, Layout(folder), after_write=after_write)


def fail(trigger):
    raise RuntimeError("made-up failure for the test")


def test_reporting_view_over_a_gold_table_shows_later_writes(spark, scratch):
    start = at("10:00:00")
    row = [("A", 1.0, start, start + dt.timedelta(minutes=5))]
    table = spark.createDataFrame(row, "vehicle_id string, avg_speed double, window_start timestamp, window_end timestamp")
    table.write.parquet(f"{scratch}/speed")
    serving.publish_serving(spark, {"speed": f"{scratch}/speed"})
    assert spark.table("gold.v_vehicle_speed_5min").count() == 1
    table.write.mode("append").parquet(f"{scratch}/speed")
    assert spark.table("gold.v_vehicle_speed_5min").count() == 2


def test_readers_of_a_snapshot_switch_as_a_whole(spark, scratch):
    days = spark.sql("SELECT id AS v, date_add(DATE'2024-01-01', CAST(id AS INT)) AS window_date FROM range(2)")
    days.write.partitionBy("window_date").parquet(f"{scratch}/old")
    days.where("v = 1").selectExpr("v + 10 AS v", "window_date").write.partitionBy("window_date").parquet(f"{scratch}/new")
    jobs.publish_snapshot(spark, "default.switched_snapshot", f"{scratch}/old")
    assert spark.table("default.switched_snapshot").count() == 2
    jobs.publish_snapshot(spark, "default.switched_snapshot", f"{scratch}/new")
    assert [r.v for r in spark.table("default.switched_snapshot").collect()] == [11]
