"""Queries whose answer is not unique (a key's copies may differ), checked by
properties and by brute force over the smallest tables."""

import duckdb
from pyspark.sql import functions as F

from fleetlake.plans import jobs, reports
from fleetlake.schemas import SILVER_COLUMNS
from fleetlake.streaming import jobs as streams

KEY = ["vehicle_id", "event_time"]


def _valid(spark, root):
    return reports.validate_readings(spark, root)


def test_silver_batch_keeps_one_earliest_valid_row_per_key(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    silver = jobs.silver_transform_batch(spark, root)
    valid = _valid(spark, root)
    assert silver.columns == list(SILVER_COLUMNS)
    assert silver.count() == valid.select(*KEY).distinct().count()
    assert silver.groupBy(*KEY).count().where("count > 1").count() == 0
    earliest = valid.groupBy(*KEY).agg(F.min("ingestion_time").alias("ingestion_time"))
    assert silver.select(*KEY, "ingestion_time").exceptAll(earliest).count() == 0
    # Every surviving row is one of its key's valid rows.
    assert silver.select("vehicle_id", "event_time", "speed_kmph", "ingestion_time").exceptAll(
        valid.select("vehicle_id", "event_time", "speed_kmph", "ingestion_time")
    ).count() == 0


def test_window_metrics_from_bronze_are_metrics_of_its_silver(spark, data_dir):
    root = f"{data_dir}/odd"
    gold = jobs.window_metrics_from_bronze(spark, root)
    assert gold.groupBy("vehicle_id", "window_start").count().where("count > 1").count() == 0
    distinct_keys = _valid(spark, root).select(*KEY).distinct().count()
    assert gold.agg(F.sum("event_count")).first()[0] == distinct_keys
    avg = reports.avg_speed_from_bronze(spark, root)
    assert avg.count() == gold.count()


def test_end_to_end_batch_counts_distinct_valid_readings(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    gold = jobs.end_to_end_batch(spark, root)
    parsed = reports.parse_payload(spark, root)
    valid = parsed.where(
        "vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmph > 0 AND speed_kmph <= 250 "
        "AND engine_temp_c BETWEEN 60 AND 120"
    )
    assert gold.agg(F.sum("event_count")).first()[0] == valid.select(*KEY).distinct().count()


def test_parse_failures_are_exactly_the_all_null_payloads(spark, data_dir):
    root = f"{data_dir}/odd"
    failures = jobs.parse_failures(spark, root)
    parsed = reports.parse_payload(spark, root)
    fields = [c for c in parsed.columns if c != "message_id"]
    all_null = parsed.where(" AND ".join(f"{c} IS NULL" for c in fields)).select("message_id")
    assert failures.select("message_id").exceptAll(all_null).count() == 0
    assert all_null.exceptAll(failures.select("message_id")).count() == 0


def test_delay_quantiles_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.hour_start: r for r in reports.ingestion_delay_quantiles(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"SELECT date_trunc('hour', ingestion_time) h, list(ingestion_delay_sec ORDER BY ingestion_delay_sec) "
        f"FROM read_parquet('{root}/silver_readings.parquet') GROUP BY 1"
    ).fetchall()
    assert len(rows) == len(got)
    for h, values in rows:
        r = got[h.replace(tzinfo=None)] if h.replace(tzinfo=None) in got else got[h]
        n = len(values)
        assert r.row_count == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_silver_stream_keys_are_unique_and_valid(spark, data_dir):
    root = f"{data_dir}/odd"
    silver = streams.silver_transform_stream(spark, root)
    assert silver.groupBy(*KEY).count().where("count > 1").count() == 0
    valid_keys = _valid(spark, root).select(*KEY).distinct()
    assert silver.select(*KEY).exceptAll(valid_keys).count() == 0
    guarded = streams.future_skew_guard(spark, root)
    assert guarded.where("event_time > ingestion_time + INTERVAL 10 MINUTES").count() == 0


def test_dedup_and_aggregate_equals_gold_over_its_own_silver(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    gold = streams.dedup_and_aggregate_stream(spark, root)
    silver = streams.silver_transform_stream(spark, root)
    assert gold.agg(F.sum("event_count")).first()[0] == silver.count()


def test_bronze_stream_and_backfill_keep_every_message(spark, data_dir):
    root = f"{data_dir}/odd"
    n = spark.read.parquet(f"{root}/telemetry_messages.parquet").count()
    assert streams.bronze_ingest_stream(spark, root).count() == n
    assert streams.bronze_ingest_backfill(spark, root).count() == n
    end = streams.end_to_end_stream(spark, root)
    assert end.groupBy("vehicle_id", "window_start").count().where("count > 1").count() == 0
