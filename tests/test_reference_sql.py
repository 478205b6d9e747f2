"""Each query with a unique answer equals its DuckDB reference SQL, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from compare import diff

from fleetlake.plans import gold, jobs, movement, reports, serving, vehicles
from fleetlake.streaming import jobs as streams

CASES = [
    (reports.validate_readings, reports.VALID_READINGS_SQL),
    (jobs.rejected_readings, reports.REJECTED_READINGS_SQL),
    (reports.rejected_rows, reports.REJECTED_READINGS_SQL),
    (reports.silver_stage_counts, reports.STAGE_COUNTS_SQL),
    (reports.derived_columns, reports.DERIVED_COLUMNS_SQL),
    (reports.avg_speed_5min, reports.AVG_SPEED_SQL),
    (reports.max_engine_temp_5min, reports.MAX_ENGINE_TEMP_SQL),
    (reports.event_count_5min, reports.EVENT_COUNT_SQL),
    (reports.window_metrics_one_pass, reports.WINDOW_METRICS_SQL),
    (reports.geo_invalid_readings, reports.GEO_FLAGGED_SQL),
    (reports.duplicate_readings_report, reports.DUPLICATE_READINGS_SQL),
    (reports.resolve_gold_from_batches, reports.LATEST_PER_WINDOW_SQL),
    (reports.late_readings_report, reports.LATE_READINGS_SQL),
    (vehicles.hot_engine_minutes, vehicles.HOT_ENGINE_MINUTES_SQL),
    (vehicles.lateness_by_vehicle, vehicles.LATENESS_BY_VEHICLE_SQL),
    (vehicles.vehicle_daily_summary, vehicles.VEHICLE_DAILY_SUMMARY_SQL),
    (vehicles.vehicle_dimension, vehicles.VEHICLE_DIMENSION_SQL),
    (movement.vehicle_trips, movement.VEHICLE_TRIPS_SQL),
    (movement.vehicle_encounters, movement.VEHICLE_ENCOUNTERS_SQL),
    (jobs.silver_by_event_date, jobs.PARTITIONED_SILVER_SQL),
    (gold.upsert_avg_speed, gold.UPSERT_AVG_SPEED_SQL),
    (gold.upsert_max_engine_temp, gold.UPSERT_MAX_ENGINE_TEMP_SQL),
    (gold.upsert_event_count, gold.UPSERT_EVENT_COUNT_SQL),
    (gold.gold_late_repair, gold.LATE_REPAIR_SQL),
    (gold.gold_reconciliation, gold.RECONCILIATION_SQL),
    (jobs.compact_gold_batches, jobs.COMPACTED_SNAPSHOT_SQL),
    (serving.view_speed_5min, serving.SPEED_VIEW_SQL),
    (serving.view_engine_temp_5min, serving.ENGINE_TEMP_VIEW_SQL),
    (serving.view_event_count_5min, serving.EVENT_COUNT_VIEW_SQL),
    (serving.live_window_views, serving.LIVE_WINDOW_METRICS_SQL),
    (streams.gold_avg_speed_stream, streams.STREAMED_AVG_SPEED_SQL),
    (streams.gold_max_engine_temp_stream, streams.STREAMED_MAX_ENGINE_TEMP_SQL),
    (streams.gold_event_count_stream, streams.STREAMED_EVENT_COUNT_SQL),
    (streams.window_metrics_stream, streams.STREAMED_WINDOW_METRICS_SQL),
    (streams.window_update_batches_stream, streams.WINDOW_UPDATE_BATCHES_SQL),
    (streams.stream_quality_metrics, streams.STREAM_QUALITY_SQL),
    (streams.gold_backfill, streams.BACKFILLED_WINDOW_METRICS_SQL),
]


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [f for f in (f"{base}/sf0.001", f"{base}/odd") if os.path.isdir(f)]


@pytest.mark.parametrize("folder", folders(), ids=os.path.basename)
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    assert diff(fn(spark, folder), folder, sql) is None
