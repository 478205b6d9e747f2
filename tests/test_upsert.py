import datetime as dt

from fleetlake.operators.upsert import fold_snapshot, latest_per_window, replace_upsert

T = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
K = {f"k{i}": ("A", T + dt.timedelta(minutes=5 * i), T + dt.timedelta(minutes=5 * i + 5)) for i in range(1, 4)}
TARGET = "vehicle_id string, avg_speed double, window_start timestamp, window_end timestamp"
SOURCE = "batch_id bigint, vehicle_id string, window_start timestamp, window_end timestamp, avg_speed double"


def tgt(spark, **vals):
    return spark.createDataFrame([(K[k][0], v, K[k][1], K[k][2]) for k, v in vals.items()], TARGET)


def src(spark, rows):
    return spark.createDataFrame([(b, K[k][0], K[k][1], K[k][2], v) for b, k, v in rows], SOURCE)


def as_dict(df):
    inv = {(v[0], v[1].replace(tzinfo=None), v[2].replace(tzinfo=None)): k for k, v in K.items()}
    return {inv[(r.vehicle_id, r.window_start, r.window_end)]: r.avg_speed for r in df.collect()}


def test_replace_keep_insert(spark):
    out = replace_upsert(tgt(spark, k1=15.0, k2=50.0), src(spark, [(1, "k1", 20.0), (1, "k3", 90.0)]), "avg_speed")
    assert as_dict(out) == {"k1": 20.0, "k2": 50.0, "k3": 90.0}


def test_replay_changes_nothing(spark):
    first = replace_upsert(tgt(spark, k1=15.0, k2=50.0), src(spark, [(1, "k1", 20.0), (1, "k3", 90.0)]), "avg_speed")
    again = replace_upsert(first, src(spark, [(1, "k1", 20.0), (1, "k3", 90.0), (1, "k3", 90.0)]), "avg_speed")
    assert as_dict(again) == as_dict(first)


def test_lower_value_replaces_and_latest_batch_wins(spark):
    out = replace_upsert(tgt(spark, k1=20.0), src(spark, [(3, "k1", 12.0), (2, "k1", 99.0)]), "avg_speed")
    assert as_dict(out) == {"k1": 12.0}


def test_empty_source_and_cold_start(spark):
    empty = spark.createDataFrame([], SOURCE)
    assert as_dict(replace_upsert(tgt(spark, k1=20.0), empty, "avg_speed")) == {"k1": 20.0}
    assert as_dict(replace_upsert(None, src(spark, [(0, "k1", 15.0)]), "avg_speed")) == {"k1": 15.0}


def test_fold_snapshot_prefers_batches_and_keeps_table_only_windows(spark):
    batches = spark.createDataFrame(
        [(1, "A", K["k1"][1], K["k1"][2], 30.0, 90.0, 2), (2, "A", K["k1"][1], K["k1"][2], 10.0, 95.0, 3)],
        "batch_id bigint, vehicle_id string, window_start timestamp, window_end timestamp, avg_speed double, max_engine_temp double, event_count bigint",
    )
    speed = tgt(spark, k1=1.0, k2=2.0)
    rows = {r.window_start: r for r in fold_snapshot(speed, None, None, batches).collect()}
    k1, k2 = K["k1"][1].replace(tzinfo=None), K["k2"][1].replace(tzinfo=None)
    assert (rows[k1].avg_speed, rows[k1].event_count) == (10.0, 3)
    assert (rows[k2].avg_speed, rows[k2].max_engine_temp) == (2.0, None)
    latest = latest_per_window(batches).collect()
    assert [(r.avg_speed, r.max_engine_temp) for r in latest] == [(10.0, 95.0)]
