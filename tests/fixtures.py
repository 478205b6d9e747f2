"""Small inputs built by the tests. All readings here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from fleetlake.schemas import BRONZE_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc

# Seventeen messages processed as one batch stamped 2024-01-01 10:10:00. Line 2
# repeats line 1; line 7 (speed 0) shares its key with line 8; lines 10-17 each
# break one rule.
GOLDEN_MESSAGES = [
    '{"vehicle_id":"V1001","producer_id":"p1","event_time":"2024-01-01T10:00:00+00:00","speed_kmph":36,"engine_temp_c":90,"fuel_level_pct":50.5,"latitude":13.0,"longitude":77.5}',
    '{"vehicle_id":"V1001","producer_id":"p1","event_time":"2024-01-01T10:00:00+00:00","speed_kmph":36,"engine_temp_c":90,"fuel_level_pct":50.5,"latitude":13.0,"longitude":77.5}',
    '{"vehicle_id":"V1001","event_time":"2024-01-01T10:04:59.999999+00:00","speed_kmph":72,"engine_temp_c":100,"latitude":13.0,"longitude":77.5,"extra":1}',
    '{"vehicle_id":"V1001","event_time":"2024-01-01T10:05:00+00:00","speed_kmph":250,"engine_temp_c":120,"latitude":90,"longitude":-180}',
    '{"vehicle_id":"V1002","event_time":"2024-01-01T10:00:00+00:00","speed_kmph":5,"engine_temp_c":60,"latitude":91,"longitude":77.5}',
    '{"vehicle_id":"V1002","event_time":"2024-01-01T15:31:00+05:30","speed_kmph":6,"engine_temp_c":99,"longitude":77.5}',
    '{"vehicle_id":"V1002","event_time":"2024-01-01T10:02:00+00:00","speed_kmph":0,"engine_temp_c":110}',
    '{"vehicle_id":"V1002","event_time":"2024-01-01T10:02:00+00:00","speed_kmph":61,"engine_temp_c":70,"fuel_level_pct":150,"latitude":13.0,"longitude":77.5}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:11:00+00:00","speed_kmph":100,"engine_temp_c":80,"longitude":181}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:00:01+00:00","speed_kmph":251,"engine_temp_c":80}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:00:02+00:00","speed_kmph":50,"engine_temp_c":59}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:00:03+00:00","speed_kmph":50,"engine_temp_c":121}',
    '{"event_time":"2024-01-01T10:00:04+00:00","speed_kmph":50,"engine_temp_c":80}',
    '{"vehicle_id":"V1003","event_time":"yesterday","speed_kmph":50,"engine_temp_c":80}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:00:05+00:00","speed_kmph":72.5,"engine_temp_c":80}',
    '{"vehicle_id":"V1003","event_time":"2024-01-01T10:00:06+00:00","speed_kmph":50}',
    "not json",
]
GOLDEN_STAMP = dt.datetime(2024, 1, 1, 10, 10, tzinfo=UTC)


def messages_df(spark, bodies, start_id: int = 1):
    t0 = dt.datetime(2024, 1, 1, 10, 10, tzinfo=UTC)
    rows = [
        (start_id + i, 0, t0 + dt.timedelta(seconds=i), None if b is None else b.encode("utf-8"))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def at(hhmmss: str, day: str = "2024-01-01") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{hhmmss}+00:00")


def reading(vehicle, time_, speed, temp=80, stamp=None, producer="p1", fuel=50.0, lat=13.0, lon=77.5):
    return (vehicle, producer, time_, speed, temp, fuel, lat, lon, stamp)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def scripted_batches():
    """Four micro-batches with duplicates and late rows: (vehicle, time, speed) per batch,
    with one ingestion stamp per batch."""
    batches = [
        [("A", "10:00:00", 10), ("A", "10:00:00", 10), ("A", "10:01:00", 20)],
        [("A", "10:01:00", 99), ("A", "10:02:00", 30), ("B", "10:32:00", 50)],
        [("A", "10:03:00", 40)],
        [("A", "10:04:00", 60), ("A", "10:21:00", 70), ("A", "10:22:00", 80), ("A", "10:22:01", 90)],
    ]
    out = []
    for k, batch in enumerate(batches):
        stamp = at("11:00:00") + dt.timedelta(minutes=k)
        out.append([reading(v, at(t), s, stamp=stamp) for v, t, s in batch])
    return out


def json_body(**fields) -> str:
    return json.dumps(fields)


def shuffled_rows(df) -> int:
    """How many rows a query sends through its shuffles."""
    df.collect()

    def sent(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return sent(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return sent(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(sent(node.children().apply(i)) for i in range(node.children().size()))

    return sent(df._jdf.queryExecution().executedPlan())
