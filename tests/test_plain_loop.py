"""Values of the jobs that start from messages or bronze, against a plain Python loop."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from fleetlake.plans import jobs, reports

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FIELDS = ("vehicle_id", "producer_id", "event_time", "speed_kmph", "engine_temp_c", "fuel_level_pct", "latitude", "longitude")


def a_time(value):
    if isinstance(value, int):
        return EPOCH + timedelta(seconds=value)
    try:
        found = datetime.fromisoformat(value)
    except (TypeError, ValueError):
        return None
    return found if found.tzinfo else found.replace(tzinfo=UTC)


def no_number(name):
    raise ValueError(f"{name} is not JSON")


def payload(body):
    """The typed fields of one body; None if it is not valid UTF-8."""
    try:
        found = json.loads((body or b"").decode(), parse_constant=no_number)
    except UnicodeDecodeError:
        return None
    except ValueError:
        found = {}
    found = found if isinstance(found, dict) else {}
    out = {}
    for name in FIELDS:
        value = found.get(name)
        number = isinstance(value, int | float) and not isinstance(value, bool)
        if name == "event_time":
            value = a_time(value)
        elif name in ("speed_kmph", "engine_temp_c"):
            value = value if number and isinstance(value, int) and abs(value) < 2**31 else None
        elif name in ("fuel_level_pct", "latitude", "longitude"):
            value = float(value) if number or value == "NaN" else None
        elif not isinstance(value, str):
            value = json.dumps(value) if number else None
        out[name] = value
    return out


def micros(time):
    return None if time is None else (time - EPOCH) // timedelta(microseconds=1)


def windows_of(readings):
    """Per window: the sets of values each of its readings may have. ``readings`` have an arrival order."""
    first = {}
    for r in readings:
        speed, temperature = r["speed_kmph"], r["engine_temp_c"]
        if None in (r["vehicle_id"], r["event_time"], speed, temperature) or not (0 < speed <= 250 and 60 <= temperature <= 120):
            continue
        key, arrived = (r["vehicle_id"], micros(r["event_time"])), r["ingestion_time"]
        if key not in first or arrived < first[key][0]:
            first[key] = (arrived, set())
        if arrived == first[key][0]:
            first[key][1].add((speed, temperature))
    windows = defaultdict(list)
    for (vehicle, time), (_, values) in first.items():
        windows[vehicle, time // 300_000_000 * 300_000_000].append(values)
    return windows


def check_windows(gold, windows):
    rows = gold.selectExpr("*", "unix_micros(window_start) AS start").collect()
    assert {(r["vehicle_id"], r["start"]) for r in rows} == set(windows) and len(rows) == len(windows)
    for r in rows:
        found = windows[r["vehicle_id"], r["start"]]
        speeds, temperatures = ([{v[k] for v in values} for values in found] for k in (0, 1))
        low, high = (sum(map(pick, speeds)) / len(speeds) for pick in (min, max))
        assert low - 1e-9 <= r["avg_speed"] <= high + 1e-9
        if "event_count" in gold.columns:
            assert r["event_count"] == len(found)
            assert max(map(min, temperatures)) <= r["max_engine_temp"] <= max(map(max, temperatures))


def test_every_parsed_value(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    bodies = {r["message_id"]: r["body"] for r in pq.read_table(f"{root}/telemetry_messages.parquet").to_pylist()}
    rows = reports.parse_payload(spark, root).selectExpr("*", "unix_micros(event_time) AS micros").collect()
    assert len(rows) == len(bodies)
    for r in rows:
        wanted = payload(bodies[r["message_id"]])
        if wanted is not None:
            wanted["event_time"] = micros(wanted["event_time"])
            assert repr([r["micros" if f == "event_time" else f] for f in FIELDS]) == repr([wanted[f] for f in FIELDS])


@pytest.mark.parametrize("job", [reports.avg_speed_from_bronze, jobs.window_metrics_from_bronze])
def test_window_values_from_bronze(spark, data_dir, job):
    root = f"{data_dir}/sf0.001"
    bronze = pq.read_table(f"{root}/bronze_readings.parquet").to_pylist()
    for r in bronze:
        for name in ("event_time", "ingestion_time"):
            r[name] = r[name] and r[name].replace(tzinfo=UTC)
    check_windows(job(spark, root), windows_of(bronze))


def test_window_values_from_messages(spark, data_dir, tmp_path):
    messages = pq.read_table(f"{data_dir}/sf0.001/telemetry_messages.parquet")
    parsed = [payload(body) for body in messages["body"].to_pylist()]
    # What invalid UTF-8 decodes to is left to Spark.
    readable = [p is not None for p in parsed]
    pq.write_table(messages.filter(readable), tmp_path / "telemetry_messages.parquet")
    windows = windows_of([p | {"ingestion_time": 0} for p in parsed if p is not None])
    assert windows
    check_windows(jobs.end_to_end_batch(spark, str(tmp_path)), windows)


def test_field_profile_of_all_messages(spark, data_dir):
    bodies = pq.read_table(f"{data_dir}/sf0.001/telemetry_messages.parquet")["body"].to_pylist()
    found = defaultdict(lambda: [0, 0, 0])
    for body in bodies:
        fields = payload(body)
        try:
            sent = json.loads((body or b"").decode(), parse_constant=no_number)
        except ValueError:
            continue
        for name, value in sent.items() if isinstance(sent, dict) else ():
            counts = found[name]
            counts[0] += 1
            counts[1] += value is None
            counts[2] += value is not None and fields.get(name) is None
    rows = reports.payload_field_profile(spark, f"{data_dir}/sf0.001").collect()
    assert {r.field: [r.message_count, r.null_count, r.lost_count] for r in rows} == found and len(rows) == len(found)
    assert {r.field for r in rows if r.in_schema} == set(FIELDS)
