"""Trips, encounters and activity summaries against plain Python. All readings are made up for the tests."""

import math
import random
import uuid
from datetime import datetime, timedelta

import pytest
from fixtures import at, shuffled_rows
from pyspark.sql import functions as F

from fleetlake.plans import movement, vehicles
from fleetlake.sources.dated_table import DatedTable

READING = "vehicle_id string, event_time timestamp, speed_kmph double, latitude double, longitude double"
NAN = float("nan")


def metres(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, h)))


def located(p):
    return None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180


def plain_trips(rows):
    trips, last = [], {}
    for vehicle, time, speed, *position in sorted(rows, key=lambda r: (r[0], r[1])):
        if vehicle not in last or time - last[vehicle] > timedelta(minutes=10):
            trips.append([vehicle, time, time, 0, 0.0, 0.0, None])
        last[vehicle] = time
        trip = trips[-1]
        trip[2], trip[3], trip[4] = time, trip[3] + 1, max(trip[4], speed)
        if located(position):
            trip[5] += metres(trip[6], position) / 1000 if trip[6] else 0
            trip[6] = position
    return {(t[0], t[1].replace(tzinfo=None)): t[2:6] for t in trips}


def test_trips_run_through_hours_midnight_and_missing_positions(spark):
    rng = random.Random(4)
    rows = []
    for vehicle in ("A", " a", "B"):
        time = at("21:30:00")
        for _ in range(120):
            time += timedelta(seconds=rng.choice([60, 300, 599, 600, 600.000001, 3_000]))
            position = rng.choice([(None, 1.0), (NAN, 2.0), (91.0, 0.0), (1.0, None), (12 + rng.random(), 77 + rng.random()), (12.5, 77.5)])
            rows.append((vehicle, time, float(rng.randint(1, 250)), *position))
    rng.shuffle(rows)
    wanted = plain_trips(rows)
    out = movement.trips(spark.createDataFrame(rows, READING)).collect()
    assert len(out) == len(wanted) and max(t[1] for t in wanted.values()) > 5
    for r in out:
        end, count, speed, km = wanted[r.vehicle_id, r.trip_start]
        assert (r.trip_end, r.reading_count, r.max_speed) == (end.replace(tzinfo=None), count, speed)
        assert r.distance_km == pytest.approx(km, abs=1e-9)


@pytest.mark.parametrize("cell_readings", [2, 2_000])
def test_encounters_equal_a_comparison_of_all_readings(spark, monkeypatch, cell_readings):
    monkeypatch.setattr(movement, "CELL_READINGS", cell_readings)
    rng = random.Random(6)
    rows = [("A", at("10:00:00"), 1.0, NAN, 0.0), ("B", at("10:00:00"), 1.0, None, 0.0)]
    for lat, lon in [(0.0, 0.0), (89.9999, 10.0), (-90.0, 0.0), (45.0, 180.0), (45.0, -180.0), (12.97, 77.59)]:
        for _ in range(40):
            spot = (max(-90.0, min(90.0, lat + rng.uniform(-1, 1) / 900)), lon + rng.uniform(-1, 1) / 900)
            turned = (spot[0], (spot[1] + 180) % 360 - 180 if abs(lat) > 89 or abs(lon) == 180 else spot[1])
            vehicle = rng.choice(["VX-1", "vx‐1", " VX-1\t", "VX-2", "VX-3", "ß"])
            rows.append((vehicle, at("10:00:00") + timedelta(seconds=rng.choice([0, 30, 60, 61, 119.999999])), 1.0, *turned))
    key = {"vx‐1": "VX-1", " VX-1\t": "VX-1"}
    wanted = {}
    for a in rows:
        for b in rows:
            pair = key.get(a[0], a[0]), key.get(b[0], b[0])
            if pair[0] < pair[1] and located(a[3:]) and located(b[3:]) and abs(a[1] - b[1]) <= timedelta(minutes=1) and metres(a[3:], b[3:]) <= 100:
                wanted.setdefault(pair, []).append((min(a[1], b[1]), max(a[1], b[1]), metres(a[3:], b[3:])))
    out = movement.encounters(spark.createDataFrame(rows, READING)).collect()
    assert {(r.vehicle_a, r.vehicle_b): r.close_pairs for r in out} == {p: len(m) for p, m in wanted.items()} and len(out) == len(wanted) > 5
    for r in out:
        met = wanted[r.vehicle_a, r.vehicle_b]
        assert (r.first_met, r.last_met) == (min(m[0] for m in met).replace(tzinfo=None), max(m[1] for m in met).replace(tzinfo=None))
        assert r.min_distance_m == pytest.approx(min(m[2] for m in met), abs=1e-6)


def test_encounters_count_repeated_readings_and_pass_over_incomplete_ones(spark):
    a, b = ("A", at("10:00:00"), 1.0, 12.0, 77.0), ("B", at("10:01:00"), 1.0, 12.0, 77.0)
    rows = [a, a, b, b, b, (None, *a[1:]), ("C", None, *a[2:]), (" a", *b[1:])]
    out = movement.encounters(spark.createDataFrame(rows, READING)).collect()
    assert [tuple(r)[:3] for r in out] == [("A", "B", 9)]
    assert not movement.encounters(spark.createDataFrame([], READING)).collect()


def test_encounters_send_each_reading_to_few_cells(spark):
    rng = random.Random(7)
    rows = [(f"V{i}", at("00:00:00") + timedelta(seconds=rng.uniform(0, 86_400)), 1.0, rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(2_000)]
    rows.append(("V", *rows[0][1:]))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # So that these few readings are joined like many.
    spark.conf.set(limit, "10000")
    try:
        sent = shuffled_rows(movement.encounters(spark.createDataFrame(rows, READING)))
    finally:
        spark.conf.set(limit, before)
    # Each reading once to be compared, and once to its own cell and to half of the others within reach.
    assert 2 * len(rows) < sent < 4.5 * len(rows)


def check_activity(rows, exact):
    assert {(r.period, r.period_start) for r in rows} == set(exact)
    for r in rows:
        speeds = sorted(s for _, s in exact[r.period, r.period_start])
        active = len({v for v, _ in exact[r.period, r.period_start]})
        assert r.reading_count == len(speeds)
        assert abs(r.active_vehicles - active) <= max(1, 0.05 * active)
        for q, value in ((0.5, r.speed_p50), (0.95, r.speed_p95)):
            ranks = [i for i, s in enumerate(speeds, 1) if s == value]
            allowed, wanted = max(1, 0.01 * len(speeds)), math.ceil(q * len(speeds))
            assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def by_period(readings):
    exact = {}
    for vehicle, time, speed in readings:
        day = time.date()
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday()))):
            exact.setdefault((period, start), []).append((vehicle, speed))
    return exact


def test_activity_of_later_readings_is_added_to_stored_hours(spark):
    readings = spark.range(60_000).select(
        F.concat(F.lit("V"), F.pmod(F.xxhash64("id"), F.lit(9_000))).alias("vehicle_id"),
        (F.lit(datetime(2024, 1, 5)).cast("timestamp") + F.make_dt_interval(secs=F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5 * 86_400)))).alias("event_time"),
        (F.pmod(F.xxhash64("id", F.lit(2)), F.lit(25_000)) / 100).alias("speed_kmph"), "id",
    )
    table = DatedTable(spark, f"maintained.activity_test_{uuid.uuid4().hex[:8]}", "hour")
    for load in range(3):
        vehicles.add_activity(table, readings.where(F.col("id") % 3 == load))
    hours = readings.select(F.date_trunc("hour", "event_time")).distinct().count()
    assert table.rows().count() == hours == 120
    exact = by_period([tuple(r) for r in readings.select("vehicle_id", "event_time", "speed_kmph").collect()])
    check_activity(vehicles.activity_by_period(table.rows()).collect(), exact)


def test_activity_of_the_stored_table(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        silver = spark.read.parquet(f"{root}/silver_readings.parquet").select("vehicle_id", "event_time", "speed_kmph")
        check_activity(vehicles.fleet_activity_sketches(spark, root).collect(), by_period([tuple(r) for r in silver.collect()]))
