"""Where vehicles went and whom they met, from the positions in silver."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fleetlake.functions.derive import vehicle_key
from fleetlake.functions.geo import great_circle_m, in_space, is_located
from fleetlake.plans.common import tables, write_and_read
from fleetlake.session import run_folder

MAX_GAP = "10 minutes"

# Two vehicles meet within this distance and time.
MEETING_M = 100.0
MEETING_GAP = timedelta(minutes=1)
# Side of a cell of space and time in units of these two. Larger cells compare more
# readings, smaller ones copy each reading to more cells.
CELL = 4
# Readings of a cell that one task compares with the others.
CELL_READINGS = 2_000


def _step(before: Column, after: Column) -> Column:
    """Metres from one position to the next; none if either is missing."""
    return F.coalesce(great_circle_m(before["latitude"], before["longitude"], after["latitude"], after["longitude"]), F.lit(0.0))


def _from_last_position(order: WindowSpec, last: str, first: str, group: str) -> Column:
    """Metres to ``first`` from the latest ``last`` position of an earlier row of the same ``group``."""
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.when(F.col(last).isNotNull(), F.struct(last, group)), ignorenulls=True).over(earlier)
    return F.when(before[group] == F.col(group), _step(before[last], F.col(first))).otherwise(0.0)


def trips(readings: DataFrame, max_gap: str = MAX_GAP) -> DataFrame:
    """One row per longest series of a vehicle's readings with no silence above ``max_gap``.

    Readings are joined to pieces within each hour first, so that a vehicle that sends
    a large part of all readings is spread over many tasks. Pieces, a few per vehicle
    and hour, are then joined to trips. Distances run between successive readings with
    a valid position; the others are passed over.
    """
    gap = F.expr(f"INTERVAL {max_gap}")
    position = F.when(is_located(), F.struct("latitude", "longitude"))
    hours = readings.select("vehicle_id", "event_time", "speed_kmph", F.date_trunc("hour", "event_time").alias("hour"), position.alias("position"))
    span = ["vehicle_id", "hour"]
    in_hour = Window.partitionBy(*span).orderBy("event_time")
    silent = F.coalesce(F.col("event_time") > F.lag("event_time").over(in_hour) + gap, F.lit(False))
    marked = hours.withColumn("silent", silent.cast("int")).withColumn("piece", F.sum("silent").over(in_hour))
    stepped = marked.withColumn("step", _from_last_position(in_hour, "position", "position", "piece"))
    located = F.col("position").isNotNull()
    pieces = stepped.groupBy(*span, "piece").agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count(F.lit(1)).alias("n"),
        F.max("speed_kmph").alias("speed"), F.sum("step").alias("metres"),
        F.min_by("position", F.when(located, F.col("event_time"))).alias("first"),
        F.max_by("position", F.when(located, F.col("event_time"))).alias("last"),
    )
    by_vehicle = Window.partitionBy("vehicle_id").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("end").over(by_vehicle) + gap, F.lit(False))
    joined = pieces.withColumn("apart", apart.cast("int")).withColumn("trip", F.sum("apart").over(by_vehicle))
    between = _from_last_position(by_vehicle, "last", "first", "trip")
    return joined.withColumn("between", between).groupBy("vehicle_id", "trip").agg(
        F.min("start").alias("trip_start"), F.max("end").alias("trip_end"), F.sum("n").alias("reading_count"),
        F.max("speed").alias("max_speed"), (F.sum(F.col("metres") + F.col("between")) / 1000).alias("distance_km"),
    ).drop("trip")


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's trips: when, how many readings, top speed and distance."""
    return trips(tables(spark, root).read("silver_readings"))


def _cells(value: Column, size: float, reach: float) -> Column:
    """The numbers of all cells within ``reach`` of a value."""
    return F.sequence(F.floor((value - reach) / size), F.floor((value + reach) / size))


def encounters(readings: DataFrame, max_distance: float = MEETING_M, max_gap: timedelta = MEETING_GAP) -> DataFrame:
    """One row per two vehicles that came close: how often, when and how close.

    Space and time are cut into cells. A reading visits its own cell and those within its
    reach that come after it, so each two close readings meet in exactly one cell, where
    one of them is at home. Busy cells are split: readings at home are dealt out over
    parts, visits go to each of them.
    """
    spark = readings.sparkSession
    gap = max_gap.total_seconds()
    seconds = F.unix_micros("event_time") / 1e6
    known = readings.where(is_located()).where("vehicle_id IS NOT NULL AND event_time IS NOT NULL")
    places = known.select(vehicle_key().alias("vehicle"), "event_time", "latitude", "longitude", *[c.alias(a) for c, a in zip([*in_space(), seconds], "xyzt", strict=True)])
    # A little more than the limits, so that rounding loses nothing.
    reach = dict.fromkeys("xyz", max_distance * 1.0001 + 0.001) | {"t": gap + 0.001}
    sizes = {axis: CELL * reach[axis] for axis in reach}
    home = F.struct(*[F.floor(F.col(axis) / sizes[axis]).alias(axis) for axis in reach])
    reading = ["vehicle", "event_time", "latitude", "longitude"]

    at_home = places.select(home.alias("cell"), F.struct(*reading).alias("a"))
    visits = places.withColumn("home", home)
    for axis in reach:
        visits = visits.withColumn(axis, F.explode(_cells(F.col(axis), sizes[axis], reach[axis])))
    visits = visits.withColumn("cell", F.struct(*reach)).where("cell >= home").withColumn("at_home", F.expr("cell = home"))
    visits = visits.select("cell", F.struct(*reading, "at_home").alias("b"))
    busy = at_home.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_READINGS).cast("int").alias("parts")).where("parts > 1")
    busy = write_and_read(busy, f"{run_folder(spark, 'encounters')}/busy")
    parts = F.coalesce("parts", F.lit(1))
    at_home = at_home.join(busy, "cell", "left").select("cell", "a", F.pmod(F.xxhash64("a"), parts).cast("int").alias("part"))
    visits = visits.join(busy, "cell", "left").select("cell", "b", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    a, b = F.col("a"), F.col("b")
    metres = great_circle_m(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
    near_in_time = F.abs(F.unix_micros(a["event_time"]) - F.unix_micros(b["event_time"])) <= round(gap * 1e6)
    # Two readings at home in one cell are joined both ways round; one of them counts.
    counts = (a["vehicle"] < b["vehicle"]) | ((a["vehicle"] > b["vehicle"]) & ~b["at_home"])
    close = at_home.join(visits, ["cell", "part"]).where(counts & near_in_time & (metres <= max_distance))
    return close.groupBy(F.least(a["vehicle"], b["vehicle"]).alias("vehicle_a"), F.greatest(a["vehicle"], b["vehicle"]).alias("vehicle_b")).agg(
        F.count(F.lit(1)).alias("close_pairs"),
        F.min(F.least(a["event_time"], b["event_time"])).alias("first_met"),
        F.max(F.greatest(a["event_time"], b["event_time"])).alias("last_met"),
        F.min(metres).alias("min_distance_m"),
    )


def vehicle_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Every two vehicles that came within 100 metres of each other at about the same time."""
    return encounters(tables(spark, root).read("silver_readings"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_LOCATED = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def _metres_sql(a: str, b: str) -> str:
    return (
        f"(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) "
        f"* cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)))))"
    )


VEHICLE_TRIPS_SQL = f"""
WITH gaps AS (
  SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 10 MINUTE, true) AS begins
  FROM silver_readings WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip FROM gaps),
located AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, trip ORDER BY event_time) AS place FROM numbered WHERE {_LOCATED}),
steps AS (
  SELECT a.vehicle_id, a.trip, sum({_metres_sql('a', 'b')}) / 1000 AS km
  FROM located a JOIN located b ON a.vehicle_id = b.vehicle_id AND a.trip = b.trip AND b.place = a.place + 1 GROUP BY ALL)
SELECT vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end, count(*) AS reading_count,
  max(speed_kmph) AS max_speed, coalesce(any_value(km), 0) AS distance_km
FROM numbered LEFT JOIN steps USING (vehicle_id, trip) GROUP BY vehicle_id, trip
"""

# White space and dashes as Unicode has them.
VEHICLE_KEY_SQL = (
    r"translate(regexp_replace(regexp_replace(vehicle_id, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'), '\p{Pd}', '-', 'g'), "
    "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
)

VEHICLE_ENCOUNTERS_SQL = f"""
WITH p AS (SELECT {VEHICLE_KEY_SQL} AS v, event_time, latitude, longitude FROM silver_readings WHERE {_LOCATED}),
close AS (
  SELECT a.v AS vehicle_a, b.v AS vehicle_b, a.event_time AS s, b.event_time AS t, {_metres_sql('a', 'b')} AS m
  FROM p a JOIN p b ON a.v < b.v AND b.event_time BETWEEN a.event_time - INTERVAL 1 MINUTE AND a.event_time + INTERVAL 1 MINUTE)
SELECT vehicle_a, vehicle_b, count(*) AS close_pairs, min(least(s, t)) AS first_met, max(greatest(s, t)) AS last_met,
  min(m) AS min_distance_m
FROM close WHERE m <= 100 GROUP BY ALL
"""
