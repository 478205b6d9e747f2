"""Read-only reports over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.payload import object_fields
from fleetlake.operators import quality
from fleetlake.operators.cleanse import keep_earliest, reject, stage_counts, validate
from fleetlake.operators.enrich import to_silver
from fleetlake.operators.ingest import parse_messages
from fleetlake.operators.lateness import attach_cutoffs, batch_cutoffs, batch_maxima
from fleetlake.operators.upsert import latest_per_window
from fleetlake.operators.windows import single_metric, window_metrics, window_of
from fleetlake.plans.common import tables, write_and_read
from fleetlake.schemas import BRONZE_COLUMNS, PAYLOAD_FIELDS, WINDOW_METRICS_COLUMNS
from fleetlake.session import run_folder


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its eight typed payload fields, keyed by message_id."""
    return parse_messages(tables(spark, root).read("telemetry_messages"))


def payload_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field name that producers send, with how often, how often null, and how often its value is lost.

    A value is lost if bronze has no such field or the value does not fit the field's type.
    """
    messages = tables(spark, root).read("telemetry_messages")
    # Of a name that repeats within one object, the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = parse_messages(messages.withColumn("object", object_fields()), keep=("object",))
    # Messages without an object give no rows here. A filter for them would move to the scan and parse each body again.
    fields = parsed.lateralJoin(spark.tvf.variant_explode(F.col("object").outer())).where("key IS NOT NULL")
    in_schema = F.col("key").isin(*PAYLOAD_FIELDS)
    read = reduce(lambda found, name: found.when(F.col("key") == name, F.col(name).isNotNull()), PAYLOAD_FIELDS, F.when(F.lit(False), False))
    lost = ~F.is_variant_null("value") & ~F.coalesce(read, F.lit(False))
    return fields.groupBy(F.col("key").alias("field"), in_schema.alias("in_schema")).agg(
        F.count(F.lit(1)).alias("message_count"), F.count_if(F.is_variant_null("value")).alias("null_count"), F.count_if(lost).alias("lost_count")
    )


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows passing the required-field and range rules, before deduplication."""
    return validate(tables(spark, root).read("bronze_readings")).select(*BRONZE_COLUMNS)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows failing a rule, with the first rule broken."""
    return reject(tables(spark, root).read("bronze_readings"))


def silver_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of bronze surviving each silver stage."""
    return stage_counts(tables(spark, root).read("bronze_readings"))


def derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Silver measures and flags of every valid bronze row, repeats kept."""
    return to_silver(validate(tables(spark, root).read("bronze_readings")))


def avg_speed_5min(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per vehicle and 5-minute window of the silver table."""
    return single_metric(tables(spark, root).read("silver_readings"), "avg_speed")


def max_engine_temp_5min(spark: SparkSession, root: str) -> DataFrame:
    """Highest engine temperature per vehicle and 5-minute window of the silver table."""
    return single_metric(tables(spark, root).read("silver_readings"), "max_engine_temp")


def event_count_5min(spark: SparkSession, root: str) -> DataFrame:
    """Readings per vehicle and 5-minute window of the silver table."""
    return single_metric(tables(spark, root).read("silver_readings"), "event_count")


def window_metrics_one_pass(spark: SparkSession, root: str) -> DataFrame:
    """All three window metrics from one scan and one aggregation of silver."""
    return window_metrics(tables(spark, root).read("silver_readings"))


def avg_speed_from_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed per window straight from raw bronze: validate, deduplicate, window."""
    # Only the columns the rules, the key, the survivor choice and the metric need.
    bronze = tables(spark, root).read("bronze_readings").select(
        "vehicle_id", "event_time", "speed_kmph", "engine_temp_c", "ingestion_time"
    )
    return single_metric(keep_earliest(validate(bronze)), "avg_speed")


def geo_invalid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Curated readings with coordinates flagged invalid or unknown."""
    return quality.geo_flagged(tables(spark, root).read("silver_readings"))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated valid readings: copies per key, batches they came in, disagreement."""
    return quality.duplicate_readings(validate(tables(spark, root).read("bronze_readings")))


def ingestion_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion lag per hour: exact count and approximate p50, p95, p99."""
    return quality.delay_quantiles(tables(spark, root).read("silver_readings"))


def resolve_gold_from_batches(spark: SparkSession, root: str) -> DataFrame:
    """Current gold values from per-batch output: each window's latest batch."""
    return latest_per_window(tables(spark, root).read("gold_window_batches")).select(*WINDOW_METRICS_COLUMNS)


def with_stored_cutoffs(rows: DataFrame, counted: Column | None = None) -> DataFrame:
    """Each row with its micro-batch's index and cutoff, from two scans of ``rows``.

    The maxima and cutoffs, one row per micro-batch, are written first. Spark then
    knows their size: it broadcasts them if small and splits large batches if not.
    """
    spark = rows.sparkSession
    maxima = write_and_read(batch_maxima(rows, counted), run_folder(spark, "batch-maxima"))
    return attach_cutoffs(rows, write_and_read(batch_cutoffs(maxima), run_folder(spark, "batch-cutoffs")))


def late_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Silver readings the gold stream discards as too late, with the cutoff each
    was compared with and the micro-batch it arrived in."""
    silver = tables(spark, root).read("silver_readings").select(
        "vehicle_id", "event_time", "ingestion_time"
    )
    windowed = with_stored_cutoffs(silver).withColumn("window", window_of())
    late = F.col("cutoff").isNotNull() & (F.col("window.end") <= F.col("cutoff"))
    return windowed.where(late).withColumn("window_start", F.col("window.start")).select(
        "vehicle_id", "event_time", "ingestion_time", "batch_index", "window_start", "cutoff"
    )


# Reference SQL (DuckDB dialect, over the tables registered under their names),
# stating what the reports above return. Used by the test suite.

_VALID = (
    "vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmph IS NOT NULL "
    "AND engine_temp_c IS NOT NULL AND speed_kmph > 0 AND speed_kmph <= 250 "
    "AND engine_temp_c BETWEEN 60 AND 120"
)

VALID_READINGS_SQL = f"""
SELECT vehicle_id, producer_id, event_time, CAST(speed_kmph AS DOUBLE) AS speed_kmph,
       CAST(engine_temp_c AS DOUBLE) AS engine_temp_c, fuel_level_pct, latitude, longitude, ingestion_time
FROM bronze_readings WHERE {_VALID}
"""

REJECTED_READINGS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN vehicle_id IS NULL OR event_time IS NULL OR speed_kmph IS NULL OR engine_temp_c IS NULL THEN 'missing_field'
    WHEN speed_kmph <= 0 OR speed_kmph > 250 THEN 'speed_out_of_range'
    WHEN engine_temp_c < 60 OR engine_temp_c > 120 THEN 'temperature_out_of_range'
  END AS reason FROM bronze_readings) WHERE reason IS NOT NULL
"""

STAGE_COUNTS_SQL = f"""
SELECT 'bronze' AS stage, count(*) AS row_count FROM bronze_readings
UNION ALL SELECT 'required_fields', count(*) FROM bronze_readings
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmph IS NOT NULL AND engine_temp_c IS NOT NULL
UNION ALL SELECT 'speed_range', count(*) FROM bronze_readings
  WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND speed_kmph IS NOT NULL AND engine_temp_c IS NOT NULL
  AND speed_kmph > 0 AND speed_kmph <= 250
UNION ALL SELECT 'temperature_range', count(*) FROM bronze_readings WHERE {_VALID}
UNION ALL SELECT 'deduplicated', count(*) FROM (SELECT DISTINCT vehicle_id, event_time FROM bronze_readings WHERE {_VALID})
"""

DERIVED_COLUMNS_SQL = f"""
SELECT vehicle_id, producer_id, event_time, CAST(speed_kmph AS DOUBLE) AS speed_kmph,
  round(CAST(speed_kmph AS DOUBLE) * 0.277778, 2) AS speed_mps, speed_kmph > 5 AS is_vehicle_moving,
  CAST(engine_temp_c AS DOUBLE) AS engine_temp_c, engine_temp_c >= 100 AS is_engine_hot,
  fuel_level_pct, latitude, longitude,
  (latitude BETWEEN -90 AND 90) AND (longitude BETWEEN -180 AND 180) AS is_geo_valid,
  ingestion_time, date_diff('second', event_time, ingestion_time) AS ingestion_delay_sec
FROM bronze_readings WHERE {_VALID}
"""

WINDOW_METRICS_SQL = """
SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
  avg(speed_kmph) AS avg_speed, max(engine_temp_c) AS max_engine_temp, count(*) AS event_count
FROM silver_readings GROUP BY 1, 2, 3
"""

AVG_SPEED_SQL = f"SELECT vehicle_id, avg_speed, window_start, window_end FROM ({WINDOW_METRICS_SQL})"
MAX_ENGINE_TEMP_SQL = f"SELECT vehicle_id, max_engine_temp, window_start, window_end FROM ({WINDOW_METRICS_SQL})"
EVENT_COUNT_SQL = f"SELECT vehicle_id, event_count, window_start, window_end FROM ({WINDOW_METRICS_SQL})"

GEO_FLAGGED_SQL = """
SELECT vehicle_id, event_time, latitude, longitude, is_geo_valid FROM silver_readings
WHERE is_geo_valid IS NOT TRUE
"""

DUPLICATE_READINGS_SQL = f"""
SELECT vehicle_id, event_time, count(*) AS row_count, count(DISTINCT ingestion_time) AS batches,
  count(DISTINCT row(producer_id, speed_kmph, engine_temp_c, fuel_level_pct, latitude, longitude)) > 1 AS differing
FROM bronze_readings WHERE {_VALID} GROUP BY vehicle_id, event_time HAVING count(*) >= 2
"""

LATEST_PER_WINDOW_SQL = """
SELECT vehicle_id, window_start, window_end, arg_max(avg_speed, batch_id) AS avg_speed,
  arg_max(max_engine_temp, batch_id) AS max_engine_temp, arg_max(event_count, batch_id) AS event_count
FROM gold_window_batches GROUP BY vehicle_id, window_start, window_end
"""

# Micro-batches of silver in ingestion order, with each one's cutoff.
SILVER_CUTOFFS_SQL = """
SELECT ingestion_time, row_number() OVER w - 1 AS batch_index,
  max(batch_max) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 10 MINUTE AS cutoff
FROM (SELECT ingestion_time, max(event_time) AS batch_max FROM silver_readings GROUP BY ingestion_time)
WINDOW w AS (ORDER BY ingestion_time)
"""

SILVER_WITH_CUTOFFS_SQL = f"""
SELECT s.*, c.batch_index, c.cutoff, time_bucket(INTERVAL 5 MINUTE, s.event_time) AS window_start,
  time_bucket(INTERVAL 5 MINUTE, s.event_time) + INTERVAL 5 MINUTE AS window_end
FROM silver_readings s JOIN ({SILVER_CUTOFFS_SQL}) c USING (ingestion_time)
"""

LATE_READINGS_SQL = f"""
SELECT vehicle_id, event_time, ingestion_time, batch_index, window_start, cutoff
FROM ({SILVER_WITH_CUTOFFS_SQL}) WHERE window_end <= cutoff
"""
