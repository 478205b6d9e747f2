"""Schemas of every layer: bus message, JSON payload, bronze, silver and gold."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# The fixed, all-nullable payload schema applied on read. Speed and temperature
# are integers on the wire, so a decimal such as 72.0 does not fit and is NULL.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("producer_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("speed_kmph", T.IntegerType()),
        T.StructField("engine_temp_c", T.IntegerType()),
        T.StructField("fuel_level_pct", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)

BRONZE_SCHEMA = T.StructType(
    list(PAYLOAD_SCHEMA.fields) + [T.StructField("ingestion_time", T.TimestampType())]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("producer_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("speed_kmph", T.DoubleType()),
        T.StructField("speed_mps", T.DoubleType()),
        T.StructField("is_vehicle_moving", T.BooleanType()),
        T.StructField("engine_temp_c", T.DoubleType()),
        T.StructField("is_engine_hot", T.BooleanType()),
        T.StructField("fuel_level_pct", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_geo_valid", T.BooleanType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("ingestion_delay_sec", T.LongType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

METRIC_TYPES = {
    "avg_speed": T.DoubleType(),
    "max_engine_temp": T.DoubleType(),
    "event_count": T.LongType(),
}


def gold_schema(metric: str) -> T.StructType:
    """Stored schema of a single-metric gold table."""
    return T.StructType(
        [
            T.StructField("vehicle_id", T.StringType()),
            T.StructField(metric, METRIC_TYPES[metric]),
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
        ]
    )


# All three metrics of a window, as the combined gold outputs hold them.
WINDOW_METRICS_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("avg_speed", T.DoubleType()),
        T.StructField("max_engine_temp", T.DoubleType()),
        T.StructField("event_count", T.LongType()),
    ]
)
WINDOW_METRICS_COLUMNS = tuple(f.name for f in WINDOW_METRICS_SCHEMA.fields)

# Per-micro-batch output of the gold stream: the changed windows' running values.
WINDOW_BATCHES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())] + list(WINDOW_METRICS_SCHEMA.fields)
)
