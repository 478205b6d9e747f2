"""Business constants of the fleet telemetry pipeline.

Every job takes these as defaults and accepts overrides, so a deployment can
tighten a rule without touching the code that applies it.
"""

from __future__ import annotations

# Key of a reading: one vehicle reports at most once per instant.
READING_KEY = ("vehicle_id", "event_time")

# Key of a gold row: one vehicle in one 5-minute window.
WINDOW_KEY = ("vehicle_id", "window_start", "window_end")

# Fields a reading must carry to be usable at all.
REQUIRED_FIELDS = ("vehicle_id", "event_time", "speed_kmph", "engine_temp_c")

# Accepted speed: above 0 (a parked vehicle is rejected) up to and including 250 km/h.
SPEED_MIN_EXCLUSIVE = 0.0
SPEED_MAX_INCLUSIVE = 250.0

# Accepted engine temperature, both ends included, in degrees Celsius.
TEMP_MIN_INCLUSIVE = 60.0
TEMP_MAX_INCLUSIVE = 120.0

# An engine at or above this temperature is flagged hot.
HOT_ENGINE_C = 100.0

# A vehicle strictly above this speed is flagged moving.
MOVING_KMPH = 5.0

# km/h to m/s factor as the curated table has always used it (not exactly 1/3.6),
# rounded half-up to this many decimals.
KMPH_TO_MPS = 0.277778
MPS_DECIMALS = 2

# Valid coordinate ranges in degrees, both ends included.
LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)

# Tumbling window of the gold metrics and the event-time lateness tolerance.
WINDOW_DURATION = "5 minutes"
LATENESS = "10 minutes"

# Default limit for readings stamped ahead of their own ingestion time.
MAX_AHEAD = "10 minutes"

# Catalog names under which the gold layer is published.
CATALOG_TABLES = {
    "speed": "default.vehicle_speed_5min",
    "engine_temp": "default.vehicle_engine_temp_5min",
    "event_count": "default.vehicle_event_count_5min",
}
SERVING_NAMESPACE = "gold"
SERVING_TABLES = {
    "speed": "gold.vehicle_speed_5min",
    "engine_temp": "gold.vehicle_engine_temp_5min",
    "event_count": "gold.vehicle_event_count_5min",
}
SERVING_VIEWS = {
    "speed": "gold.v_vehicle_speed_5min",
    "engine_temp": "gold.v_vehicle_eng_temp",
    "event_count": "gold.v_vehicle_event_count_5min",
}

# Metric column of each gold table.
METRIC_COLUMNS = {
    "speed": "avg_speed",
    "engine_temp": "max_engine_temp",
    "event_count": "event_count",
}
