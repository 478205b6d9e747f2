"""Publication of the gold layer: catalog tables for Spark users, typed serving
tables and reporting views for SQL clients.

Every statement is idempotent: tables are external (dropping one never deletes
its files) and views are created or replaced, so publishing twice succeeds and
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake import config
from fleetlake.plans.common import tables
from fleetlake.schemas import METRIC_TYPES
from fleetlake.sources.gold_store import GoldStore

# Gold table of each metric in a table root.
GOLD_TABLES = {
    "speed": "gold_speed_5min",
    "engine_temp": "gold_engine_temp_5min",
    "event_count": "gold_event_count_5min",
}


def _ddl_type(metric: str) -> str:
    return METRIC_TYPES[metric].simpleString()


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def register_table(spark: SparkSession, name: str, location: str, metric: str | None = None) -> None:
    """(Re)register an external table over a location; the files stay untouched.

    With a metric, the table gets the typed serving schema; without, the stored one.
    """
    spark.sql(f"DROP {'VIEW' if _is_view(spark, name) else 'TABLE'} IF EXISTS {name}")
    columns = ""
    if metric is not None:
        columns = (
            f"(vehicle_id STRING, {metric} {_ddl_type(metric)}, "
            "window_start TIMESTAMP, window_end TIMESTAMP) "
        )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {columns}USING parquet LOCATION '{location}'")


def view_sql(view: str, source: str, metric: str) -> str:
    """A reporting view: the gold row, zone-less UTC window bounds and the window length.

    With a path as source (``parquet.`...```), files written later show at once; a
    registered table would keep the listing of its first read.
    """
    return (
        f"CREATE OR REPLACE VIEW {view} AS SELECT vehicle_id, CAST({metric} AS {_ddl_type(metric)}) AS {metric}, "
        "CAST(window_start AS TIMESTAMP_NTZ) AS window_start, "
        "CAST(window_end AS TIMESTAMP_NTZ) AS window_end, "
        "CAST(timestampdiff(MINUTE, date_trunc('MINUTE', window_start), date_trunc('MINUTE', window_end)) AS INT) "
        f"AS window_minutes FROM {source}"
    )


def publish_catalog_tables(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Register each gold location under its default-database name, with its row count."""
    rows = []
    for kind, location in locations.items():
        name = config.CATALOG_TABLES[kind]
        register_table(spark, name, location)
        rows.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return _union(rows)


def publish_serving(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    """Namespace gold, typed serving tables over the gold locations and the three views."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {config.SERVING_NAMESPACE}")
    rows = []
    for kind, location in locations.items():
        metric = config.METRIC_COLUMNS[kind]
        table = config.SERVING_TABLES[kind]
        view = config.SERVING_VIEWS[kind]
        register_table(spark, table, location, metric)
        spark.sql(view_sql(view, f"parquet.`{location}`", metric))
        rows.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count"))
    return _union(rows)


def publish_store(store: GoldStore) -> None:
    """The three gold tables and reporting views over a stream's gold store.

    All are views that resolve the latest batch of each window, so what the stream
    writes later shows at once. Publishing again after a compaction lets them start
    from the newer snapshot.
    """
    spark = store.spark
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {config.SERVING_NAMESPACE}")
    for kind, table in config.SERVING_TABLES.items():
        metric = config.METRIC_COLUMNS[kind]
        if not _is_view(spark, table):
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS {store.current_sql(metric)}")
        spark.sql(view_sql(config.SERVING_VIEWS[kind], table, metric))


def reported_metrics(spark: SparkSession) -> DataFrame:
    """The rows of the three reporting views, matched by window."""
    speed, temp, count = (spark.table(config.SERVING_VIEWS[kind]) for kind in ("speed", "engine_temp", "event_count"))
    window = ["vehicle_id", "window_start", "window_end", "window_minutes"]
    joined = speed.join(temp, window).join(count, window)
    return joined.select(*window[:3], *METRIC_TYPES, "window_minutes")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _locations(spark: SparkSession, root: str) -> dict[str, str]:
    t = tables(spark, root)
    return {kind: t.path(name) for kind, name in GOLD_TABLES.items()}


def gold_catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """Register the three gold locations as default-database tables."""
    return publish_catalog_tables(spark, _locations(spark, root))


def gold_serving_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish namespace gold, its typed tables and its three reporting views."""
    return publish_serving(spark, _locations(spark, root))


def _view(spark: SparkSession, root: str, kind: str) -> DataFrame:
    publish_serving(spark, _locations(spark, root))
    return spark.table(config.SERVING_VIEWS[kind])


def view_speed_5min(spark: SparkSession, root: str) -> DataFrame:
    """Reporting view of average speed per vehicle and window."""
    return _view(spark, root, "speed")


def view_engine_temp_5min(spark: SparkSession, root: str) -> DataFrame:
    """Reporting view of maximum engine temperature per vehicle and window."""
    return _view(spark, root, "engine_temp")


def view_event_count_5min(spark: SparkSession, root: str) -> DataFrame:
    """Reporting view of reading counts per vehicle and window."""
    return _view(spark, root, "event_count")


def live_view_sql(view: str, batches_location: str, metrics: list[str]) -> str:
    """A view resolving the latest batch of each window straight from the batch
    folders: a path-based scan, so batches written later show without redefining it."""
    picked = ", ".join(f"max_by({m}, batch_id) AS {m}" for m in metrics)
    return (
        f"CREATE OR REPLACE VIEW {view} AS SELECT vehicle_id, "
        "CAST(window_start AS TIMESTAMP_NTZ) AS window_start, "
        "CAST(window_end AS TIMESTAMP_NTZ) AS window_end, "
        f"{', '.join(metrics)}, "
        "CAST(timestampdiff(MINUTE, date_trunc('MINUTE', window_start), date_trunc('MINUTE', window_end)) AS INT) "
        f"AS window_minutes FROM (SELECT vehicle_id, window_start, window_end, {picked} "
        f"FROM parquet.`{batches_location}` GROUP BY vehicle_id, window_start, window_end)"
    )


LIVE_VIEWS = {
    "speed": "gold.v_live_vehicle_speed_5min",
    "engine_temp": "gold.v_live_vehicle_eng_temp",
    "event_count": "gold.v_live_vehicle_event_count_5min",
}
LIVE_ALL = "gold.v_live_vehicle_window_metrics_5min"


def publish_live_views(spark: SparkSession, batches_location: str) -> DataFrame:
    """One live view per metric, plus one with all three, over per-batch gold output."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {config.SERVING_NAMESPACE}")
    for kind, view in LIVE_VIEWS.items():
        spark.sql(live_view_sql(view, batches_location, [config.METRIC_COLUMNS[kind]]))
    spark.sql(live_view_sql(LIVE_ALL, batches_location, ["avg_speed", "max_engine_temp", "event_count"]))
    return spark.table(LIVE_ALL)


def live_window_views(spark: SparkSession, root: str) -> DataFrame:
    """Current window metrics served straight from the per-batch gold output."""
    return publish_live_views(spark, tables(spark, root).path("gold_window_batches"))


# Reference SQL (DuckDB dialect) stating what the views above return.


def _view_reference(table: str, metric: str) -> str:
    return f"""
SELECT vehicle_id, {metric}, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
  CAST(date_diff('minute', date_trunc('minute', window_start), date_trunc('minute', window_end)) AS INTEGER) AS window_minutes
FROM {table}
"""


SPEED_VIEW_SQL = _view_reference("gold_speed_5min", "avg_speed")
ENGINE_TEMP_VIEW_SQL = _view_reference("gold_engine_temp_5min", "max_engine_temp")
EVENT_COUNT_VIEW_SQL = _view_reference("gold_event_count_5min", "event_count")

LIVE_WINDOW_METRICS_SQL = """
SELECT vehicle_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
  arg_max(avg_speed, batch_id) AS avg_speed, arg_max(max_engine_temp, batch_id) AS max_engine_temp,
  arg_max(event_count, batch_id) AS event_count,
  CAST(date_diff('minute', date_trunc('minute', window_start), date_trunc('minute', window_end)) AS INTEGER) AS window_minutes
FROM gold_window_batches GROUP BY vehicle_id, window_start, window_end
"""
