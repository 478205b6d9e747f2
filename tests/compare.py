"""Comparison of a Spark result with a DuckDB reference query, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "telemetry_messages",
    "bronze_readings",
    "silver_readings",
    "gold_window_batches",
    "gold_speed_5min",
    "gold_engine_temp_5min",
    "gold_event_count_5min",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, cols_in_order):
    return Counter(tuple(_norm(r[c]) for c in cols_in_order) for r in rows)


def spark_rows(df):
    """Collected rows with timestamps as naive UTC values."""
    out = []
    for r in df.toLocalIterator():
        out.append(r.asDict())
    return out


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places); else a short report."""
    cols, ref = duckdb_rows(folder, sql)
    if set(cols) != set(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} reference {cols}"
    got = normalized(spark_rows(spark_df), cols)
    want = normalized([dict(zip(cols, r)) for r in ref], cols)
    if got == want:
        return None
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return f"rows {sum(got.values())} vs {sum(want.values())}; extra {extra}; missing {missing}"
