"""Time helpers for windows and serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(col: str) -> Column:
    """UTC calendar date of a timestamp (the session zone must be UTC)."""
    return F.to_date(F.col(col))
