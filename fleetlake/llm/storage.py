"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.plans.common import write_and_read
from fleetlake.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and scan it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return write_and_read(df, run_folder(df.sparkSession, f"llm-{name}"))


# Rows of a few numbers up to this many go to every executor; more are shuffled.
SMALL_ROWS = 1_000_000


def join_checked(left: DataFrame, right: DataFrame, on: list[str], how: str, n_values: int | None = None) -> DataFrame:
    """Join that sends ``right`` to all executors if its counted size allows, so that
    the texts in ``left`` stay where they are; otherwise Spark shuffles both.
    ``n_values`` is that size if rows of ``right`` hold lists."""
    size = right.count() if n_values is None else n_values
    return left.join(F.broadcast(right) if size <= SMALL_ROWS else right, on, how)
