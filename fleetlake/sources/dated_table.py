"""A table that is changed day by day while others read it.

Readers use a view. New rows of a day are written to a folder of their own, together
with the day's other rows; then one statement lets the view take that day from there.
Until then readers see the old rows, after it the new ones. A failed write leaves the
table as it was, days without a change are neither read nor written, and no file is
ever altered or removed. In a catalog that lasts, the table outlives the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import shared_root

# Folders a view may read before the table is written anew as one.
MAX_FOLDERS = 20


class DatedTable:
    """The table behind the view ``name`` (database.view), in days of ``time``.

    The view shows the table's columns and ``day``, the UTC date of ``time``.
    """

    def __init__(self, spark: SparkSession, name: str, time: str):
        self.spark, self.name, self.time = spark, name, time

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def create_over(self, path: str, columns: Iterable[str]) -> None:
        """Begin with the rows of a Parquet table, where they are."""
        self._define(f"SELECT {', '.join(columns)}, to_date({self.time}) AS day FROM parquet.`{path}`")

    def replace_days(self, rows: DataFrame, days: list[int]) -> None:
        """Let ``rows`` be all rows of some days (numbered from 1970-01-01) from now on.

        ``rows`` may be derived from the table itself.
        """
        if not days:
            return
        exists = self.exists()
        source = self._definition() if exists else ""
        rewrite = source.count("parquet.`") >= MAX_FOLDERS
        columns = [c for c in rows.columns if c != "day"]
        new = rows.select(*columns, F.to_date(self.time).alias("day"))
        if rewrite:
            new = new.unionByName(self.rows().where(~in_days(days)))
        path = f"{shared_root(self.spark)}/fleetlake/tables/{self.name}/{uuid.uuid4().hex}"
        # A day's rows lie together, but Spark spreads a busy day over several tasks.
        new.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        fields = ", ".join(columns)
        written = f"SELECT {fields}, CAST(day AS DATE) AS day FROM parquet.`{path}`"
        if exists and not rewrite:
            others = f"NOT coalesce(unix_date(day) IN ({', '.join(map(str, days))}), false)"
            written = f"SELECT {fields}, day FROM ({source}) WHERE {others} UNION ALL {written}"
        self._define(written)

    def _define(self, query: str) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def _definition(self) -> str:
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'View Text'").first().data_type


def in_days(days: list[int]) -> Column:
    """Rows of the given days; folders of other days are not read."""
    return F.coalesce(F.unix_date("day").isin(days), F.lit(False))


def days_of(rows: DataFrame, time: str) -> list[int]:
    """The UTC days in which ``rows`` have a ``time``: one number per day, however many rows."""
    found = rows.select(F.unix_date(F.to_date(time)).alias("day")).where("day IS NOT NULL").distinct()
    return sorted(r.day for r in found.collect())
