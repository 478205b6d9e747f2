"""Table access by name under a root folder, batch and streaming.

A root holds one Parquet table per name, as ``<root>/<name>.parquet``, either a
single file or a folder of part files. Readers apply the stored schema and never
infer one from JSON.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlake.schemas import (
    BRONZE_SCHEMA,
    MESSAGE_SCHEMA,
    SILVER_SCHEMA,
    WINDOW_BATCHES_SCHEMA,
    gold_schema,
)

# Stored schema of each table the pipeline reads.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "telemetry_messages": MESSAGE_SCHEMA,
    "bronze_readings": BRONZE_SCHEMA,
    "silver_readings": SILVER_SCHEMA,
    "gold_window_batches": WINDOW_BATCHES_SCHEMA,
    "gold_speed_5min": gold_schema("avg_speed"),
    "gold_engine_temp_5min": gold_schema("max_engine_temp"),
    "gold_event_count_5min": gold_schema("event_count"),
}


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch scan of a Parquet table; with a schema, only its columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table; the default refuses to overwrite existing data."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class TableRoot:
    """The tables of one environment, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def schema(self, name: str) -> T.StructType:
        return TABLE_SCHEMAS[name]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS.get(name))

    def read_if_present(self, name: str) -> DataFrame | None:
        """The table, or None if it was never written."""
        try:
            return self.read(name)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name])

    def read_stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Incremental scan of a table: the files present now, then any added later.

        The table may be a single file, a folder of part files, or a growing set of
        either named after it.
        """
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(f"{self.root}/{name}*.parquet")


def read_bus_stream(spark: SparkSession, fmt: str, options: dict[str, str], payload_column: str = "value") -> DataFrame:
    """A message-bus stream (for example ``kafka``, where its connector is on the
    classpath) with the payload renamed to ``body``, the column bronze parses.
    Source options such as starting offsets or data-loss handling go here, on
    the reader."""
    raw = spark.readStream.format(fmt).options(**options).load()
    return raw.withColumnRenamed(payload_column, "body")
