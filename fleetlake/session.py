"""Session settings the pipeline relies on, and where jobs keep their output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Conf key naming the folder under which the jobs write their tables and
# checkpoints. When unset, the cluster's checkpoint folder is used.
WORKSPACE_CONF = "fleetlake.workspace"


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "fleetlake",
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session configured the way the pipeline expects: UTC, AQE on, no web UI.

    ``rocksdb_state`` keeps streaming state in RocksDB, off the JVM heap, for
    deduplication and aggregation state larger than executor memory.
    """
    builder = SparkSession.builder.master(master)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark = (
        builder
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return ensure_utc(spark)


def ensure_utc(spark: SparkSession) -> SparkSession:
    """All clocks are UTC; windows, dates and wall-clock casts depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session writes to.

    Taken from the ``fleetlake.workspace`` setting, else from the cluster's
    ``spark.checkpoint.dir``. Only a local-mode session without either gets a
    new temporary folder (set as its checkpoint folder); on a cluster every
    executor must see the same folder, so there the setting is required.
    """
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or fleetlake.workspace) on the session"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared root. Never reused."""
    return f"{shared_root(spark)}/fleetlake/{job}/run-{uuid.uuid4().hex[:12]}"
