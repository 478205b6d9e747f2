"""The pipeline as deployed: three streams running side by side, linked only
through their tables, each with its own checkpoint and a processing-time trigger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake import config
from fleetlake.schemas import BRONZE_SCHEMA
from fleetlake.streaming.increments import GoldIncrement, SilverIncrement, over_finished_silver
from fleetlake.streaming.jobs import SILVER_QUERY_NAME, Layout, finished_silver
from fleetlake.streaming.runner import read_stream_folder, start_bronze, start_foreach


@dataclass
class RunningPipeline:
    bronze: StreamingQuery
    silver: StreamingQuery
    gold: StreamingQuery

    def queries(self) -> list[StreamingQuery]:
        return [self.bronze, self.silver, self.gold]

    def drain(self) -> None:
        """Process everything available now, stage by stage (for tests and catch-up)."""
        for q in self.queries():
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries():
            q.stop()


def start_pipeline(
    spark: SparkSession,
    messages: DataFrame,
    folder: str,
    interval: str = "1 minute",
    max_ahead: str | None = None,
    compact_every: int = 60,
) -> RunningPipeline:
    """Start bronze, silver and gold under ``folder``; restartable from there.

    Each stream takes only what the one before it has finished, without a
    per-trigger file limit, so a trigger always holds whole ingestion batches. Gold's
    small folders are compacted every ``compact_every`` triggers. With ``max_ahead``,
    readings stamped further than that after their ingestion are discarded.
    """
    layout = Layout(folder)
    # A stream source needs its folder to exist; the hidden marker is skipped by file listings.
    spark.createDataFrame([], BRONZE_SCHEMA).write.mode("ignore").parquet(f"{layout.bronze}/_created")
    bronze = start_bronze(
        messages, layout.bronze, layout.checkpoint("bronze"), available_now=False, interval=interval,
        query_name="bronze_vehicle_stream",
    )
    silver = start_foreach(
        read_stream_folder(spark, layout.bronze, BRONZE_SCHEMA),
        SilverIncrement(layout.silver, layout.seen("silver"), config.LATENESS, max_ahead),
        layout.checkpoint("silver"),
        available_now=False,
        interval=interval,
        query_name=SILVER_QUERY_NAME,
    )
    gold = start_foreach(
        finished_silver(spark, layout),
        over_finished_silver(GoldIncrement(layout.gold, layout.seen("gold"), compact_every=compact_every), layout.silver),
        layout.checkpoint("gold"),
        available_now=False,
        interval=interval,
        query_name="gold_vehicle_window_stream",
    )
    return RunningPipeline(bronze, silver, gold)
