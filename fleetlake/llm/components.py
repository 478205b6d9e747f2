"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node of ``edges`` (a, b); a component is its smallest id.

    Each round points every node at its smallest neighbour, follows the pointers
    to their ends and merges what they join; at least half of the nodes that
    still have an edge disappear. Loops and repeated edges do no harm.
    """
    edges = stored(edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).distinct(), "edges")
    labels = stored(edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("component", F.col("id")), "labels")
    while True:
        edges = edges.where("a <> b")
        if edges.isEmpty():
            return labels
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("root")), "parents")
        while True:
            up = parents.select(F.col("id").alias("root"), F.col("root").alias("above"))
            jumped = stored(parents.join(up, "root", "left").select("id", F.coalesce("above", "root").alias("root"), (F.col("above") < F.col("root")).alias("moved")), "parents")
            parents = jumped.select("id", "root")
            if jumped.where("moved").isEmpty():
                break
        labels = stored(
            labels.join(parents.withColumnRenamed("id", "component"), "component", "left").select("id", F.coalesce("root", "component").alias("component")),
            "labels",
        )
        a, b = (parents.select(F.col("id").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        edges = stored(edges.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).where("a <> b").distinct(), "edges")
