"""Keeps the longest snapshot of each logged conversation and renders it for training.

Chat services often log a conversation again after every reply. Each log is then a
prefix of the next. A rolling hash over the turns gives every prefix a fingerprint;
conversations whose whole fingerprint is a prefix of a longer one are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

# Turns hashed and rendered together; a longer conversation spans several rows,
# so none has to fit one task.
BLOCK_TURNS = 1024


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns in order: ``at`` counts from 1 within a block of turn numbers."""
    # Repeated log rows collapse before anything is ordered.
    rows = conversations.select("conv_id", "turn", "role", "text").distinct()
    block = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK_TURNS)
    order = W.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.withColumn("block", block).withColumn("at", F.row_number().over(order))


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Add each turn's place in its conversation and the fingerprint of all turns up to it.

    A fingerprint is the exclusive-or of two independent 64-bit hashes of (place,
    role, text), so it can be summed per block first and carried over.
    """
    sizes = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    before = W.partitionBy("conv_id").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    offsets = sizes.withColumn("n_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    placed = turns.join(offsets, ["conv_id", "block"]).withColumn("place", F.col("n_before") + F.col("at"))
    # The leading null flags keep a null role or text apart from an absent column.
    what = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    hashed = placed.withColumn("h1", F.xxhash64(*what)).withColumn("h2", F.xxhash64(F.lit(7), *what))
    blocks = hashed.groupBy("conv_id", "block").agg(F.bit_xor("h1").alias("b1"), F.bit_xor("h2").alias("b2"))
    carried = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(b).over(before), F.lit(0)).alias(c) for b, c in (("b1", "c1"), ("b2", "c2"))])
    running = W.partitionBy("conv_id", "block").orderBy("place").rowsBetween(W.unboundedPreceding, 0)
    return hashed.join(carried, ["conv_id", "block"]).select(
        "conv_id", "block", "place", "role", "text",
        F.bit_xor("h1").over(running).bitwiseXOR(F.col("c1")).alias("p1"),
        F.bit_xor("h2").over(running).bitwiseXOR(F.col("c2")).alias("p2"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """conv_id and n_turns of every conversation that no other one continues.

    Of conversations with equal turns the smallest conv_id stays. Turns are
    compared by place, role and text; repeated rows count once; a null conv_id is
    no conversation.
    """
    prefixes = _with_prefixes(_turns(conversations.where(F.col("conv_id").isNotNull()))).drop("text", "role", "block")
    ends = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("place", "p1", "p2"), "place").alias("end"))
    whole = ends.groupBy("end").agg(F.min("conv_id").alias("conv_id"))
    # A prefix continues if its conversation has one turn more: that turn's row names it.
    longer = prefixes.join(ends, "conv_id").where(F.col("place") < F.col("end.place")).select(F.struct("place", "p1", "p2").alias("end")).distinct()
    return whole.join(longer, "end", "left_anti").select("conv_id", F.col("end.place").alias("n_turns"))


def render(conversations: DataFrame) -> DataFrame:
    """Maximal conversations as ChatML text.

    One row per conversation: conv_id, part (0), n_turns and text. One with turn
    numbers beyond BLOCK_TURNS continues in further parts. A null role renders as
    ``unknown`` and a null text as empty. An empty table gives no rows.
    """
    turns = _turns(conversations.where(F.col("conv_id").isNotNull()))
    line = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n")
    )
    parts = turns.withColumn("line", line).groupBy("conv_id", "block").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"))
    numbered = parts.withColumn("part", F.row_number().over(W.partitionBy("conv_id").orderBy("block")) - 1)
    return numbered.join(maximal_conversations(conversations), "conv_id").select("conv_id", "part", "n_turns", F.array_join("lines.line", "").alias("text"))
