"""Exact Jaccard self-join on word shingles with token-combination prefixes.

Two sets can only be similar if their prefixes (their first elements in one global
order) meet. Shingles that many documents share come last in that order. Where a
prefix still reaches them, it is extended and indexed by pairs of such shingles
instead of single ones, since pairs are far more selective. Small bit sketches tell
for most candidates that they differ too much; the others are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.components import components
from fleetlake.llm.storage import join_checked, stored
from fleetlake.llm.words import SMALL_SLICE_BYTES, WHITE_SPACE, WordHasher, combine, mix, slices

SHINGLE_WORDS = 5
# Similar: 100 * |intersection| >= 75 * |union|.
PERCENT = 75
# A shingle is frequent from this many documents on. Only the size of the index
# depends on it, never the result.
FREQUENT = 64
_SEEN_LOCALLY = 8
# Frequent shingles spread too thinly to be seen locally show up as signatures of
# this many documents; the index is then built again with them.
CROWDED = 2000
# At most this many frequent shingles are told apart (32 MB on each executor); the
# most frequent come first and the rest counts as rare.
FREQUENT_KEPT = 4_000_000
# Documents compared with one leader by one task.
MEMBERS_PER_TASK = 2000
# 64-bit numbers in the sketch of a set. They tell sets of up to about 1,500 shingles
# apart well; for longer ones more pairs are left to be compared in full.
SKETCH_LONGS = 16
# Sets sketched at once; each takes about 16 kB meanwhile.
SKETCHED_SETS = 500
# Sets under one signature are told apart by their sketches as they are paired from
# this many on, and after that if they are fewer.
LARGE_GROUP = 500


def shingle_sets(texts: pa.Array, hasher: WordHasher) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    codes, offsets, *_ = hasher.words(texts)
    runs = combine(codes, SHINGLE_WORDS)
    for start, end in pairwise(offsets.tolist()):
        n = end - start
        if n >= SHINGLE_WORDS:
            yield np.unique(runs[start : end - SHINGLE_WORDS + 1])
        elif n:
            yield combine(codes[start:end], n) ^ np.uint64(n)
        else:
            yield np.zeros(0, np.uint64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set one bit per class of shingles: whether it has an odd number of them.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = 64 * SKETCH_LONGS
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (mix(np.concatenate(sets)) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(row * bits + place, minlength=len(sets) * bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(sets), SKETCH_LONGS)


def _batch(columns: list, schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)], names=[n for n, _ in schema])


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and sketch of every document's set, then shingles that several of them hold."""
    hasher = WordHasher(WHITE_SPACE, fold_case=True)
    schema = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_code", pa.int64()), ("set_check", pa.int64()), ("sketch", pa.list_(pa.int64())), ("shingle", pa.int64()), ("n_docs", pa.int64())]
    for batch in slices(batches):
        sets = list(shingle_sets(batch.column(1), hasher))
        codes = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        checks = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
        drawn = [sketch for at in range(0, len(sets), SKETCHED_SETS) for sketch in sketches(sets[at : at + SKETCHED_SETS])]
        nothing = [None] * len(sets)
        yield _batch([batch.column(0), [len(s) for s in sets], codes, checks, drawn, nothing, nothing], schema)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        often = counts >= _SEEN_LOCALLY
        nothing = [None] * int(often.sum())
        yield _batch([nothing, nothing, nothing, nothing, nothing, shingles[often].view(np.int64), counts[often]], schema)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int, int]:
    """What a set is indexed by, how many of its shingles that leaves out, and how
    many signatures (the first ones) are single shingles.

    Similar sets share at least one signature.

    A similar set lacks at most ``missing`` of these shingles. So ``missing + 1``
    rare ones meet it in one at least. If there are fewer, all of them are taken
    and frequent ones added: these are dealt into classes, and of c shingles in a
    class, at least c - 1 must be missing before no pair is left. Classes are
    as many as fit the larger set of a pair, hence one index for each size band
    that the larger one can be in.
    """
    missing = len(shingles) * (100 - PERCENT) // 100
    place = np.searchsorted(frequent, shingles)
    common = np.zeros(len(shingles), bool)
    if len(frequent):
        common = frequent[np.minimum(place, len(frequent) - 1)] == shingles
    rare = shingles[~common][: missing + 1]
    needed = missing + 1 - len(rare)
    if needed <= 0:
        return rare, len(shingles) - len(rare), len(rare)
    common_ones, found = shingles[common], [rare]
    for band in {len(shingles).bit_length(), (len(shingles) * 100 // PERCENT).bit_length()}:
        classes = (mix(common_ones) % np.uint64(max(1, (1 << band) // 8))).astype(np.int64)
        first = np.zeros(len(common_ones), bool)
        first[np.unique(classes, return_index=True)[1]] = True
        gained = np.cumsum(~first)
        # Only a single shingle is too few for a pair, and its set is similar to no other.
        end = min(int(np.searchsorted(gained, needed)) + 1, len(common_ones))
        order = np.argsort(classes[:end], kind="stable")
        grouped, members = classes[:end][order], common_ones[:end][order]
        for step in range(1, end):
            same = grouped[step:] == grouped[:-step]
            if not same.any():
                break
            found.append(mix(members[:-step][same] * np.uint64(3) + members[step:][same] + np.uint64(band)))
    # Signatures of pairs don't count shingles, so nothing is said about the rest.
    return np.concatenate(found), len(shingles), len(rare)


def _index(frequent: np.ndarray):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE, fold_case=True)
        schema = [("signature", pa.int64()), ("id", pa.int64()), ("n", pa.int32()), ("rest", pa.int32()), ("single", pa.bool_())]
        for batch in slices(batches, size=SMALL_SLICE_BYTES):
            ids, sets = batch.column(0).to_numpy(), list(shingle_sets(batch.column(1), hasher))
            found = [signatures(s, frequent) if len(s) else (s, 0, 0) for s in sets]
            sizes = [len(f) for f, _, _ in found]
            n, rest = np.array([len(s) for s in sets], np.int32), np.array([r for _, r, _ in found], np.int32)
            single = np.concatenate([np.arange(len(f)) < singles for f, _, singles in found])
            yield _batch([np.concatenate([f for f, _, _ in found]).view(np.int64), *(np.repeat(x, sizes) for x in (ids, n, rest)), single], schema)

    return index


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by leader with the leader's own set first: the members similar to it."""
    leader, own = None, np.zeros(0, np.uint64)
    for batch in batches:
        a, b = [], []
        for of, salt, is_member, doc_id, raw in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            shingles = np.frombuffer(raw, np.uint64)
            if not is_member:
                leader, own = (of, salt), shingles
            elif leader == (of, salt):
                at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                both = int((own[at] == shingles).sum())
                if 100 * both >= PERCENT * (len(own) + len(shingles) - both):
                    a.append(of)
                    b.append(doc_id)
        yield _batch([a, b], [("a", pa.int64()), ("b", pa.int64())])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(WHITE_SPACE, fold_case=True)
    for batch in slices(batches, size=SMALL_SLICE_BYTES):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), hasher)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["id", "shingles"])


def verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar.

    Each a is a leader; its members are dealt into parts of bounded size, and its
    set is sent to each part.
    """
    parts = stored(pairs.groupBy("a").agg((F.floor(F.count("*") / MEMBERS_PER_TASK) + 1).alias("parts")), "leader-parts")
    members = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(True).alias("is_member"), F.col("b").alias("id"))
    leaders = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"), F.lit(False).alias("is_member"), F.col("a").alias("id"))
    wanted = stored(members.union(leaders), "comparisons")
    involved = join_checked(texts, wanted.select("id").distinct(), ["id"], "left_semi")
    sets = involved.mapInArrow(_with_sets, "id long, shingles binary")
    rows = join_checked(sets, wanted, ["id"], "inner").select("a", "part", "is_member", "id", "shingles")
    dealt = rows.repartition("a", "part").sortWithinPartitions("a", "part", "is_member")
    return stored(dealt.mapInArrow(_similar, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents link when the Jaccard similarity of their sets of 5-word shingles
    (white-space words, A-Z lower-cased) is at least 0.75; component_id is the
    smallest doc_id reachable by links. Null, empty and wordless texts have an
    empty set and link with nothing. Rows without doc_id are left out; other
    columns are ignored.

    Equal sets are represented by their smallest doc_id. Documents under one
    signature are first compared with a leader only. Once the links found are
    merged, just those that are still apart have to be compared further.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    profile = stored(texts.mapInArrow(_profile, "doc_id long, n_shingles long, set_code long, set_check long, sketch array<long>, shingle long, n_docs long"), "shingle-profile")
    sets = profile.where("doc_id is not null")
    same = ["n_shingles", "set_code", "set_check"]
    firsts = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    # Written first, so that Spark can split a set with many copies in the join.
    copies = stored(sets.join(stored(firsts.drop("copies"), "repeated-sets"), same, "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")), "copies")

    frequent = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= FREQUENT)
    known = frequent.orderBy(F.desc("n"), "shingle").limit(FREQUENT_KEPT).select("shingle").toPandas()["shingle"]
    known = np.sort(known.to_numpy(np.int64).view(np.uint64))

    others = copies.where("doc_id <> first_id").select(F.col("doc_id").alias("id"))
    distinct = join_checked(texts, others, ["id"], "left_anti")
    shared = _shared_signatures(distinct, known)
    led = _possible(shared.where("id <> leader.id").select(F.col("leader").alias("a"), F.struct("id", "n", "rest").alias("b")))
    best = stored(led.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b"), "leaders")
    drawn = sets.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "sketch").alias("drawn"))
    links = verified(distinct, _near_in_sketch(best, drawn))
    labels = components(links)
    apart = stored(_near_in_sketch(_still_apart(shared, labels, drawn).join(best, ["a", "b"], "left_anti"), drawn), "apart")
    if not apart.isEmpty():
        labels = components(links.union(verified(distinct, apart)))
    return copies.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def _shared_signatures(texts: DataFrame, known: np.ndarray) -> DataFrame:
    """``signature, id, n, rest, leader`` of every set under a signature that several have.

    ``known`` are the frequent shingles found so far. The leader is the set with the smallest id.
    Most signatures belong to one set only, so they are sent once and never written.
    """
    same = Window.partitionBy("signature")
    while True:
        index = texts.mapInArrow(_index(known), "signature long, id long, n int, rest int, single boolean")
        met = index.select("*", F.count("*").over(same).alias("size"), F.min(F.struct("id", "n", "rest")).over(same).alias("leader"))
        shared = stored(met.where("size > 1"), "signatures")
        crowded = shared.where(F.col("single") & (F.col("size") >= CROWDED)).select("signature", "size").distinct().orderBy(F.desc("size"), "signature")
        more = crowded.limit(max(0, FREQUENT_KEPT - len(known))).select("signature").toPandas()["signature"]
        if not len(more):
            return shared.drop("single", "size")
        known = np.union1d(known, more.to_numpy(np.int64).view(np.uint64))


def _possible(met: DataFrame) -> DataFrame:
    """Pairs (a, b) that can be similar, from one row for each signature they share.

    All they have in common lies among the signatures shared or in what one of
    the two left out of its own, so both together must reach the needed overlap.
    """
    most = F.col("shared") + F.greatest("a.rest", "b.rest")
    return (
        met.groupBy("a", "b").agg(F.count("*").alias("shared"))
        .where((100 + PERCENT) * most >= PERCENT * (F.col("a.n") + F.col("b.n")))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "shared")
    )


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two sets can be similar, from their sizes and sketches."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return (100 + PERCENT) * (total - differ) >= 2 * PERCENT * total


def _near_in_sketch(pairs: DataFrame, drawn: DataFrame) -> DataFrame:
    """The pairs (a, b) that can be similar; ``drawn`` has size and sketch of each id."""
    a, b = (drawn.select(F.col("id").alias(x), F.col("drawn").alias(f"drawn_{x}")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").where(_may_be_similar("drawn_a", "drawn_b")).select("a", "b")


def _still_apart(shared: DataFrame, labels: DataFrame, drawn: DataFrame) -> DataFrame:
    """Pairs under one signature that are in different components and can be similar.

    Pairs in a large group are judged by their sketches at once, as near copies of one
    text share many signatures, and most of them may still differ too much.
    """
    placed = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_groups = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")).where("low < high").select("signature", "size")
    rows = stored(placed.join(stored(open_groups, "open-groups"), "signature").select("signature", "size", F.struct("id", "n", "rest").alias("set"), "component"), "open-signatures")

    def pairs(rows: DataFrame, also: Column) -> DataFrame:
        near = (F.col("a.set.n") * 100 >= F.col("b.set.n") * PERCENT) & (F.col("b.set.n") * 100 >= F.col("a.set.n") * PERCENT)
        apart = (F.col("a.set.id") < F.col("b.set.id")) & (F.col("a.component") != F.col("b.component"))
        met = rows.alias("a").join(rows.alias("b"), (F.col("a.signature") == F.col("b.signature")) & apart & near & also)
        return met.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))

    small, large = rows.where(F.col("size") < LARGE_GROUP), rows.where(F.col("size") >= LARGE_GROUP)
    large = stored(large.join(drawn, F.col("set.id") == F.col("id")).select("signature", "set", "component", "drawn"), "large-groups")
    in_large = pairs(large, _may_be_similar("a.drawn", "b.drawn")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    # A pair that also meets in a large group is found there, whatever is counted here.
    return _possible(pairs(small, F.lit(True))).select("a", "b").union(in_large).distinct()


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates, and of each group the one with the smallest doc_id."""
    repeated = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return join_checked(docs, repeated, ["doc_id"], "left_anti").select(*[f"`{c}`" for c in docs.columns])
