"""Removes long passages that occur more than once, by prefix-partitioned suffix trees.

A suffix tree of all texts would show every repeated window of words as an inner
node at least that deep. It is built in parts:

1. Of the short word runs inside a window, the one with the smallest fingerprint is
   its prefix. Equal windows choose equal prefixes, and neighbouring windows mostly
   share one, so stretches of windows go to the part of their prefix together.
   Prefixes found only once lead to a single leaf and are left out.
2. Equal stretches are counted, not compared. Of the others, one example each is
   sent to its part, where the tree's levels are named by doubling: two suffixes
   share a node at depth 2d if they share one at depth d and so do their
   continuations.
3. A prefix with too many different continuations is lengthened to the whole
   window; counting then takes the place of a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlake.llm.storage import join_checked, stored
from fleetlake.llm.words import WordHasher, combine, mix, slices

WINDOW = 35
PREFIX_WORDS = 8
# Windows in one stretch; their marks fit the bits of a long, and the first and the
# last of them together cover every word in between.
STRETCH = 32
# Different continuations up to which a prefix is handled by a tree.
TREE_STRETCHES = 20_000
_PLACE_BITS = np.uint64(28)
# Stretches of one part, about 400 bytes each.
PART_STRETCHES = 50_000


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def _stretches(batch: pa.RecordBatch, hasher: WordHasher) -> dict[str, np.ndarray]:
    """Runs of up to STRETCH consecutive windows of one text that chose the same place as prefix.

    Equal windows in one text choose different places, so no stretch holds both.
    """
    codes, offsets, *_ = hasher.words(batch.column(1))
    if len(codes) < WINDOW:
        return {k: np.zeros(0, np.int64) for k in ("row", "prefix", "start", "n", "content")}
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = combine(codes, WINDOW)
    runs = combine(codes, PREFIX_WORDS)
    # Leftmost smallest run of each window: its place follows the leading hash bits.
    placed = (runs >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(runs), dtype=np.uint64)
    chosen = (_sliding_minimum(placed, WINDOW - PREFIX_WORDS + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    at = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :])
    new = np.ones(len(at), bool)
    new[1:] = (chosen[at[1:]] != chosen[at[:-1]]) | (np.diff(at) != 1)
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    new |= (np.arange(len(at)) - run_start) % STRETCH == 0
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(at)))
    begin, end = at[first], at[first] + n - 1
    content = mix(windows[begin] * np.uint64(3) + mix(windows[end] + n.astype(np.uint64)))
    return {"row": owner[begin], "prefix": runs[chosen[begin]].view(np.int64), "start": begin - offsets[owner[begin]], "n": n, "content": content.view(np.int64)}


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in slices(batches):
        s = _stretches(batch, hasher)
        yield pa.RecordBatch.from_arrays(
            [pa.array(s["prefix"]), pa.array(s["content"]), batch.column(0).take(pa.array(s["row"])), pa.array(s["start"].astype(np.int32)), pa.array(s["n"].astype(np.int32))],
            names=["prefix", "content", "id", "start", "n"],
        )


def _cut_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word fingerprints of wanted stretches; each text comes with its list of them."""
    hasher = WordHasher()
    for batch in slices(batches):
        codes, offsets, *_ = hasher.words(batch.column(1))
        prefix, content, words = [], [], []
        for row, wanted in enumerate(batch.column(2).to_pylist()):
            for w in wanted:
                begin = int(offsets[row]) + w["start"]
                prefix.append(w["prefix"])
                content.append(w["content"])
                words.append(codes[begin : begin + w["n"] + WINDOW - 1].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(prefix, pa.int64()), pa.array(content, pa.int64()), pa.array(words, pa.binary())], names=["prefix", "content", "words"])


def deep_nodes(words: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with ``depth`` words before their sequence's end, and the node each reaches there.

    ``ends`` gives, per position, the end of its sequence. Equal nodes mean equal words.
    """
    at = np.arange(len(words))
    node = np.unique(words, return_inverse=True)[1]
    reached = 1
    while reached < depth:
        # The continuation starts ``step`` words on and has its name at the same depth.
        step = min(reached, depth - reached)
        named = np.full(len(words), -1)
        named[at] = node
        fits = at + reached + step <= ends[at]
        at = at[fits]
        node = np.unique(node[fits] * len(words) + named[at + step], return_inverse=True)[1]
        reached += step
    return at, node


def _subtrees(key: tuple, table: pa.Table) -> pa.Table:
    """Marks the windows of each example that another place of the same part repeats."""
    raw = table.column("words").to_pylist()
    sizes = np.array([len(r) // 8 for r in raw])
    ends = np.cumsum(sizes)
    words = np.frombuffer(b"".join(raw), np.uint64)
    at, node = deep_nodes(words, np.repeat(ends, sizes), WINDOW)
    repeated = at[np.bincount(node)[node] > 1]
    owner = np.searchsorted(ends, repeated, "right")
    marks = np.zeros(len(raw), np.int64)
    np.bitwise_or.at(marks, owner, np.int64(1) << (repeated - (ends - sizes)[owner]))
    return pa.table({"prefix": table.column("prefix"), "content": table.column("content"), "marks": pa.array(marks)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the given examples by its own fingerprint."""
    for batch in batches:
        found = [combine(np.frombuffer(r, np.uint64), WINDOW) for r in batch.column(2).to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        bits = np.concatenate([np.int64(1) << np.arange(len(f)) for f in found]) if found else np.zeros(0, np.int64)
        whole = np.concatenate(found).view(np.int64) if found else bits
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(whole), pa.array(bits)], names=["prefix", "content", "whole", "bit"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """``id, start, marks``: bit i is set if the window at word start + i also occurs elsewhere."""
    every = stored(texts.mapInArrow(_find_stretches, "prefix long, content long, id long, start int, n int"), "stretches")
    # Counts are written before they meet the rows they came from: only then can Spark split a hot key in the join.
    shared = every.groupBy("prefix").agg(F.count("*").alias("places")).where("places > 1").select("prefix")
    found = stored(every.join(stored(shared, "shared-prefixes"), "prefix", "left_semi"), "shared-stretches")

    kinds = found.groupBy("prefix", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("example"))
    kinds = stored(kinds, "stretch-kinds")
    prefixes = kinds.groupBy("prefix").agg(F.count("*").alias("kinds")).where("kinds > 1")
    several = stored(kinds.join(stored(prefixes, "prefix-kinds"), "prefix"), "prefixes")

    wanted = several.groupBy(F.col("example.id").alias("id")).agg(F.collect_list(F.struct("prefix", "content", "example.start", "example.n")).alias("wanted"))
    n_kinds = several.count()
    cut = join_checked(texts, wanted, ["id"], "inner", n_kinds).select("id", "text", "wanted").mapInArrow(_cut_examples, "prefix long, content long, words binary")
    examples = stored(cut, "examples").join(several.select("prefix", "content", "kinds"), ["prefix", "content"])

    parts = F.pmod(F.xxhash64("prefix"), F.lit(n_kinds // PART_STRETCHES + 1))
    trees = (
        examples.where(F.col("kinds") <= TREE_STRETCHES).select("prefix", "content", "words", parts.alias("part"))
        .groupBy("part").applyInArrow(_subtrees, "prefix long, content long, marks long")
    )
    crowded = examples.where(F.col("kinds") > TREE_STRETCHES).select("prefix", "content", "words")
    windows = stored(crowded.mapInArrow(_windows, "prefix long, content long, whole long, bit long"), "single-windows")
    twice = windows.groupBy("whole").agg(F.count("*").alias("places")).where("places > 1")
    counted = windows.join(stored(twice, "repeated-single-windows"), "whole", "left_semi").groupBy("prefix", "content").agg(F.bit_or("bit").alias("marks"))

    # Copies of a stretch repeat all its windows, whatever the tree says.
    copied = kinds.where("copies > 1").select("prefix", "content", F.expr("shiftleft(1L, example.n) - 1").alias("marks"))
    marks = trees.unionByName(counted).where("marks <> 0").unionByName(copied).groupBy("prefix", "content").agg(F.bit_or("marks").alias("marks"))
    return found.join(stored(marks, "stretch-marks"), ["prefix", "content"]).select("id", "start", "marks")


def repeated_spans(windows: DataFrame) -> DataFrame:
    """``id, start, end``: the words that repeated windows cover, as separate stretches of each text."""
    # The windows of a row start less than a window apart, so they cover words without a gap.
    covered = windows.selectExpr("id", "start + bit_count((marks & -marks) - 1) as start", f"start + length(bin(marks)) - 1 + {WINDOW} as end")
    before = W.partitionBy("id").orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    opened = covered.withColumn("new", F.coalesce(F.max("end").over(before) < F.col("start"), F.lit(True)).cast("int"))
    upto = W.partitionBy("id").orderBy("start", "end").rowsBetween(W.unboundedPreceding, 0)
    return opened.withColumn("span", F.sum("new").over(upto)).groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("span")


def _drop_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for text, marked in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            words = (text.as_py() or "").encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for m in marked or ():
                change[m["start"]] += 1
                change[m["end"]] -= 1
            gone = np.cumsum(change[:-1]) > 0
            kept = b" ".join(words if not gone.any() else [words[i] for i in np.flatnonzero(~gone)])
            out.append((len(words), int(gone.sum()), kept))
        n, removed, kept = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` of every document.

    A word goes if it lies in a window of 35 consecutive words that also starts
    anywhere else, the same text included; every occurrence goes, judged on the
    input. Kept words are joined by single spaces. Words are runs without ASCII
    white space. Null and shorter texts lose nothing. Rows without doc_id are left
    out, doc_id must be unique, and other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    repeated = stored(repeated_spans(repeated_windows(texts)), "repeated-spans")
    marked = repeated.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("marked"))
    return join_checked(texts, marked, ["id"], "left", repeated.count()).select("id", "text", "marked").mapInArrow(
        _drop_words, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document the words removed as repeated passages and a digest of the text kept."""
    kept = without_repeats(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
