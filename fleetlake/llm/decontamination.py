"""Finds passages of benchmark items in documents with Wu-Manber multi-pattern search.

The alphabet is words, not characters. Patterns are all runs of ``window``
consecutive item words (a shorter item is one pattern). While scanning, the last
two words under the search window look up how far the window can move without
missing a pattern; only where that shift is zero are the patterns ending in these
two words compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import NOT_ALPHANUMERIC

_FOLD = bytes(32 if b in NOT_ALPHANUMERIC else b + 32 if 65 <= b <= 90 else b for b in range(256))
SPANS_SCHEMA = "doc_id long, n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>"


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class PatternTables:
    """Shift and bucket tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.longest_shift = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict = defaultdict(dict)
        for words, items in patterns.items():
            for end in range(self.block, length + 1):
                key = words[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.longest_shift), length - end)
            self.buckets[words[length - self.block :]][words] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence of a pattern."""
        length, block, shift, default = self.length, self.block, self.shift, self.longest_shift
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block : end])
            step = shift.get(key, default)
            if step:
                end += step
                continue
            items = self.buckets[key].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_tables(items: list[tuple[str, str | None]], window: int) -> list[PatternTables]:
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[at : at + size])].add(item_id)
    return [PatternTables(n, dict(found)) for n, found in sorted(by_length.items())]


def scan(words: list[bytes], tables: list[PatternTables]) -> tuple[list[dict], list[str]]:
    """Merged word spans covered by occurrences, and the named items they belong to."""
    found, items = [], set()
    for table in tables:
        for start, of in table.search(words):
            found.append((start, start + table.length))
            items |= of
    spans: list[dict] = []
    for start, end in sorted(found):
        if spans and start <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], end)
        else:
            spans.append({"start": start, "end": end})
    return spans, sorted(items - {None})


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """Word spans of every document that occur in a benchmark item.

    ``docs`` (doc_id, text) gives one row per document: doc_id, n_words, spans
    (half-open, merged, in order) and item_ids (distinct, sorted as strings).
    ``benchmark`` (item_id, text) is sent to the executors in blocks of about
    ``block_chars`` characters; each further block costs one more pass over the
    documents. Null and empty texts have no words, match nothing and, as items,
    are never found. Repeated items count once; an item with a null id hits
    words but is not named. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("item_text"))
    total = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    n_blocks = -(-total // block_chars) or 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def one_pass(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = build_tables(shared.value, window)
            for batch in batches:
                out = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    words = split_words(text.as_py())
                    spans, of = scan(words, tables)
                    out.append((doc_id, len(words), spans, of))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _ARROW_TYPES, strict=True)] if out else [pa.array([], t) for t in _ARROW_TYPES],
                    names=["doc_id", "n_words", "spans", "item_ids"],
                )

        return texts.mapInArrow(search, SPANS_SCHEMA)

    found = [one_pass(b) for b in range(n_blocks)]
    return found[0] if n_blocks == 1 else _merge_passes(reduce(DataFrame.unionAll, found))


_ARROW_TYPES = [
    pa.int64(),
    pa.int64(),
    pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    pa.list_(pa.string()),
]


def _merge_passes(found: DataFrame) -> DataFrame:
    """One row per document from one row per document and benchmark block."""
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    return (
        found.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), spans.alias("all_spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        .selectExpr(
            "doc_id", "n_words",
            """aggregate(all_spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
                 case when size(done) > 0 and s.start <= element_at(done, -1).end
                      then concat(slice(done, 1, size(done) - 1),
                                  array(named_struct('start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end))))
                      else concat(done, array(s)) end) as spans""",
            "item_ids",
        )
    )


def overlap_report(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words inside benchmark passages, and a digest of the items found."""
    found = benchmark_spans(docs, benchmark, window)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """The documents that contain no benchmark passage, with all their columns.

    Each row is judged where its text is, so nothing is shuffled, and null or repeated
    ids change nothing. Every further ``block_chars`` of benchmark text cost one more
    look at the documents that are still clean.
    """
    items = benchmark.select(F.lit(None).cast("string"), F.col("text").alias("item_text"))
    total = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    n_blocks = -(-total // block_chars) or 1

    def clean_of(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        rows = items.where(F.pmod(F.xxhash64("item_text"), F.lit(n_blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = build_tables(shared.value, window)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text"))
                yield batch.filter(pa.array([not scan(split_words(t.as_py()), tables)[0] for t in texts], pa.bool_()))

        return keep

    for block in range(n_blocks):
        docs = docs.mapInArrow(clean_of(block), docs.schema)
    return docs
