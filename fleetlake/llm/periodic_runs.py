"""Finds stretches of text that repeat one after the other, with enhanced suffix arrays.

A run is a stretch of words that keeps a period: each word equals the one a period
later. Its last square (two equal halves) branches: the halves go on differently. In
the suffix array the starts of both halves then lie in one LCP interval as deep as the
period, but in different children of it. So for every interval the suffixes of all
children but the largest are tested: does the suffix a period before or after lie in
the same interval? Each suffix is in a smaller child at most log n times. Squares found
are rotated to the left as far as the words allow, which gives the whole run.

Only stretches in which every word belongs to a repeated group of words can hold a
run; the arrays are built over these, all of a batch together, and everything is done
on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import WordHasher, combine, mix, slices

# Words in the shortest run. A run also holds its period twice.
MIN_WORDS = 12
# Every run shares this many words with itself one period on.
SEED = MIN_WORDS // 2
# Words sorted at once, about 500 bytes each; only a longer repetitive stretch takes more.
ARRAY_WORDS = 1 << 18

SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed_text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ARROW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed_text", pa.string())])


def _expand(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [first, first + size), and the range each belongs to."""
    owner = np.repeat(np.arange(len(first)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + first[owner], owner


class EnhancedSuffixArray:
    """Suffix array, its inverse and LCP values of sequences laid end to end.

    ``ends`` gives for every position the end of its sequence; no suffix reaches past it,
    and an LCP interval holds suffixes of one sequence. ``names[k]`` numbers the runs of
    2**k words by content, so that equal numbers mean equal words; they are what the
    suffixes are sorted by.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        n = len(words)
        self.ends = ends
        at = np.arange(n)
        word = np.unique(words, return_inverse=True)[1]
        # Words of different sequences get different numbers, so that their suffixes never meet.
        name = np.unique(ends * n + word, return_inverse=True)[1] + 1
        self.names = []
        while True:
            self.names.append(name.astype(np.int32))
            later = at + (1 << (len(self.names) - 1))
            key = name * (n + 1) + np.where(later < ends, name[np.minimum(later, n - 1)], 0)
            order = np.argsort(key, kind="stable")
            new = np.ones(n, np.int64)
            new[1:] = key[order[1:]] != key[order[:-1]]
            name = np.empty(n, np.int64)
            name[order] = np.cumsum(new)
            if name.max() == n:
                break
        self.order, self.rank = order, name - 1
        self.lcp = np.zeros(n + 1, np.int64)
        self.lcp[1:n] = self.common(order[:-1], order[1:], forward=True)

    def common(self, a: np.ndarray, b: np.ndarray, forward: bool, begins: np.ndarray | None = None) -> np.ndarray:
        """Equal words from positions a and b on, or before them back to ``begins``."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            size, name = 1 << k, self.names[k]
            if forward:
                x, y = a + total, b + total
                fits = (x + size <= self.ends[a]) & (y + size <= self.ends[b])
            else:
                x, y = a - total - size, b - total - size
                fits = (x >= begins) & (y >= begins)
            x, y = np.where(fits, x, 0), np.where(fits, y, 0)
            total += np.where(fits & (name[x] == name[y]), size, 0)
        return total


def _nearest_smaller(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every index the nearest smaller value before (-1: none) and after it (n: none)."""
    n = len(values)
    lows = [values]
    while (2 << (len(lows) - 1)) <= n:
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    before, after = np.arange(n), np.arange(n) + 1
    for k in range(len(lows) - 1, -1, -1):
        size, low = 1 << k, lows[k]
        fits = before >= size
        before = np.where(fits & (low[np.where(fits, before - size, 0)] >= values), before - size, before)
        fits = after + size <= n
        after = np.where(fits & (low[np.where(fits, after, 0)] >= values), after + size, after)
    return before - 1, after


def runs_of(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start, then period."""
    none = np.zeros(0, np.int64)
    if not len(words):
        return none, none, none
    array = EnhancedSuffixArray(words, ends)
    begins = np.searchsorted(ends, ends, "left")
    # LCP intervals: [first, last] in the array, cut into children where the LCP equals their depth.
    cuts = np.flatnonzero(array.lcp > 0)
    if not len(cuts):
        return none, none, none
    low, high = _nearest_smaller(array.lcp)
    first, last, depth = low[cuts], high[cuts] - 1, array.lcp[cuts]
    by = np.lexsort((cuts, last, first))
    cuts, first, last, depth = cuts[by], first[by], last[by], depth[by]
    new = np.ones(len(cuts), bool)
    new[1:] = (first[1:] != first[:-1]) | (last[1:] != last[:-1])
    # Every cut ends one child; the last child of an interval follows its last cut.
    left = np.where(new, first, np.roll(cuts, 1))
    final = np.roll(new, -1)
    child_first = np.concatenate([left, cuts[final]])
    child_size = np.concatenate([cuts - left, last[final] + 1 - cuts[final]])
    interval = np.concatenate([np.cumsum(new), np.cumsum(new)[final]]) - 1
    by = np.lexsort((child_size, interval))
    largest = np.ones(len(by), bool)
    largest[:-1] = interval[by][1:] != interval[by][:-1]
    small = by[~largest]
    opening = np.flatnonzero(new)[interval[small]]
    slots, child = _expand(child_first[small], child_size[small])
    suffix, opening = array.order[slots], opening[child]
    period, first, last = depth[opening], first[opening], last[opening]

    found = []
    for a, b in ((suffix, suffix + period), (suffix - period, suffix)):
        inside = (a >= begins[suffix]) & (b < ends[suffix])
        a, b, p = a[inside], b[inside], period[inside]
        other = array.rank[np.where(suffix[inside] == a, b, a)]
        same = (other >= first[inside]) & (other <= last[inside])
        a, b, p = a[same], b[same], p[same]
        stop = b + p
        branches = (stop == ends[a]) | (words[np.minimum(stop, len(words) - 1)] != words[b])
        found.append((a[branches], p[branches]))
    square, period = (np.concatenate(x) for x in zip(*found, strict=True))
    start = square - array.common(square, square + period, forward=False, begins=begins[square])
    length = square + 2 * period - start
    long_enough = length >= MIN_WORDS
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    # The same stretch with a multiple of its period is the same run.
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    new = np.ones(len(by), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    by = np.lexsort((period, start))
    return start[by], length[by], period[by]


def _parts(stops: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole stretches, each of about ARRAY_WORDS words (or one longer stretch)."""
    begin = at = 0
    while at < len(stops):
        upto = max(at + 1, int(np.searchsorted(stops, begin + ARRAY_WORDS, "right")))
        yield begin, int(stops[upto - 1])
        begin, at = int(stops[upto - 1]), upto


def _repetitive(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the words inside groups of SEED words that their text holds twice or more."""
    marked = np.zeros(len(codes), bool)
    if len(codes) < SEED:
        return marked
    at = np.flatnonzero(owner[: len(codes) - SEED + 1] == owner[SEED - 1 :])
    groups = combine(codes, SEED)[at] + mix(owner[at].astype(np.uint64))
    by = np.argsort(groups)
    twin = groups[by][1:] == groups[by][:-1]
    twice = at[np.unique(np.concatenate([by[1:][twin], by[:-1][twin]]))]
    change = np.zeros(len(codes) + 1, np.int64)
    change[twice] += 1
    change[twice + SEED] -= 1
    return np.cumsum(change[:-1]) > 0


def find_runs(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """Words of every text, and the (start, length, period) runs of those that have any."""
    codes, offsets, *_ = hasher.words(texts)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(_repetitive(codes, owner))
    runs: dict[int, list[tuple[int, int, int]]] = {}
    if len(at):
        last = np.ones(len(at), bool)
        last[:-1] = (np.diff(at) != 1) | (owner[at[1:]] != owner[at[:-1]])
        stops = np.flatnonzero(last) + 1
        ends = np.repeat(stops, np.diff(stops, prepend=0))
        for begin, end in _parts(stops):
            start, length, period = runs_of(codes[at[begin:end]], ends[begin:end] - begin)
            start = at[start + begin]
            rows = owner[start]
            for row, *run in zip(rows.tolist(), (start - offsets[rows]).tolist(), length.tolist(), period.tolist(), strict=True):
                runs.setdefault(row, []).append(tuple(run))
    return np.diff(offsets), runs


def _collapse(text: bytes | None, runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that repeat a run's first period."""
    words = (text or b"").split()
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in slices(batches):
        n_words, runs = find_runs(batch.column(1), hasher)
        found = [runs.get(row, []) for row in range(batch.num_rows)]
        text = pa.array([_collapse(t, r) for t, r in zip(batch.column(1).cast(pa.binary()).to_pylist(), found, strict=True)], pa.binary()).cast(pa.string())
        listed = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in found]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(listed, pa.list_(_RUN)), text], schema=_ARROW_SCHEMA)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document, and its text with each run collapsed to one period.

    A run is a stretch of at least 12 words that holds its smallest period at least
    twice and cannot grow. ``runs`` lists start, length and period in words, by start,
    then period. ``collapsed_text`` leaves out the words of every run after its first
    period and joins the rest by single spaces. Words are runs without ASCII white
    space, compared as they are. Null and empty texts have no words and no runs.
    Repeated rows and null ids are kept; columns other than doc_id and text are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest of them and digests of all runs and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS shorter, r.start, r.period)))")
    found = periodic_runs(docs).withColumn("longest", longest)
    length = -F.col("longest.shorter")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.expr("-1000 * longest.shorter DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
