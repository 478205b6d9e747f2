"""Groups the spelling variants of a corpus's words over a reduced alphabet.

Letters are hashed to a few symbols. Two words one edit apart have reduced words that
are equal or one edit apart, so it is enough to generate the neighbourhood of every
reduced word and join it with the reduced vocabulary: a word of m letters then has
about 4m neighbours instead of some 60m. What meets is compared letter by letter.

Every pair of neighbours is generated once, from its longer word or, at equal length,
from the one with the greater symbol: an insertion is a deletion seen from the other
word. Neighbours are kept as 64-bit fingerprints, which cost the same for any length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored
from fleetlake.llm.words import mix, slices

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
# A word is a variant of a near word that is at least this many times as frequent.
DOMINANCE = 5
SYMBOLS = 8

# Runs of a-z and U+00C0 to U+00FF in UTF-8, long enough to be words of the vocabulary.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % MIN_LETTERS)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found: Counter[bytes] = Counter()
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            found.update(_WORD.findall((text or b"").lower()))  # bytes fold A-Z only
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of at least 6 letters that occur at least 5 times in all texts."""
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


class ReducedWords:
    """Words over the reduced alphabet, laid end to end, and fingerprints of what is one edit away."""

    def __init__(self, words: pa.Array):
        letters = [w.as_py() for w in words]
        self.size = np.array([len(w) for w in letters], np.int64)
        self.word = np.repeat(np.arange(len(letters)), self.size)
        self.first = np.cumsum(self.size) - self.size
        code = np.frombuffer("".join(letters).encode("utf-32-le"), np.uint32)
        self.symbol = mix(code.astype(np.uint64)) % np.uint64(SYMBOLS)
        place = np.arange(len(code)) - self.first[self.word]
        longest = int(self.size.max(initial=0))
        self.power = np.cumprod(np.full(longest + 1, _BASE, np.uint64))[place]
        total = np.zeros(len(code) + 1, np.uint64)
        np.cumsum((self.symbol + np.uint64(1)) * self.power, out=total[1:])
        begin, end = self.first, self.first + self.size
        self.sum = total[end] - total[begin]
        self.before = total[:-1] - total[begin][self.word]
        self.after = total[end][self.word] - total[1:]

    def fingerprints(self) -> np.ndarray:
        return mix(self.sum + self.size.astype(np.uint64)).view(np.int64)

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """(word, fingerprint) of the words with one symbol less, or one symbol replaced by a smaller one."""
        size = self.size.astype(np.uint64)[self.word]
        # Deleting any of several equal symbols in a row gives the same word.
        distinct = np.ones(len(self.symbol), bool)
        distinct[1:] = (self.symbol[1:] != self.symbol[:-1]) | (self.word[1:] != self.word[:-1])
        shorter = self.before + self.after * np.uint64(_INVERSE) + size - np.uint64(1)
        owners, keys = [self.word[distinct]], [shorter[distinct]]
        for symbol in range(SYMBOLS - 1):
            greater = self.symbol > symbol
            replaced = self.sum[self.word] - (self.symbol - np.uint64(symbol)) * self.power + size
            owners.append(self.word[greater])
            keys.append(replaced[greater])
        return np.concatenate(owners), mix(np.concatenate(keys)).view(np.int64)


def _reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word"):
        reduced = pa.array(ReducedWords(batch.column(0)).fingerprints())
        yield pa.RecordBatch.from_arrays([*batch.columns, reduced], names=["word", "n", "reduced"])


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word"):
        for at in range(0, batch.num_rows, 10_000):
            part = batch.slice(at, 10_000)
            owner, near = ReducedWords(part.column(1)).neighbours()
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), pa.array(near)], names=["reduced", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: every two of the ``words`` (word, n) exactly one edit apart, both ways round."""
    reduced = stored(words.mapInArrow(_reduce, "word string, n long, reduced long"), "reduced-words")
    classes = reduced.groupBy("reduced").agg(F.min("word").alias("word"))
    around = classes.mapInArrow(_neighbourhoods, "reduced long, near long")
    # Only neighbours that are in the vocabulary meet any words.
    known = around.join(classes.select(F.col("reduced").alias("near")), "near")
    a = reduced.select("reduced", "word", "n")
    b = reduced.select(F.col("reduced").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    apart = known.join(a, "reduced").join(b, "near").where(one_edit)
    alike = a.join(b, F.col("reduced") == F.col("near")).where((F.col("word") < F.col("other")) & one_edit)
    columns = ["word", "n", "other", "other_n"]
    pairs = stored(apart.select(*columns).union(alike.select(*columns)), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of every word's chain of forms.

    A form is at least DOMINANCE times as frequent as its variant, so chains are
    short and have no loops; each round doubles the links followed.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("above"))
        followed = stored(links.join(further, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "forms")
        links = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every frequent word of the texts.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z as a-z; those with
    at least 6 letters and 5 occurrences in the whole corpus count. Two are near if one
    inserted, deleted or replaced letter separates them. ``form`` is the most frequent
    near word (of equals, the first in code-point order) if it is at least 5 times as
    frequent, else null; ``root`` follows forms to the last and is the word itself
    without one. Null and empty texts hold no words; repeated rows count each time; no
    texts give no rows. Columns other than ``text`` are ignored.
    """
    words = stored(vocabulary(docs), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(near, "word", "left")
    form_n = -F.col("best.less")
    frequent = form_n >= DOMINANCE * F.col("n")
    grouped = stored(
        known.select("word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, form_n).alias("form_n")),
        "spelling-forms",
    )
    roots = _roots(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
