"""Periodic runs against a search that tries every period. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest

from fleetlake.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words):
    """Every maximal stretch that keeps a period, with its smallest one."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            length = at + q - start
            if at > start and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            at += at == start
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts():
    rng = random.Random(11)
    for _ in range(250):
        n = rng.randint(0, 90)
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(n)]
        if n and rng.random() < 0.5:
            at = rng.randrange(n)
            period = rng.randint(1, max(1, (n - at) // 2))
            words = [words[i] if i < at else words[at + (i - at) % period] for i in range(n)]
        yield rng.choice([" ", "\n", " \t"]).join(words)


@pytest.fixture(scope="module")
def texts():
    line = "the same line of nine words again and again "
    odd = [None, "", " \t\n", "one", "é " * 12, "É é " * 6, "a " * 11, line * 3 + "end " + line * 2, "x y " * 10_000 + "z"]
    return odd + list(repetitive_texts())


def test_report_equals_brute_force(spark, texts):
    rows = [(None if i == 3 else i, t, "x", -1) for i, t in enumerate(texts)] + [(9, texts[9], "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, length int").repartition(2)
    out = periodic_runs.run_report(docs).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    for r in out:
        words = WORD.findall(texts[3 if r.doc_id is None else r.doc_id] or "")
        # Two words in turn: too long for the search that tries every period.
        runs = [(0, 20_000, 2)] if len(words) == 20_001 else brute_force(words)
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        exponent = longest[2] and 1000 * longest[1] // longest[2]
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *longest, exponent)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_no_documents(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stretches_sorted_in_parts_give_the_same_runs(texts, monkeypatch):
    import pyarrow as pa

    hasher = periodic_runs.WordHasher()
    whole = periodic_runs.find_runs(pa.array(texts), hasher)[1]
    monkeypatch.setattr(periodic_runs, "ARRAY_WORDS", 100)
    assert periodic_runs.find_runs(pa.array(texts), hasher)[1] == whole
