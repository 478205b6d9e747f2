"""Operators on small corpora with odd rows, against brute-force versions.

All texts here are made up for the tests.
"""

import gzip
import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from fleetlake.llm import (
    chat_snapshots,
    decontamination,
    language_id,
    packing,
    quality_rules,
    repeated_passages,
    shingle_join,
    url_filter,
    warc_derivatives,
)
from fleetlake.llm.words import WordHasher

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))


def corpus():
    shared = prose(1, 60)
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "é\u00a0x  y", prose(2, 400), "w " * 300, "a b c d " * 60, prose(3, 30_000)]
    texts += [f"{prose(10 + i, 40)} {shared}\n{prose(30 + i, 40)}" for i in range(12)]
    base = prose(4, 200).split()
    for i in range(12):  # copies that differ in a few words each
        copy = list(base)
        copy[7 * i % 200] = f"Changed{i % 5}"
        texts.append(" ".join(copy))
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns named like those the operators add.
    rows = [(i, t, "x", -1) for i, t in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n int").repartition(3)


def empty(docs):
    return docs.where("doc_id < -5")


def test_words_agree_with_a_plain_split():
    texts = [t for _, t in corpus()]
    for fold in (False, True):
        codes, offsets, starts, ends, data = WordHasher(fold_case=fold).words(pa.array(texts))
        split = [WORD.findall((t or "").translate(FOLD) if fold else t or "") for t in texts]
        assert np.diff(offsets).tolist() == [len(w) for w in split]
        flat = [w for words in split for w in words]
        assert len(set(codes.tolist())) == len(set(flat))
        assert len(set(zip(flat, codes.tolist(), strict=True))) == len(set(flat))


def test_a_word_longer_than_a_chunk_has_one_fingerprint():
    long = "xy" * 200_000
    codes, offsets, *_ = WordHasher().words(pa.array([f"a {long} b", long, f"{'c' * 70_000} {long}"]))
    assert offsets.tolist() == [0, 3, 4, 6]
    assert codes[1] == codes[3] == codes[5]


@pytest.mark.parametrize(("frequent", "crowded"), [(64, 2000), (2, 2000), (64, 3)])
def test_near_duplicates(docs, monkeypatch, frequent, crowded):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "_SEEN_LOCALLY", min(8, frequent))
    monkeypatch.setattr(shingle_join, "CROWDED", crowded)
    sets = {}
    for i, text in corpus():
        words = WORD.findall((text or "").translate(FOLD))
        sets[i] = set(zip(*(words[k:] for k in range(5)), strict=False)) if len(words) >= 5 else {tuple(words)} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(5)
    for _ in range(300):
        n = int(rng.integers(2, 200))
        both = np.unique(rng.integers(1, 2**63, n, dtype=np.uint64))
        own = rng.integers(1, 2**63, 2, dtype=np.uint64)
        a, b = np.unique(np.append(both, own[:1])), np.unique(np.append(both[len(both) // 8 :], own[1:]))
        frequent = np.sort(rng.permutation(both)[: int(rng.integers(0, len(both) + 1))])
        if 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b)):
            assert len(np.intersect1d(shingle_join.signatures(a, frequent)[0], shingle_join.signatures(b, frequent)[0]))


def written_rows(monkeypatch):
    """Rows of each intermediate table that the near-duplicate search writes from now on."""
    rows, write = defaultdict(list), shingle_join.stored

    def stored(df, name):
        table = write(df, name)
        rows[name].append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "stored", stored)
    return rows


def test_signatures_of_one_document_are_not_written(spark, monkeypatch):
    rows = written_rows(monkeypatch)
    docs = spark.createDataFrame([(i, prose(1000 + i, 300)) for i in range(20)], "doc_id long, text string")
    assert {r["component_id"] for r in shingle_join.near_duplicates(docs).collect()} == set(range(20))
    assert max(n for counts in rows.values() for n in counts) <= 20


@pytest.mark.parametrize("large", [500, 2])
def test_copies_that_differ_too_much_are_not_compared_in_full(spark, monkeypatch, large):
    monkeypatch.setattr(shingle_join, "LARGE_GROUP", large)
    rows = written_rows(monkeypatch)
    base, texts = prose(5, 150).split(), []
    for i in range(40):  # a third of the shingles of any two differ, but for one pair
        copy = list(base)
        for k in range(6):
            copy[(25 * k + 7 * i) % 150] = f"changed{i}x{k}"
        texts.append(" ".join(copy))
    texts.append(texts[30] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {i: i for i in range(40)} | {40: 30}
    assert sum(rows["comparisons"]) <= 20


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    for n in (0, 1, 30, 3000):
        both = rng.integers(1, 2**63, n, dtype=np.uint64)
        a, b = (np.unique(np.append(both, rng.integers(1, 2**63, k, dtype=np.uint64))) for k in (n // 9, n // 7 + 1))
        x, y = shingle_join.sketches([a, b])
        assert np.bitwise_count((x ^ y).view(np.uint64)).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("tree_size", [20_000, 1])
def test_repeated_passages(docs, monkeypatch, tree_size):
    monkeypatch.setattr(repeated_passages, "TREE_STRETCHES", tree_size)
    words = {i: WORD.findall(t or "") for i, t in corpus()}
    places = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    for r in repeated_passages.removal_report(docs).collect():
        w = words[r["doc_id"]]
        gone = {k + j for k in range(len(w) - 34) if places[tuple(w[k : k + 35])] > 1 for j in range(35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_quality_measures(docs):
    for r in quality_rules.verdicts(docs).collect():
        text = dict(corpus())[r["doc_id"]] or ""
        w = WORD.findall(text)
        runs = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert not (r["kept"] and r["base_failed"])


def test_a_clean_book_is_good(spark):
    book = spark.createDataFrame([(1, " ".join(f"word{i}" for i in range(100_001)))], "doc_id long, text string")
    assert quality_rules.good_documents(book).count() == 1
    bit = 1 << list(quality_rules.RULES).index("too_many_words")
    assert quality_rules.ledger(book).first()["failures"] == bit


def test_ablation_counts_rules(docs):
    entries = quality_rules.ledger(docs)
    bits = [r["failures"] for r in entries.collect()]
    for r in quality_rules.ablation(entries, quality_rules.STANDARD).collect():
        bit = 1 << list(quality_rules.RULES).index(r["rule"])
        assert (r["n_failed"], r["n_failed_alone"]) == (sum(b & bit > 0 for b in bits), bits.count(bit))


def test_benchmark_passages(spark, docs):
    words = dict(corpus())[7].split()
    items = [(1, " ".join(words[20:45])), (2, "one, TWO; three"), (3, None), (4, "..."), (None, "absent here"), (1, " ".join(words[20:45]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, several = (
        {r["doc_id"]: r for r in decontamination.benchmark_spans(docs, benchmark, block_chars=size).collect()} for size in (10**6, 60)
    )
    assert one == several
    assert one[7]["item_ids"] == ["1"] and [tuple(s) for s in one[7]["spans"]] == [(20, 45)]
    assert one[5]["item_ids"] == ["2"] and not one[0]["spans"] and not one[3]["spans"]
    assert {r["doc_id"] for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == set(dict(corpus())) - {5, 7}
    # In blocks, and without ids, the same documents stay, with all their columns.
    unnamed = docs.withColumn("doc_id", docs["doc_id"] * None)
    kept = decontamination.without_benchmark_passages(unnamed, benchmark, block_chars=50)
    assert kept.columns == docs.columns
    assert Counter(r["text"] for r in kept.collect()) == Counter(t for i, t in corpus() if i not in (5, 7))


def test_a_document_with_passages_of_a_named_and_an_unnamed_item(spark):
    docs = spark.createDataFrame([(1, "red fox runs, blue owl sleeps")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", "red fox"), (None, "owl sleeps")], "item_id string, text string")
    (found,) = decontamination.benchmark_spans(docs, benchmark).collect()
    assert found["item_ids"] == ["a"] and [tuple(s) for s in found["spans"]] == [(0, 2), (4, 6)]


def test_packing_round_trip(docs):
    folder = Path(os.environ["TOKENIZER_DIR"])
    reference = tokenizers.Tokenizer.from_file(str(folder / "byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in packing.token_pieces(docs, str(folder / "byte_bpe_50k.tiktoken")).collect():
        pieces[r["doc_id"]].append(r)
    for i, text in corpus():
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r["ids"] for r in sorted(pieces[i], key=lambda r: r["piece"])), "<u4").tolist() == ids
        assert all(r["length"] == 1024 for r in pieces[i] if r["piece"])


def test_best_fit_keeps_every_capacity():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    capacity = packing.Capacity(100, 4, 6000, (1.0, 0.1, 0.1))
    lengths = np.minimum(lengths, 77)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in set(sequence.tolist()):
        mine = np.flatnonzero(sequence == s)
        mine = mine[np.argsort(offset[mine])]
        assert len(mine) <= 4 and lengths[mine].sum() <= 100 and (lengths[mine] ** 2).sum() <= 6000
        assert (np.cumsum(lengths[mine]) - lengths[mine]).tolist() == offset[mine].tolist()


def test_language_of_held_out_texts(spark):
    stock = {"en": "the cat and dog with this house over there", "de": "der hund und die katze mit dem haus dort", "": ""}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(stock[lang].split(), k=12)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame([*rows, (200, None, "en"), (201, "12 !", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_held_out(docs).collect()}
    tested = [(got[i]["lang_pred"], lang) for i, _, lang in rows if got[i]["held_out"]]
    assert len(tested) > 20 and all(a == b for a, b in tested)
    assert got[200]["lang_pred"] == got[201]["lang_pred"] == "und" and got[200]["score"] == 0


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = ["http://a.NET/x?y", "https://m.example.net/en/1#t", "http://example.net", "http://internet/", "no url", None, "x://b.org/fr/", "x://c.com/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert got == [("net/", "block"), ("example.net/en/", "allow"), none, none, none, none, ("org/fr/", "allow"), none]


def test_only_the_longest_snapshot_stays(spark):
    turns = [("user", "hi"), ("assistant", None), ("user", "more"), (None, "x")]
    logs = {1: turns[:2], 2: turns[:3], 3: turns, 4: turns, 5: [("user", "hi"), ("assistant", "no")]}
    rows = [(c, k, *t) for c, log in logs.items() for k, t in enumerate(log)] + [(5, 0, "user", "hi"), (None, 0, "user", "hi")]
    got = {r["conv_id"]: r for r in chat_snapshots.render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {3, 5} and got[3]["n_turns"] == 4 and got[5]["n_turns"] == 2
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"


def test_warc_records_refer_to_their_response(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>A &amp; B</title><script>no</script><p>caf\xc3\xa9<br>x"
    rows = [("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", None, page), (None, None, None, None, None)]
    records = warc_derivatives.derive_records(spark.createDataFrame(rows, warc_derivatives.RESPONSE_SCHEMA))
    found = {r["record_type"]: r for r in records.where("refers_to is not null").collect()}
    assert found["conversion"]["block"] == "A & B\ncafé\nx"
    assert found["metadata"]["block"] == "title: A & B\r\nsource-Content-Type: text/html\r\n"
    warc_derivatives.write_warc(records.coalesce(1), f"{scratch}/warc")
    raw = gzip.decompress(next(Path(f"{scratch}/warc").glob("part-*")).read_bytes())
    n = 0
    while raw:  # every record is as long as it says
        head, _, rest = raw.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1") and rest[length : length + 4] == b"\r\n\r\n"
        raw, n = rest[length + 4 :], n + 1
    assert n == 4


def test_texts_are_filtered_in_place_if_few_documents_fail(spark, capsys):
    rows = [(1, prose(1, 80)), (2, "too short"), (3, None), (4, prose(4, 80)), (4, "short copy"), (None, prose(5, 80))]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if Spark took the failed ids for many
    try:
        good = quality_rules.good_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        good.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {r["doc_id"] for r in good.collect()} == {1, None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("step, times", [
    (shingle_join._profile, 10),
    (shingle_join._index(np.zeros(0, np.uint64)), 3),
    (shingle_join._with_sets, 3),
])
def test_memory_of_a_large_batch_is_bounded(step, times):
    words = prose(1, 20_000).split()
    texts = [" ".join(words[i : i + 160]) for i in range(10_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000)), pa.array(texts)], names=["id", "text"])
    tracemalloc.start()
    try:
        for _ in step(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < times * batch.nbytes
    finally:
        tracemalloc.stop()
