"""Licence phrases and notices against a search by regular expression and a plain
dynamic programme. All texts here are made up for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa

from fleetlake.llm import licence_scan
from fleetlake.llm.licence_scan import LicenceMatcher, SuffixAutomaton

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def named(text):
    found = words(text)
    places = []
    for label, phrase in licence_scan.PHRASES:
        size = len(phrase.split())
        places += [(at, label) for at in range(len(found)) if found[at : at + size] == phrase.split()]
    return sorted(places)


def test_automaton_gives_the_longest_known_run_at_every_symbol():
    rng = random.Random(3)
    for _ in range(200):
        sequences = [[rng.randrange(3) for _ in range(rng.randint(1, 12))] for _ in range(3)]
        runs = {tuple(s[a:b]): set() for s in sequences for a in range(len(s)) for b in range(a + 1, len(s) + 1)}
        for number, s in enumerate(sequences):
            for a in range(len(s)):
                for b in range(a + 1, len(s) + 1):
                    runs[tuple(s[a:b])].add((number, b))
        automaton = SuffixAutomaton(sequences)
        text = [rng.randrange(4) for _ in range(40)]
        for end, (length, state) in enumerate(automaton.stream(text), 1):
            assert length == max(n for n in range(end + 1) if n == 0 or tuple(text[end - n : end]) in runs)
            if length:
                assert automaton.places[state] == runs[tuple(text[end - length : end])]


def corpus():
    rng = random.Random(5)
    pool = "the mit license MIT Apache apache license general public licence License, of under software é x".split(" ")
    texts = [None, "", " \n", "mit", "license", "mit-license", "MIT\tLicense mit license", "mit license " * 5_000]
    texts += [" ".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(100)]
    return texts


def test_report_equals_plain_search(spark):
    texts = corpus()
    rows = [(None if i == 4 else i, t, "x", 7) for i, t in enumerate(texts)] + [(9, texts[9], "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string, n_words int").repartition(3)
    out = licence_scan.licence_report(docs).collect()
    assert Counter(r.doc_id for r in out) == Counter(r[0] for r in rows)
    for r in out:
        text = texts[4 if r.doc_id is None else r.doc_id]
        places = named(text)
        assert (r.n_words, r.n_base) == (len(words(text)), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        base = sorted({label for _, label in places})
        assert r.base_labels == ",".join(base)
        assert set(base) <= set(filter(None, r.labels.split(","))) and r.labels == ",".join(sorted(set(r.labels.split(","))))
        assert r.score == 1 if places else 0 <= r.score <= 1
    assert licence_scan.licence_report(docs.where("false")).count() == 0


def notices(text):
    return LicenceMatcher(licence_scan.PHRASES, licence_scan.NOTICES).scan(pa.array([text]))[2][0]


def test_edited_notices_are_found_whole_and_apart():
    notice = dict(licence_scan.NOTICES)["bsd"]
    changed = notice.replace("binary forms", "compiled or binary\nforms").upper()
    filler = " ".join(f"w{i}" for i in range(50))
    found = notices(f"{filler} {changed} {filler} {notice}")
    assert [f["label"] for f in found] == ["bsd", "bsd"]
    assert found[0]["start"] == 50 and found[0]["end"] == 50 + len(words(changed)) and found[1]["coverage"] == 1
    # Half of a notice is no find, nor are its words in another order.
    half = words(notice)[: len(words(notice)) // 2]
    assert notices(" ".join(half)) == [] == notices(" ".join(reversed(words(notice))))
    back_to_back = notices(f"{notice} " * 3)
    assert [f["start"] for f in back_to_back] == [k * len(words(notice)) for k in range(3)]


def test_short_statements():
    assert [f["label"] for f in notices("Text. Licensed under CC BY-NC 4.0. All rights reserved.")] == ["cc-by-nc", "all-rights-reserved"]
    assert notices("They met under all trees of the park, with rights of way.") == []
