"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from fleetlake.llm import spelling_variants

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(texts):
    count = Counter(w.translate(FOLD) for t in texts for w in WORD.findall(t or ""))
    words = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best and words[best] >= 5 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), form[word] and words[form[word]]))
    return rows


def misspelt(rng, word):
    at = rng.randrange(len(word))
    letter = rng.choice("aeiouzéÉÿ")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyzäöüß") for _ in range(rng.randint(5, 12))) for _ in range(40)]
    words += ["aaaaaaa", "aaaaaaaa", "bookkeeper", "Bookkeeper", "É" * 6, "é" * 6, "x" * 3_000, "x" * 2_999]
    runs = []
    for word in words:
        once = misspelt(rng, word)
        runs += [word] * rng.choice([4, 5, 150, 700]) + [once] * rng.choice([5, 25, 30]) + [misspelt(rng, once)] * 5
        runs += [misspelt(rng, word) for _ in range(10)] * 5
    rng.shuffle(runs)
    return [None, "", "123 ?", "naïveănaïve"] + [rng.choice([" ", "-", "1", " ", "ă"]).join(runs[i : i + 90]) for i in range(0, len(runs), 90)]


def test_variants_equal_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(4)
    out = [tuple(r) for r in spelling_variants.spelling_variants(docs).collect()]
    wanted = brute_force(texts)
    assert len(out) == len(set(out)) and set(out) == wanted
    assert any(root != form for _, form, root, *_ in wanted if form)


def test_no_frequent_words(spark):
    docs = spark.createDataFrame([(None,), ("seldom words",)], "text string")
    assert spelling_variants.spelling_variants(docs).count() == 0
    assert spelling_variants.spelling_variants(docs.where("false")).count() == 0
