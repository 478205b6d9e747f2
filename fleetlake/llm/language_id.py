"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. Weights are trained by
follow-the-regularised-leader with elastic-net penalties, which leaves most of
them at zero, and a temperature fitted on texts kept out of training calibrates
the probabilities.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15
UNDETERMINED = "und"
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass(frozen=True)
class Training:
    """Documents per language to train on (about), and the learner's settings."""

    documents_per_language: int = 1000
    epochs: int = 3
    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.01
    l2: float = 0.1


def ngram_counts(text: str) -> np.ndarray:
    """Occurrences of the text's 1- to 3-character n-grams by hashed feature."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    total = np.zeros(FEATURES, np.int64)
    sums = np.zeros(len(codes), np.uint32)
    for n in range(min(3, len(codes))):
        sums = sums[: len(codes) - n] + codes[n:] * _MULTIPLIERS[n]
        mixed = (sums ^ (sums >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        total += np.bincount(mixed >> np.uint32(17), minlength=FEATURES)
    return total


def vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features present in the text and their TF-IDF values, of length one."""
    counts = ngram_counts(text)
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * idf[at]
    return at, values / (np.sqrt(values @ values) or 1.0)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all ``texts`` each feature occurs; summed by Spark, so only FEATURES rows return."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += ngram_counts(text) > 0
        at = np.flatnonzero(total)
        yield pd.DataFrame({"feature": at, "n": total[at]})

    out = np.zeros(FEATURES, np.int64)
    for feature, n in texts.select("text").mapInPandas(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[feature] = n
    return out


class Classifier:
    """Weights by feature and language, with the temperature of its probabilities."""

    def __init__(self, languages: list[str], idf: np.ndarray):
        self.languages, self.idf, self.temperature = languages, idf, 1.0
        self.weights = np.zeros((FEATURES, len(languages)))

    def logits(self, text: str) -> np.ndarray:
        at, values = vector(text, self.idf)
        return values @ self.weights[at]

    def predict(self, text: str) -> tuple[str, float]:
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def fit(self, texts: list[str], labels: list[str], settings: Training) -> None:
        """Train on four fifths of the texts, calibrate on the rest."""
        order = np.random.default_rng(1).permutation(len(texts))
        kept_out, train = order[: len(order) // 5], order[len(order) // 5 :]
        place = {x: i for i, x in enumerate(self.languages)}
        vectors = {i: vector(texts[i], self.idf) for i in train}
        z, n = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for _ in range(settings.epochs):
            for i in train:
                at, values = vectors[i]
                w = self._leader(z[at], n[at], settings)
                error = _softmax(values @ w)
                error[place[labels[i]]] -= 1
                gradient = np.outer(values, error)
                squared = gradient * gradient
                z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / settings.rate * w
                n[at] += squared
        self.weights = self._leader(z, n, settings)
        if len(kept_out):
            scores = np.array([self.logits(texts[i]) for i in kept_out])
            truth = np.array([place[labels[i]] for i in kept_out])
            candidates = np.geomspace(0.05, 20, 121)
            self.temperature = float(min(candidates, key=lambda t: _loss(scores / t, truth)))

    @staticmethod
    def _leader(z: np.ndarray, n: np.ndarray, settings: Training) -> np.ndarray:
        """The weights that minimise all past gradients plus the penalties."""
        step = (settings.smoothing + np.sqrt(n)) / settings.rate + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / step


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _loss(scores: np.ndarray, truth: np.ndarray) -> float:
    p = _softmax(scores)[np.arange(len(truth)), truth]
    return float(-np.log(np.maximum(p, 1e-12)).mean())


def train(labelled: DataFrame, settings: Training = Training()) -> Classifier | None:
    """A classifier learnt from ``labelled`` (doc_id, text, lang); None without any row.

    Document frequencies cover all rows. Weights are fitted, in one task, on a
    random sample of about ``documents_per_language`` whole texts of each language.
    """
    rows = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(rows))) + 1
    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, settings.documents_per_language / sizes[lang])])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_003)) < shares[F.col("lang")] * 1_000_003
    sample = rows.where(drawn).select("text", "lang")

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        model = Classifier(languages, idf)
        batch = batch.sort_values(["lang", "text"])
        model.fit(batch["text"].tolist(), batch["lang"].tolist(), settings)
        used = np.flatnonzero(np.abs(model.weights).sum(axis=1))
        return pd.DataFrame({"model": [pickle.dumps((used, model.weights[used], model.temperature))]})

    fitted = sample.withColumn("group", F.lit(0)).groupBy("group").applyInPandas(fit, "model binary").first()
    model = Classifier(languages, idf)
    if fitted is not None:
        used, weights, model.temperature = pickle.loads(fitted["model"])
        model.weights[used] = weights
    return model


def identify(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, from its whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [shared.value.predict(t) if ok and shared.value else (UNDETERMINED, 0.0) for t, ok in zip(batch["text"], batch["ok"], strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [k[0] for k in known], "score": [k[1] for k in known]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter.alias("ok")).mapInPandas(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, by the checksum of the id, for measuring accuracy."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify_held_out(docs: DataFrame, settings: Training = Training()) -> DataFrame:
    """Languages of all documents, learnt from those outside the held-out fifth."""
    model = train(docs.where(~held_out(F.col("doc_id"))), settings)
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
