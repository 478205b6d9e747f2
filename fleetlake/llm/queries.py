"""Corpus jobs over stored tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm import (
    chat_snapshots,
    decontamination,
    language_id,
    licence_scan,
    packing,
    quality_rules,
    repeated_passages,
    shingle_join,
    url_filter,
)

# Crawl rules: host and path prefix, with the verdict for what they fit.
URL_RULES = (
    ("net/", url_filter.BLOCK),
    ("example.net/en/", url_filter.ALLOW),
    ("example.com/de/", url_filter.BLOCK),
    ("org/fr/", url_filter.ALLOW),
)


def token_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return shingle_join.near_duplicates(_table(spark, root, "documents"))


def training_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The longest snapshot of every logged conversation as training text."""
    return chat_snapshots.render(_table(spark, root, "conversations"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow each page, and by which rule."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out to measure accuracy."""
    return language_id.identify_held_out(_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measurements of every document and whether it passes."""
    return quality_rules.verdicts(_table(spark, root, "documents"))


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document go in sequences of 1024 tokens."""
    return packing.packed_documents(_table(spark, root, "documents"), token_ranks())


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is long passages found elsewhere, and what stays."""
    return repeated_passages.removal_report(_table(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in benchmark items."""
    return decontamination.overlap_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licence_scan.licence_report(_table(spark, root, "documents"))
