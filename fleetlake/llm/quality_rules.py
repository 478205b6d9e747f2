"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and
one bit per failed rule; a policy is a named, versioned set of rules, so a change
of policy or an ablation reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import SMALL_ROWS, stored

_SPACE = r"[\x20\x09-\x0D]+"
_NOT_SPACE = r"[^\x20\x09-\x0D]"

SYMBOLS = "#*$%&|<>"

# Rule name -> condition under which a document fails it. A rule's bit is its
# place here: append new rules, never reorder. Thresholds follow the heuristics
# published for the Gopher and C4 corpora, counted over whole texts.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_many_words": "n_words > 100000",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 14 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}


@dataclass(frozen=True)
class Policy:
    """Documents pass if they fail none of ``rules``."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("too_few_words", "repeated_phrases"))
# A long text, such as a book, is no worse for its length; the ledger still has that bit.
STANDARD = Policy("standard", 2, tuple(rule for rule in RULES if rule != "too_many_words"))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements the rules need.

    Words are runs without ASCII white space. n_repeat_words counts the words
    inside three-word runs that the text holds at least twice: run fingerprints
    are sorted with their positions, equal neighbours give the repeated
    positions, and each covers up to three words. Null and empty texts measure 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    # The last two entries cover fewer than three words, so they equal no other.
    runs = F.expr("transform(__words, (w, i) -> xxhash64(w, get(__words, i + 1), get(__words, i + 2)))")
    # Most texts repeat no run at all; only the others pay for the sort.
    ordered = F.expr(
        """if(size(array_distinct(__runs)) = size(__runs), array(),
              sort_array(transform(__runs, (run, i) -> named_struct('run', run, 'at', i))))"""
    )
    repeated = F.expr(
        """sort_array(transform(
             filter(__ordered, (r, i) -> r.run <=> get(__ordered, i - 1).run or r.run <=> get(__ordered, i + 1).run), r -> r.at))"""
    )
    covered = F.expr(
        "aggregate(transform(__repeated, (at, i) -> least(3, coalesce(get(__repeated, i + 1) - at, 3))), 0L, (n, x) -> n + x)"
    )
    without_symbols = text
    for symbol in SYMBOLS:
        without_symbols = F.replace(without_symbols, F.lit(symbol), F.lit(""))
    measures = {
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(without_symbols)).cast("long"),
    }
    line_measures = {
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }
    with_text = F.filter(F.split(text, "\n"), lambda x: x.rlike(_NOT_SPACE))
    return (
        docs.select(*kept, F.filter(F.split(text, _SPACE), lambda w: w != "").alias("__words"))
        .select(*kept, *[c.alias(n) for n, c in measures.items()], runs.alias("__runs"), with_text.alias("__lines"))
        .select(*kept, *measures, *[c.alias(n) for n, c in line_measures.items()], ordered.alias("__ordered"))
        .select(*kept, *measures, *line_measures, repeated.alias("__repeated"))
        .select(*kept, *measures, *line_measures, covered.alias("n_repeat_words"))
    )


def failure_bits(rules: Mapping[str, str] = RULES) -> Column:
    """Bit i is set if the rule at place i fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, condition in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total


def ledger(docs: DataFrame) -> DataFrame:
    """One stored row per document: doc_id, measurements and failure bits.

    Storing it is part of the method: filters on a policy then read a small table.
    Left in one plan, Spark would push them below the measurements and repeat
    those for every word.
    """
    measured = measure(docs.select("doc_id", "text")).drop("text")
    return stored(measured.withColumn("failures", failure_bits()), "quality-ledger")


def passes(policy: Policy) -> Column:
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy costs: documents it fails, and documents only it fails.

    Documents are first counted by their failure bits, so a corpus of any size
    shrinks to at most one row per combination of failed rules.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    groups = entries.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in policy.rules]))
    return (
        groups.select("failed", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
        .withColumn("policy", F.lit(f"{policy.name} v{policy.version}"))
    )


def verdicts(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Measurements and the verdicts of the base policy and of ``policy``."""
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(policy)).alias("kept"), "failures",
    )


def good_documents(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass ``policy``, with all their columns unchanged."""
    failed = ledger(docs).where(~passes(policy)).select(F.col("doc_id").alias("__failed_id"))
    if failed.count() <= SMALL_ROWS:  # the texts then stay where they are
        failed = F.broadcast(failed)
    return docs.join(failed, docs["doc_id"].eqNullSafe(failed["__failed_id"]), "left_anti")
