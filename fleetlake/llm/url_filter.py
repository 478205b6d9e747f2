"""URL rules held as a sorted array of 64-bit digests.

A rule is a host and a path prefix with a verdict. The digests of all rules form
one sorted array that workers map into memory; candidate keys of a batch of URLs
are probed by binary search, and a hit counts only if the stored rule equals the
candidate, so a digest collision cannot decide.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    head, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((rest.find(c) for c in "?#" if c in rest), default=len(rest))
    host, slash, path = rest[:end].partition("/")
    return host.translate(_LOWER), slash + path


def write_index(rules: Iterable[tuple[str, str]], folder: str) -> str:
    """Write ``rules`` (like ``("example.com/en/", "block")``) as one .npy array.

    Its rows are (digest, place and length of the rule in the text that follows,
    blocked), sorted by digest. Of a rule given twice the last verdict counts.
    """
    last = {rule: verdict for rule, verdict in rules}
    keys = sorted(last, key=lambda r: xxhash.xxh64_intdigest(r))
    raw = [k.encode() for k in keys]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    table = np.zeros((len(keys), 4), np.uint64)
    table[:, 0] = [xxhash.xxh64_intdigest(r) for r in raw]
    table[:, 1] = ends - [len(r) for r in raw] if raw else 0
    table[:, 2] = [len(r) for r in raw]
    table[:, 3] = [last[k] == BLOCK for k in keys]
    text = np.frombuffer(b"".join(raw).ljust(-(-sum(map(len, raw)) // 8) * 8, b"\0"), np.uint64)
    path_lengths = sorted({len(k) - k.index("/") for k in keys})
    head = np.array([len(keys), len(path_lengths), *path_lengths], np.uint64)
    path = os.path.join(folder, f"url-rules-{uuid.uuid4().hex}.npy")
    np.save(path, np.concatenate([head, table.ravel(), text]))
    return path


class RuleIndex:
    """A memory-mapped rule file."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        n, n_lengths = int(data[0]), int(data[1])
        self.path_lengths = [int(x) for x in data[2 : 2 + n_lengths]]
        at = 2 + n_lengths
        self.table = data[at : at + 4 * n].reshape(n, 4)
        self.digests = np.ascontiguousarray(self.table[:, 0])
        self.text = data[at + 4 * n :].view(np.uint8)

    def candidates(self, host: str, path: str) -> list[str]:
        """Every rule that could fit, longest first (of equals, the longer host)."""
        labels = host.split(".")
        hosts = [".".join(labels[k:]) for k in range(len(labels))]
        keys = [h + path[:n] for h in hosts if h for n in self.path_lengths if n <= len(path)]
        return sorted(keys, key=len, reverse=True)

    def judge(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, bool]]:
        """(rule, blocked) of each URL; (None, False) where no rule fits."""
        keys, owner = [], []
        for i, (host, path) in enumerate(urls):
            found = self.candidates(host, path)
            keys += found
            owner += [i] * len(found)
        out: list[tuple[str | None, bool]] = [(None, False)] * len(urls)
        if not keys or not len(self.digests):
            return out
        digests = np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys))
        low = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(low, len(self.digests) - 1)] == digests)
        for k in hits:
            at = int(low[k])
            while at < len(self.digests) and self.digests[at] == digests[k]:
                _, start, length, blocked = map(int, self.table[at])
                if out[owner[k]][0] is None and self.text[start : start + length].tobytes() == keys[k].encode():
                    out[owner[k]] = keys[k], bool(blocked)
                at += 1
        return out


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    A rule fits its host and all subdomains if the URL's path starts with the
    rule's; the longest fitting rule decides, and a URL that no rule fits is
    allowed with a null rule. Null URLs and those without ``://`` have an empty
    host and path. The rule file is built once and sent to every executor with
    the session's files; rules take about 32 bytes plus their text each.
    """
    context = pages.sparkSession.sparkContext
    local = write_index(rules, tempfile.mkdtemp(prefix="run-"))
    context.addFile(local)
    name = os.path.basename(local)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch["url"]]
            found = index.judge(parts)
            yield pd.DataFrame({
                "page_id": batch["page_id"],
                "host": [h for h, _ in parts],
                "path": [p for _, p in parts],
                "rule": pd.Series([r for r, _ in found], dtype=object),
                "verdict": [BLOCK if b else ALLOW for _, b in found],
            })

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInPandas(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )
