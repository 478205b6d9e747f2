"""Finds licence phrases and notices in documents with a generalised suffix automaton.

The automaton holds every run of words of every notice and phrase. A document streams
through it word by word; the state reached tells the longest run ending at that word
that some notice also holds (its matching statistics). Runs that cannot grow are placed
in the notices they come from and chained in order; a chain that covers enough of a
notice is a find, so reflowed, edited and partly quoted notices are found too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import NOT_ALPHANUMERIC, WordHasher, slices

# Words that name a licence wherever they stand one after the other.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Notices by which works state their licence.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "all rights reserved"),
)

# A chain must cover this share of its notice.
MIN_COVERAGE = 0.75
# Shorter matching runs are left out of chains.
MIN_RUN = 3
# Words between two runs of one chain, at most.
MAX_GAP = 20

SCHEMA = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
    "notices array<struct<label:string,start:long,end:long,coverage:double>>"
)
_PHRASE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_NOTICE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])
_ARROW_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrases", pa.list_(_PHRASE)), ("notices", pa.list_(_NOTICE))])


class SuffixAutomaton:
    """All runs of consecutive symbols of several sequences.

    State 0 is the empty run. ``longest[s]`` is the length of the longest run of state
    s, ``link[s]`` the state of its longest suffix that lies elsewhere as well, and
    ``places[s]`` the (sequence, end) pairs at which the runs of s end.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        self.places: list[set[tuple[int, int]]] = [set()]
        for number, symbols in enumerate(sequences):
            state = 0
            for end, symbol in enumerate(symbols, 1):
                state = self._append(state, symbol)
                self.places[state].add((number, end))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.places[self.link[state]] |= self.places[state]

    def _state(self, longest: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        self.places.append(set())
        return len(self.next) - 1

    def _split(self, state: int, symbol: int) -> int:
        """The state that holds the runs of ``state`` plus ``symbol`` and none longer."""
        target = self.next[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        shorter = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(symbol) == target:
            self.next[state][symbol] = shorter
            state = self.link[state]
        return shorter

    def _append(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self._split(last, symbol)
        new = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, symbol)
        return new

    def stream(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """For each symbol, the length of the longest known run that ends with it, and its state."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if symbol in self.next[state]:
                state = self.next[state][symbol]
                length += 1
            yield length, state


class LicenceMatcher:
    def __init__(self, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]]):
        phrases, notices = list(phrases), list(notices)
        self.hasher = WordHasher(NOT_ALPHANUMERIC, fold_case=True)
        codes, offsets, *_ = self.hasher.words(pa.array([text for _, text in phrases + notices]))
        self.sizes = np.diff(offsets).tolist()
        if min(self.sizes, default=2) < 2:
            raise ValueError("phrases and notices need two words or more")
        self.known, symbols = np.unique(codes, return_inverse=True)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.pairs = np.unique((symbols[:-1] * len(self.known) + symbols[1:])[owner[:-1] == owner[1:]])
        self.labels = [label for label, _ in phrases + notices]
        self.n_phrases = len(phrases)
        self.automaton = SuffixAutomaton([symbols[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
        # The phrases that the longest run of each state ends with.
        self.whole = [
            [number for number, end in places if number < self.n_phrases and end == self.sizes[number] <= longest]
            for places, longest in zip(self.automaton.places, self.automaton.longest, strict=True)
        ]
        for state in sorted(range(1, len(self.whole)), key=self.automaton.longest.__getitem__):
            self.whole[state] = sorted({*self.whole[state], *self.whole[self.automaton.link[state]]})

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list], list[list]]:
        """Words, phrases and notices of every text."""
        codes, offsets, *_ = self.hasher.words(texts)
        n = len(offsets) - 1
        phrases, notices = [[] for _ in range(n)], [[] for _ in range(n)]
        if len(codes):
            symbols = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
            fits = self.known[symbols] == codes
            pair = symbols[:-1] * len(self.known) + symbols[1:]
            linked = fits[:-1] & fits[1:] & np.isin(pair, self.pairs)
            linked[offsets[(offsets > 0) & (offsets < len(codes))] - 1] = False
            # Stretches of words whose neighbours follow each other in a notice; a longer run lies within one.
            edge = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
            begins, ends = edge[::2], edge[1::2] + 1
            rows = np.searchsorted(offsets, begins, "right") - 1
            runs: dict[int, list] = {}
            for row, begin, end in zip(rows.tolist(), begins.tolist(), ends.tolist(), strict=True):
                self._walk(symbols[begin:end].tolist(), begin - int(offsets[row]), phrases[row], runs.setdefault(row, []))
            for row, found in runs.items():
                notices[row] = self._chains(found)
        return np.diff(offsets), phrases, notices

    def _walk(self, symbols: list[int], at: int, phrases: list, runs: list) -> None:
        """Adds the phrases of one stretch, and its runs that cannot grow as (end, length, state)."""
        before = (0, 0)
        for end, (length, state) in enumerate(self.automaton.stream(symbols), at + 1):
            for number in self.whole[state]:
                if self.sizes[number] <= length:
                    phrases.append({"label": self.labels[number], "start": end - self.sizes[number]})
            if length <= before[0] and before[0] >= MIN_RUN:
                runs.append((end - 1, *before))
            before = (length, state)
        if before[0] >= MIN_RUN:
            runs.append((at + len(symbols), *before))

    def _chains(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Notices covered by runs that follow each other in both the text and the notice."""
        chains: dict[int, list[list]] = {}
        finished = []
        for end, length, state in runs:
            start = end - length
            for number, place in self.automaton.places[state]:
                if number < self.n_phrases:
                    continue
                still_open = []
                for chain in chains.get(number, []):
                    (still_open if chain[1] + MAX_GAP >= start else finished).append(chain)
                best = [start, end, place, length, number, False]
                for chain in still_open:
                    first, chain_end, chain_place, covered, *_ = chain
                    added = min(end - max(start, chain_end), place - max(place - length, chain_place))
                    if added > 0 and chain_end < end and chain_place < place and covered + added > best[3]:
                        best = [first, end, place, covered + added, number, chain]
                if best[5]:
                    best[5][5] = True  # continued, so no find of its own
                    best[5] = False
                chains[number] = [*still_open, best]
        finished += [chain for of in chains.values() for chain in of]
        finds = [
            {"label": self.labels[number], "start": start, "end": end, "coverage": covered / self.sizes[number]}
            for start, end, _, covered, number, continued in finished
            if not continued and covered >= MIN_COVERAGE * self.sizes[number]
        ]
        return _without_overlaps(finds)


def _without_overlaps(finds: list[dict]) -> list[dict]:
    """Of finds that overlap, the one that covers most of its notice, then the longest."""
    kept: list[dict] = []
    for find in sorted(finds, key=lambda f: (f["start"], f["end"], f["label"])):
        if not kept or find["start"] >= kept[-1]["end"]:
            kept.append(find)
        elif (find["coverage"], find["end"] - find["start"]) > (kept[-1]["coverage"], kept[-1]["end"] - kept[-1]["start"]):
            kept[-1] = find
    return kept


def licence_spans(docs: DataFrame, phrases: Iterable[tuple[str, str]] = PHRASES, notices: Iterable[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where every document names a licence or quotes a licence notice.

    One row per row of ``docs`` (doc_id, text): doc_id, n_words, ``phrases`` (label and
    first word of every place of a phrase) and ``notices`` (label, half-open word span
    and share of the notice found). Words are runs of ASCII letters, digits and
    non-ASCII characters; A-Z count as a-z. Null and empty texts have no words and no
    finds. Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    phrases, notices = list(phrases), list(notices)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(phrases, notices)
        for batch in slices(batches):
            n_words, named, quoted = matcher.scan(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(named, _ARROW_SCHEMA.field(2).type), pa.array(quoted, _ARROW_SCHEMA.field(3).type)], schema=_ARROW_SCHEMA)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, SCHEMA)


def licence_report(docs: DataFrame) -> DataFrame:
    """Per document the licences it names, where, and how sure that is.

    ``score`` is 1 where a phrase stands, else the largest share of a notice found, else 0.
    """
    found = licence_spans(docs)
    starts = F.col("phrases.start")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    coverage = F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(coverage).alias("score"),
    )
