"""Words of many texts as 64-bit fingerprints, computed on whole Arrow buffers.

A word is a maximal run of bytes outside a separator set. All separators are
ASCII, so splitting UTF-8 bytes gives the same words as splitting characters.
Fingerprints depend only on a word's (optionally case-folded) bytes, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# Everything ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

# Bytes hashed at once; bounds the working memory of a task to about 30 times this.
CHUNK_BYTES = 1 << 17
# Rows given to a caller at once hold about this many bytes of text.
SLICE_BYTES = 1 << 23
# The same for callers that treat every text by itself and need much memory for it.
SMALL_SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, by doubling."""
    out = np.ones(n, np.uint64)
    have, step = 1, base
    while have < n:
        take = min(have, n - have)
        out[have : have + take] = out[:take] * np.uint64(step)
        have, step = have + take, step * step % 2**64
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Splits texts at ``separators`` and fingerprints their words.

    With ``fold_case``, A-Z count as a-z; other letters stay as they are.
    """

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = False):
        codes = _BYTE_CODES.copy()
        if fold_case:
            codes[65:91] = codes[97:123]
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.codes = np.where(self.inside, codes, np.uint64(0))
        self.powers = _powers(_BASE, CHUNK_BYTES + 1)
        self.inverses = _powers(_INVERSE, CHUNK_BYTES + 1)

    def _hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))

    def _long_word(self, data: np.ndarray) -> np.ndarray:
        """A word longer than a chunk: the sum of its chunks, each moved to its place."""
        total = 0
        for at in range(0, len(data), CHUNK_BYTES):
            part = data[at : at + CHUNK_BYTES]
            here = int((self.codes[part] * self.powers[: len(part)]).sum(dtype=np.uint64))
            total = (total + here * pow(_BASE, at, 2**64)) % 2**64
        return mix(np.array([(total + len(data)) % 2**64], np.uint64))

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(fingerprints, offsets, starts, ends, data) of the words of a text column.

        Text ``i`` has words ``offsets[i]:offsets[i + 1]``; word ``j`` is
        ``data[starts[j]:ends[j]]``. A null text has no words.
        """
        data, bounds = text_bytes(texts)
        found, at = [], 0
        while at < len(data):
            stop = min(at + CHUNK_BYTES, len(data))
            part = self.inside[data[at:stop]]
            breaks = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, stop, "left")] - at
            before = np.empty(len(part), bool)
            before[0], before[1:] = False, part[:-1]
            before[breaks] = False
            starts = np.flatnonzero(part & ~before)
            after = np.empty(len(part), bool)
            after[-1], after[:-1] = False, part[1:]
            after[breaks - 1] = False
            ends = np.flatnonzero(part & ~after) + 1
            open_end = stop < len(data) and len(ends) and ends[-1] == len(part) and self.inside[data[stop]] and stop not in bounds[np.searchsorted(bounds, stop) :][:1]
            if open_end and starts[-1] > 0:
                stop = at + int(starts[-1])  # the cut word goes to the next chunk, whole
                starts, ends = starts[:-1], ends[:-1]
            elif open_end:
                limit = int(bounds[np.searchsorted(bounds, stop)])
                gap = np.flatnonzero(~self.inside[data[stop:limit]])[:1]
                stop = stop + int(gap[0]) if len(gap) else limit
                found.append((np.array([at]), np.array([stop]), self._long_word(data[at:stop])))
                at = stop
                continue
            found.append((starts + at, ends + at, self._hash(data[at:stop], starts, ends)))
            at = stop
        starts, ends, codes = (np.concatenate([x[k] for x in found]) if found else np.zeros(0, np.int64 if k < 2 else np.uint64) for k in range(3))
        return codes, np.searchsorted(starts, bounds), starts, ends, data


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and each text's bounds in them."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))[1]
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def combine(codes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprint of every run of n consecutive words, in order (len(codes) - n + 1 of them)."""
    out = np.zeros(max(0, len(codes) - n + 1), np.uint64)
    for k in range(n if len(out) else 0):
        out = out * np.uint64(_BASE) + codes[k : k + len(out)]
    return mix(out)
