"""Packs tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Pieces are placed longest first, each into the open
sequence that fits it in every dimension and has the smallest weighted residual
left afterwards.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.storage import stored

# How byte-level BPE splits text before merging: contractions, letters, digits,
# other symbols (each with a leading space) and white space.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
# Pieces packed together. Each group leaves about one sequence part-filled.
GROUP_PIECES = 50_000


@dataclass(frozen=True)
class Capacity:
    """Limits of one sequence, and what a unit of unused share weighs in each dimension."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1 / 4096, 1 / 4096)


def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file; the end-of-text marker takes the id after the last."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks_file, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: max(ranks.values()) + 1})


def token_pieces(docs: DataFrame, ranks_file: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document.

    A document is its token ids and ``end_id``; null and empty texts are just
    that id. Only documents longer than ``length`` are cut: all pieces but the
    first are full. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_file)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    stop = total % length or length
                    start = 0
                    for piece in range(-(-total // length)):
                        rows.append((doc_id, piece, start, stop - start, ids[4 * start : 4 * stop]))
                        start, stop = stop, stop + length
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece.

    Open sequences are held by free tokens, and among equals by the weighted rest
    of the other two dimensions. The weighted residual is linear, so a piece
    changes that order for none of them, and the search can stop as soon as
    the free tokens alone outweigh the best place found.
    """
    w_tokens, w_documents, w_attention = (w / c for w, c in zip(capacity.weights, (capacity.tokens, capacity.documents, capacity.attention), strict=True))
    levels: dict[int, list] = defaultdict(list)
    filled = 0  # bit t is set if some open sequence has t free tokens
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        cost, best = size * size, None
        above = filled >> size << size
        while above:
            free = (above & -above).bit_length() - 1
            if best and w_tokens * free >= best[0]:
                break
            above &= above - 1
            level = levels[free]
            entry = level[0] if level[0][3] >= cost else min((e for e in level if e[3] >= cost), default=None)
            if entry and (not best or w_tokens * free + entry[0] < best[0]):
                best = (w_tokens * free + entry[0], free, entry)
        if best:
            _, free, entry = best
            _, at, documents, attention = entry
            level = levels[free]
            if entry is level[0]:
                heapq.heappop(level)
            else:
                level.remove(entry)
                heapq.heapify(level)
            if not level:
                filled &= ~(1 << free)
        else:
            at, free, documents, attention = opened, capacity.tokens, capacity.documents, capacity.attention
            opened += 1
        sequence[i], offset[i] = at, capacity.tokens - free
        free, documents, attention = free - size, documents - 1, attention - cost
        if free and documents and attention:
            heapq.heappush(levels[free], (w_documents * documents + w_attention * attention, at, documents, attention))
            filled |= 1 << free
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with sequence_id and offset.

    Full pieces are sequences of their own. The rest is dealt at random into
    groups of about GROUP_PIECES, each packed by one task; sequence ids are unique
    over all groups. Pieces must fit the capacities by themselves.
    """
    n = pieces.where(F.col("length") < capacity.tokens).count()
    groups = max(1, -(-n // GROUP_PIECES))
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    columns = [f.name for f in pieces.schema]
    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=2 * (sequence * groups + int(key[0])), offset=offset)

    full = pieces.where(F.col("length") >= capacity.tokens)
    # Odd ids for full pieces: a 63-bit hash of what identifies them.
    own = F.shiftleft(F.xxhash64("doc_id", "piece"), 1).bitwiseOR(F.lit(1))
    alone = full.select(*columns, own.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.where(F.col("length") < capacity.tokens).groupBy(group.alias("group")).applyInPandas(place, schema).unionByName(alone)


def packed_documents(docs: DataFrame, ranks_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in a sequence."""
    pieces = token_pieces(docs, ranks_file, capacity.tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"), capacity)
