"""Pack documents of token ids into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 200_000  # pieces packed together in one task


class OpenBins:
    """Open bins by remaining capacity, in a segment tree that finds the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(self.size)]

    def _add(self, left: int, change: int) -> None:
        node = left + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, left: int, bin_id: int) -> None:
        self.bins[left].append(bin_id)
        self._add(left, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room for ``length``: (capacity, id)."""
        count, node = self.count, length + self.size
        while not count[node]:
            while node & 1:  # a right child: everything up to its end is searched
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not count[node]:
                node += 1
        left = node - self.size
        self._add(left, -1)
        return left, self.bins[left].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length, longest first, each into the fullest bin that still takes it."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        left, bin_id = open_bins.take(length) or (capacity, n_bins)
        n_bins += bin_id == n_bins
        where[i], offset[i] = bin_id, capacity - left
        if left > length:
            open_bins.put(left - length, bin_id)
    return where, offset


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``capacity``; only the first may be shorter."""
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 256):
                part, out = frame.iloc[low:low + 256], []
                texts = [t or "" for t in part["text"]]
                for doc_id, ids in zip(part["doc_id"], encoder(tokenizer).encode(texts, special=True)):
                    ids += END_ID.to_bytes(4, "little")
                    n = len(ids) // 4
                    starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], n])):
                        out.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give each piece (column ``length``, at most ``capacity``) a ``sequence_id`` and an ``offset`` in it.

    Sequences are filled without gaps from 0.  The pieces are dealt evenly into
    groups of about ``group_pieces``, packed each in one task by best-fit
    decreasing; a group leaves a few sequences partly filled at most, so more
    groups cost next to nothing.  All other columns are kept; lengths must not be null.
    """
    pieces = pieces.checkpoint()
    groups = -(-pieces.count() // group_pieces) or 1
    # the numbers of a checkpointed table do not change when a task is repeated
    dealt = pieces.withColumn("sequence_id", F.monotonically_increasing_id() % groups).withColumn("offset", F.lit(0).cast("long"))

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        where, frame["offset"] = best_fit_decreasing(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = frame["sequence_id"] * (1 << 32) + where
        return frame

    return dealt.groupBy("sequence_id").applyInPandas(fill, dealt.schema)


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``.  Special tokens
    written in a text get their own id, as the tokenizer gives it.  Null and empty
    texts are one piece that holds only the closing id; null ids and repeated
    rows are packed like any other row; other columns are ignored.
    """
    return pack(token_pieces(docs, tokenizer, id_col, text_col, capacity), capacity)
