"""Align the tokens that two tokenizers give the same text, and find which of them belong together."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tokens import byte_values, encoder

CHUNK_CHARS = 1 << 20  # characters aligned at once
SPACE = "▁"  # stands for a space in a piece


def gallop(ends: np.ndarray, wanted: np.ndarray, near: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the first place in the sorted ``ends`` that is not smaller.

    Each search leaves from its place ``near`` and doubles its step until it has
    passed the value, then halves the stretch in between; all searches advance together.
    """
    n = len(ends)
    below = ends[near] < wanted
    low, high = np.where(below, near, -1), np.where(below, n, near)  # ends[low] < wanted <= ends[high]
    open_, step = np.arange(len(wanted)), 1
    while len(open_):
        up = below[open_]
        at = np.where(up, near[open_] + step, near[open_] - step)
        inside = (at >= 0) & (at < n)
        open_, at, up = open_[inside], at[inside], up[inside]
        less = ends[at] < wanted[open_]
        low[open_[less]], high[open_[~less]] = at[less], at[~less]
        open_, step = open_[less == up], 2 * step
    open_ = np.flatnonzero(high - low > 1)
    while len(open_):
        at = (low[open_] + high[open_]) >> 1
        less = ends[at] < wanted[open_]
        low[open_[less]], high[open_[~less]] = at[less], at[~less]
        open_ = open_[high[open_] - low[open_] > 1]
    return high


def common_ends(a: np.ndarray, b: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the offsets that both sorted lists hold.

    The lists hold several texts, whose first places are given.  The shorter one
    is searched in the longer one, from where it would lie if tokens were spread evenly.
    """
    if len(a) > len(b):
        return common_ends(b, a, b_starts, a_starts)[::-1]
    n_a, n_b = np.diff(np.r_[a_starts, len(a)]), np.diff(np.r_[b_starts, len(b)])
    text = np.repeat(np.arange(len(n_a)), n_a)
    near = b_starts[text] + (np.arange(len(a)) - a_starts[text]) * n_b[text] // n_a[text]
    found = gallop(b, a, near)
    same = np.flatnonzero(b[found] == a)  # both lists end with the last text, so nothing lies beyond
    return same, found[same]


@dataclass(frozen=True)
class Vocabularies:
    """The bytes of all tokens of a byte-level BPE file (A) and of a piece model (B).

    Two tokens that end together in a text are a suffix of one another.  So the
    longer one and the length of the shorter tell the pair: it gets a number
    below the total length of all tokens, whatever the corpus holds.
    """

    a: list[bytes]
    b: list[bytes]
    b_is_byte: np.ndarray

    @classmethod
    def load(cls, tokenizer: str, pieces: str) -> Vocabularies:
        byte_of, model = byte_values(), sentencepiece.SentencePieceProcessor(model_file=pieces)
        vocab = encoder(tokenizer).tokenizer.get_vocab()
        a = [b""] * (max(vocab.values()) + 1)
        for word, i in vocab.items():
            a[i] = bytes(byte_of[c] for c in word) if all(c in byte_of for c in word) else b""
        n = model.vocab_size()
        single = np.array([model.is_byte(i) for i in range(n)])
        b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if single[i] else b"" if model.is_control(i) or model.is_unknown(i)
             else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for name, words in ((tokenizer, a), (pieces, [w for w, s in zip(b, single) if not s])):
            if len(set(words) - {b""}) != len(words) - words.count(b""):
                raise ValueError(f"{name}: several tokens have the same bytes")
        return cls(a, b, single)

    @cached_property
    def a_length(self) -> np.ndarray:
        return np.array([*map(len, self.a)])

    @cached_property
    def b_length(self) -> np.ndarray:
        return np.array([*map(len, self.b)])

    @cached_property
    def a_first(self) -> np.ndarray:
        return np.r_[0, np.cumsum(self.a_length + 1)[:-1]]

    @cached_property
    def b_first(self) -> np.ndarray:
        return len(self.a) + self.a_length.sum() + np.r_[0, np.cumsum(self.b_length + 1)[:-1]]

    @property
    def n_pairs(self) -> int:
        return int(len(self.a) + self.a_length.sum() + len(self.b) + self.b_length.sum())

    def pair(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair of ids that end together."""
        n_a, n_b = self.a_length[a], self.b_length[b]
        return np.where(n_b <= n_a, self.a_first[a] + np.where(self.b_is_byte[b], 0, n_b), self.b_first[b] + n_a)

    def second_ids(self) -> np.ndarray:
        """The id in B of each pair number, -1 where none can occur."""
        of = np.full(self.n_pairs, -1)
        whole = {word: i for i, word in enumerate(self.b) if word and not self.b_is_byte[i]}
        single = {word: i for i, word in enumerate(self.b) if self.b_is_byte[i]}
        for first, word in zip(self.a_first.tolist(), self.a):
            of[first] = single.get(word[-1:], -1)
            for n in range(1, len(word) + 1):
                of[first + n] = whole.get(word[-n:], -1)
        for i, (first, n) in enumerate(zip(self.b_first.tolist(), self.b_length.tolist())):
            of[first:first + n + 1] = i
        return of


@lru_cache(maxsize=2)
def _vocabularies(tokenizer: str, pieces: str) -> tuple[Vocabularies, sentencepiece.SentencePieceProcessor, list[bytes]]:
    """The worker's tables and piece model, and every id followed by ``,`` ``|`` ``;`` or nothing."""
    words = Vocabularies.load(tokenizer, pieces)
    marked = [b"%d%s" % (i, mark) for i in range(max(len(words.a), len(words.b))) for mark in (b",", b"|", b";", b"")]
    return words, sentencepiece.SentencePieceProcessor(model_file=pieces), marked


def align_texts(texts: list[str], tokenizer: str, pieces: str) -> list[tuple[int, int, int, str, np.ndarray]]:
    """For each text the numbers of tokens in A and B and of groups, the groups' digest and the pair number of each link.

    Texts that are empty, or whose tokens do not spell a space and the text again, have none.
    """
    vocab, model, marked = _vocabularies(tokenizer, pieces)
    out = [(0, 0, 0, "", np.zeros(0, "<i4"))] * len(texts)
    spelled = [f" {t}".encode() for t in texts]
    ids_a = [np.frombuffer(ids, "<u4") for ids in encoder(tokenizer).encode([f" {t}" for t in texts])]
    ids_b = model.encode(texts, num_threads=1)
    kept = [k for k, text in enumerate(texts) if text and b"".join(map(vocab.b.__getitem__, ids_b[k])) == spelled[k]
            and b"".join(map(vocab.a.__getitem__, ids_a[k].tolist())) == spelled[k]]
    if not kept:
        return out
    n_a, n_b = np.array([len(ids_a[k]) for k in kept]), np.array([len(ids_b[k]) for k in kept])
    a, b = np.concatenate([ids_a[k] for k in kept]).astype(np.int64), np.array([i for k in kept for i in ids_b[k]], np.int64)
    a_starts, b_starts = np.r_[0, np.cumsum(n_a)[:-1]], np.r_[0, np.cumsum(n_b)[:-1]]
    at_a, at_b = common_ends(np.cumsum(vocab.a_length[a]), np.cumsum(vocab.b_length[b]), a_starts, b_starts)
    links = vocab.pair(a[at_a], b[at_b]).astype("<i4")

    # Ranks of the common ends tell how many tokens each group holds, hence where each id is listed.
    size_a, size_b = np.diff(np.r_[-1, at_a]), np.diff(np.r_[-1, at_b])
    place_a = np.arange(len(a)) + np.repeat(np.r_[0, at_b[:-1] + 1], size_a)
    place_b = np.arange(len(b)) + np.repeat(at_a + 1, size_b)
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[at_a], mark_b[at_b], mark_b[b_starts + n_b - 1] = 1, 2, 3
    listed = np.empty(len(a) + len(b), np.int64)
    listed[place_a], listed[place_b] = 4 * a + mark_a, 4 * b + mark_b

    first_link = np.searchsorted(at_a, np.r_[a_starts, len(a)])
    for row, k in enumerate(kept):
        start = a_starts[row] + b_starts[row]
        groups = b"".join(map(marked.__getitem__, listed[start:start + n_a[row] + n_b[row]].tolist()))
        own = links[first_link[row]:first_link[row + 1]]
        out[k] = int(n_a[row]), int(n_b[row]), len(own), hashlib.sha256(groups).hexdigest(), own
    return out


def _chunks(texts: pd.Series) -> Iterator[tuple[int, int]]:
    """Stretches of rows with about ``CHUNK_CHARS`` characters or one longer text."""
    first, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield first, row + 1
            first, size = row + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _unpacked(frame: pd.DataFrame) -> np.ndarray:
    expand = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(expand, frame["links"])), "<i4")


def align_tokens(docs: DataFrame, tokenizer: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align two tokenizers over all texts and rate the links by how usual they are in the corpus.

    Byte offsets at which tokens of both end cut a text into groups, and the two
    tokens that end there are linked.  A link's count is how often the corpus links
    its two ids.  One row per input row: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links with the highest count of their id in
    B), ``count_sum`` and ``groups_sha256`` (of the ids, written ``a1,a2|b1;a3|b2,b3``).

    Both tokenizers get the text after a space; special tokens written in it are
    plain text.  Null and empty texts, and those that a tokenizer does not
    reproduce byte by byte, have zeros and an empty digest.  Null ids and repeated
    rows are kept; other columns are ignored.
    """
    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for frame in frames:
            for first, end in _chunks(frame["text"]):
                part = frame.iloc[first:end]
                found = pd.DataFrame(align_texts([t or "" for t in part["text"]], tokenizer, pieces),
                                     columns=["n_a", "n_b", "n_groups", "groups_sha256", "links"])
                found["links"] = [squeeze(links.tobytes()) for links in found["links"]]
                yield found.assign(doc_id=part["doc_id"].to_numpy())[["doc_id", *found.columns]]

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    aligned = rows.mapInPandas(align, f"doc_id {doc_type}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary").checkpoint()

    vocab = Vocabularies.load(tokenizer, pieces)
    n_pairs = vocab.n_pairs

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n_pairs, np.int64)
        for frame in frames:
            counts += np.bincount(_unpacked(frame), minlength=n_pairs)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": used, "n": counts[used]})

    # At most n_pairs rows reach the driver, a number that depends on the vocabularies alone.
    summed = aligned.select("links").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts, second, most = np.zeros(n_pairs, np.int64), vocab.second_ids(), np.zeros(len(vocab.b) + 1, np.int64)
    counts[summed["pair"].to_numpy(np.int64)] = summed["n"].to_numpy(np.int64)
    np.maximum.at(most, second, counts)
    table = docs.sparkSession.sparkContext.broadcast((counts, counts == most[second]))

    def rate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            links, ends = _unpacked(frame), np.r_[0, np.cumsum(frame["n_groups"])]
            for name, values in zip(("count_sum", "n_best"), table.value):
                frame[name] = np.diff(np.r_[0, np.cumsum(values[links], dtype=np.int64)][ends])
            yield frame.assign(n_links=frame["n_groups"]).drop(columns="links")

    return aligned.mapInPandas(rate, f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                     "count_sum long, groups_sha256 string")
