"""Remove lines that repeat across documents, exactly or with a few characters changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.batches import Forest, in_parts, split_groups
from depotflow.llm.components import connected_components
from depotflow.llm.filters import build_filter, passing

MAX_EDITS = 2
MIN_CHARS = 30  # shorter lines are more alike by chance: one edit is allowed from SHORT_CHARS on, none below
SHORT_CHARS = 15
GROUP_LINES = 4096
PAIRS = 4096  # pairs verified at once, fewer if their lines are long
CELLS = 1 << 22
SLICE_BITS = 12  # keys travel in packets of those that begin with the same bits


def segments(length: int, n: int) -> list[tuple[int, int]]:
    """Start and end of ``n`` nearly equal parts of a line."""
    return [(length * k // n, length * (k + 1) // n) for k in range(n)]


@lru_cache(maxsize=8192)
def key_places(size: int, edits: int) -> tuple[tuple[int, int, int], ...]:
    """Start, end and hash seed of the substrings by which a line of ``size`` characters is found.

    A line is cut into ``edits + 1`` segments, one of which survives that many
    edits.  Besides its own segments, a line has the substrings where those of a
    line of the same length or up to ``edits`` shorter could lie: segment k
    moves by at most k places if the edits before it, and by the difference in
    length and those still left if the edits behind it, are accounted for.
    """
    places = []
    for shorter in range(edits + 1):
        for k, (start, end) in enumerate(segments(size - shorter, edits + 1)):
            low = max(-k, shorter - (edits - k), -start)
            high = min(k, shorter + (edits - k), size - end)
            places += [(start + m, end + m, (size - shorter) * (edits + 1) + k) for m in range(low, high + 1)]
    return tuple(places)


def segment_keys(line: str, edits: int = MAX_EDITS) -> bytes:
    """Hashes of eight bytes each, of which two lines within ``edits`` share at least one."""
    digest = xxhash.xxh64_digest
    return b"".join([digest(line[start:end], seed) for start, end, seed in key_places(len(line), edits)])


def line_keys(line: str, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> bytes:
    """The keys under which a line meets all lines that ``allowed_edits`` lets it match."""
    keys = segment_keys(line, edits) if len(line) >= min_chars else b""
    return keys + segment_keys(line, 1) if SHORT_CHARS <= len(line) <= min_chars else keys


def allowed_edits(size: np.ndarray, edits: int, min_chars: int) -> np.ndarray:
    """Edits by which lines of these lengths may differ from others: ``edits`` from ``min_chars`` on, else one."""
    return np.where(size >= min_chars, edits, min(1, edits))


def pair_signature(line: str) -> int:
    """Parity of the counts of hashed character pairs; one edit turns at most four of the 64 bits."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    cells = (codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(58)
    return int(np.packbits(np.bincount(cells.astype(np.int64), minlength=64) & 1 > 0).view("<u8")[0])


def within_edits(left: list[str], right: list[str], edits: int) -> np.ndarray:
    """Whether each pair of lines is within an edit distance, all pairs at once.

    For each number of edits and each shift between the lines, the furthest place
    in the left line is kept up to which the two can be made equal: an edit leads
    there from the places reached before, and equal characters then cost nothing.
    """
    n_left, n_right = np.array([*map(len, left)], np.int64), np.array([*map(len, right)], np.int64)
    width = int(max(n_left.max(initial=0), n_right.max(initial=0))) + 1

    def table(lines: list[str], fill: int) -> np.ndarray:
        codes = np.full((len(lines), width + 2 * edits), fill, np.int32)
        for row, line in enumerate(lines):
            codes[row, edits:edits + len(line)] = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.int32)
        return codes

    rows, columns, places = table(left, -1)[:, edits:edits + width], table(right, -2), np.arange(width, dtype=np.int32)
    differ = [rows != columns[:, shift:shift + width] for shift in range(2 * edits + 1)]
    reached = np.full((2 * edits + 3, len(left)), -1, np.int64)  # by shift, from -edits - 1 to edits + 1
    for used in range(edits + 1):
        before = reached.copy()
        for shift in range(-used, used + 1):
            k = shift + edits + 1
            at = np.maximum(np.maximum(before[k], before[k + 1]) + 1, before[k - 1])
            at = np.minimum(np.minimum(at, n_left), np.maximum(n_right - shift, 0))
            reached[k] = (differ[k - 1] & (places >= at[:, None].astype(np.int32))).argmax(axis=1)
    skew = n_right - n_left
    return (np.abs(skew) <= edits) & (reached[np.clip(skew, -edits, edits) + edits + 1, np.arange(len(left))] >= n_left)


def _portions(rows: np.ndarray, size: np.ndarray) -> Iterator[np.ndarray]:
    """Cut rows, in order of their lines' sizes, so that a portion holds few lines or short ones."""
    while len(rows):
        n = min(PAIRS, len(rows))
        while n > 1 and n * size[rows[n - 1]] > CELLS:
            n //= 2
        yield rows[:n]
        rows = rows[n:]


def link_near_lines(text: np.ndarray, sign: np.ndarray, group: np.ndarray, edits: int, min_chars: int) -> Forest:
    """Links that connect the lines within their allowed edits in each group; a group's lines follow each other.

    Lines are paired with the next one of their group, then the next but one, and
    so on.  Pairs that length and signature leave open wait until there are
    enough to be verified at once, or until the distance has doubled, so that
    lines linked by then need no more pairs.
    """
    forest, size, end = Forest(len(text)), np.array([*map(len, text)]), np.searchsorted(group, group, "right")
    most = allowed_edits(size, edits, min_chars)

    def verify(i: np.ndarray, j: np.ndarray) -> None:
        apart = forest.root[i] != forest.root[j]
        i, j = i[apart], j[apart]
        allowed, longer = np.minimum(most[i], most[j]), np.maximum(size[i], size[j])
        order = np.argsort(longer, kind="stable")
        for n in np.unique(allowed):
            for part in _portions(order[allowed[order] == n], longer):
                close = part[within_edits([*text[i[part]]], [*text[j[part]]], int(n))]
                forest.link(i[close], j[close])

    i, d, waiting = np.arange(len(text)), 0, []
    while len(i):
        d += 1
        i = i[i + d < end[i]]
        near = i[np.bitwise_count(sign[i] ^ sign[i + d]) <= 4 * edits]
        allowed = np.minimum(most[near], most[near + d])
        near = near[(np.abs(size[near] - size[near + d]) <= allowed) & (np.bitwise_count(sign[near] ^ sign[near + d]) <= 4 * allowed)
                    & (forest.root[near] != forest.root[near + d])]
        waiting.append((near, near + d))
        if not len(i) or d & (d - 1) == 0 or sum(len(a) for a, _ in waiting) >= PAIRS:
            verify(*map(np.concatenate, zip(*waiting)))
            waiting = []
    return forest


def two_of_each(rows: np.ndarray) -> np.ndarray:
    """Of rows of a key and a line's hash, one for each key and one more if another line has it too, sorted by key."""
    def begins(keys: np.ndarray) -> np.ndarray:
        return np.diff(keys, prepend=~keys[:1]) != 0

    rows = rows[np.argsort(rows[:, 0])]
    first = np.flatnonzero(begins(rows[:, 0]))
    other = np.flatnonzero(rows[:, 1] != np.repeat(rows[first, 1], np.diff(first, append=len(rows))))
    return rows[np.sort(np.concatenate([first, other[begins(rows[other, 0])]]))]


def line_links(lines: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Links ``a``, ``b`` between hashes of the strings in column ``line`` that connect all within their allowed edits."""
    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
        seen: set[int] = set()
        for frame in frames:
            new = ~frame["h"].duplicated() & ~frame["h"].isin(seen)
            frame = frame[new]
            seen = (seen if len(seen) < 1_000_000 else set()) | set(frame["h"])
            keys = [line_keys(line, edits, min_chars) for line in frame["line"]]
            owner = np.repeat(np.arange(len(frame)), np.array([*map(len, keys)], np.int64) // 8)
            yield frame, owner, np.frombuffer(b"".join(keys), "<u8")

    def packets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, owner, keys in keyed(frames):
            rows = two_of_each(np.column_stack([keys, frame["h"].to_numpy().view(np.uint64)[owner]]))
            slices, start = np.unique(rows[:, 0] >> np.uint64(64 - SLICE_BITS), return_index=True)
            ends = [*start[1:], len(rows)]
            yield pd.DataFrame({"slice": slices.astype(np.int64), "rows": [rows[a:b].tobytes() for a, b in zip(start, ends)]})

    def repeated(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = two_of_each(np.frombuffer(b"".join(frame["rows"]), np.uint64).reshape(-1, 2))[:, 0]
        yield pd.DataFrame({"key": keys[1:][keys[1:] == keys[:-1]].view(np.int64)})

    long_lines = lines.filter(F.length("line") >= min(min_chars, SHORT_CHARS)).select("line", F.xxhash64("line").alias("h"))
    shared = in_parts(long_lines.mapInPandas(packets, "slice long, rows binary"), ["slice"], repeated, "key long").checkpoint()
    bloom = lines.sparkSession.sparkContext.broadcast(build_filter(shared, shared.count()))

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, owner, keys in keyed(frames):
            at = passing(keys, bloom.value)
            used, back = np.unique(owner[at], return_inverse=True)
            texts = frame["line"].to_numpy()[used]
            signs = np.array([pair_signature(t) for t in texts], np.uint64).view(np.int64)
            yield pd.DataFrame({"key": keys[at].view(np.int64), "h": frame["h"].to_numpy()[owner[at]],
                                "sign": signs[back], "line": texts[back]})

    def compare(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        frame = frame.drop_duplicates(["key", "part", "h"], ignore_index=True)
        group = frame.groupby(["key", "part"], sort=False).ngroup().to_numpy()
        forest = link_near_lines(frame["line"].to_numpy(), frame["sign"].to_numpy().view(np.uint64), group, edits, min_chars)
        yield forest.joins(frame["h"].to_numpy())

    rows = long_lines.mapInPandas(candidates, "key long, h long, sign long, line string").checkpoint()  # read twice
    return in_parts(split_groups(rows, "key", F.col("h"), GROUP_LINES), ["key", "part"], compare, "a long, b long").distinct()


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with every line kept only where it, or a near copy of it, first occurs.

    Lines of at least ``min_chars`` characters are one class if steps of up to
    ``edits`` inserted, deleted or replaced characters link them; shorter ones, of 15
    characters or more, by steps of one such edit; still shorter ones if they are equal.  The first place is that with the smallest id, then the
    smallest line number; null ids come last.  Blank lines stay.  Rows equal in
    id and text count as one document and are treated alike.  Adds column
    ``lines_removed``; a document may lose all its lines and then has an empty
    text.  Null and empty texts, and all other columns, stay as they are.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    lines = (docs.select(F.col(id_col).alias("doc_id"), row.alias("row"), F.posexplode(F.split(text_col, "\n", -1)).alias("place", "line"))
             .filter(F.trim("line") != ""))
    classes = connected_components(line_links(lines.select("line"), edits, min_chars)).withColumnRenamed("node", "h")
    places = (lines.select("doc_id", "row", "place", F.xxhash64("line").alias("h")).join(classes, "h", "left")
              .select(F.coalesce("root", "h").alias("root"), F.struct(F.col("doc_id").isNull(), "doc_id", "place", "row").alias("at")))
    first = (places.groupBy("root").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").select("root", "first")
             .checkpoint())  # so that the join can split a very common line
    removed = (places.join(first, "root").filter("at != first")
               .groupBy(F.col("at.row").alias("__row")).agg(F.collect_set("at.place").alias("__places")))
    kept = F.expr(f"array_join(filter(split(`{text_col}`, '\\n', -1), (line, k) -> not array_contains(__places, k)), '\\n')")
    return (docs.withColumn("__row", row).join(removed, "__row", "left")
            .withColumn(text_col, F.when(F.col("__places").isNull(), F.col(text_col)).otherwise(kept))
            .withColumn("lines_removed", F.coalesce(F.size("__places"), F.lit(0))).drop("__row", "__places"))
