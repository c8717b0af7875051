"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared in bit-sliced form."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.batches import Forest, in_parts, split_groups
from depotflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
GROUP_ROWS = 8192  # larger groups of candidates are compared in parts


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the hashes of the text's word shingles, repeats included.

    Words are runs of bytes without ASCII white space, A-Z lower-cased.  A text
    with fewer words than a shingle has one shingle, the whole; one without
    words, or null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65536):
        part = words[start:min(start + 65536, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [
            b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        counts += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of fingerprints of the same group that differ in at most ``radius`` bits.

    The 64 bit planes are stored vertically, one bit per fingerprint.  Shifting
    all planes by d sets every fingerprint against the one d places further on,
    so a few bitwise operations advance the distances of all those pairs at
    once; the distances are kept as carry-save counters, one bit plane per
    binary digit.  A shift is abandoned once all of its pairs exceed the radius.
    """
    size = np.bincount(group)[group]
    order = np.lexsort((group, -size))
    prints, group, size = prints[order], group[order], size[order]
    n = len(prints)
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    left_over = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n])) - np.arange(n)
    planes = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1).T
    padded = np.pad(planes, ((0, 0), (0, 16)))
    shifted = [np.packbits(padded[:, o:o + n + 8], axis=1) for o in range(8)]
    digits = max(1, radius.bit_length())
    for d in range(1, int(size[0]) if n else 0):
        rows = min(int(np.searchsorted(-size, -d)), n - d)  # the others have no partner so far on
        over = ~np.packbits(left_over[:rows] > d)
        width = len(over)
        ahead = shifted[d % 8][:, d // 8:d // 8 + width]
        counter = [np.zeros(width, np.uint8) for _ in range(digits)]
        for k in range(64):
            carry = shifted[0][k, :width] ^ ahead[k]
            for digit in counter:
                carry, digit[:] = digit & carry, digit ^ carry
            over |= carry
            if k % 8 == 7:
                more, equal = np.zeros(width, np.uint8), np.full(width, 255, np.uint8)
                for i in reversed(range(digits)):
                    if radius >> i & 1:
                        equal &= counter[i]
                    else:
                        more |= equal & counter[i]
                        equal &= ~counter[i]
                over |= more
                if over.min(initial=255) == 255:
                    break
        else:
            i = np.flatnonzero(np.unpackbits(~over)[:rows])
            if len(i):
                yield order[i], order[i + d]


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Split into ``radius + 2`` blocks, two such fingerprints agree in at least
    two blocks; each pair of blocks is a key under which candidates meet.
    Within a group only links that join two of its trees are returned: enough
    to connect it, and never more than it has members.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    cut = [F.shiftrightunsigned("fp", edges[k]).bitwiseAND(F.lit((1 << edges[k + 1] - edges[k]) - 1))
           for k in range(blocks)]
    keys = F.array(*[F.xxhash64(F.lit(16 * i + j), cut[i], cut[j]) for i, j in combinations(range(blocks), 2)])
    rows = prints.select("fp").distinct().select("fp", F.explode(keys).alias("key"))

    def link(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        fp = frame["fp"].to_numpy()
        group = frame.groupby(["key", "part"], sort=False).ngroup().to_numpy()
        forest = Forest(len(fp))
        for i, j in close_pairs(fp.view(np.uint64), group, radius):
            forest.link(i, j)
        yield forest.joins(fp)

    return in_parts(split_groups(rows, "key", F.col("fp"), GROUP_ROWS), ["key", "part"], link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text), ``fp`` (the fingerprint as a signed long), ``group_fp`` (the same for
    all of a group), ``component_id`` (smallest id of the group, itself included).
    Null and empty texts have fingerprint 0 and are grouped like any other.
    Repeated rows each get their row; rows with a null id take part but never
    name a group, which is null only if all its ids are.  Other columns are ignored.
    """
    def prints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            fp = np.fromiter((fingerprint(t, shingle_words) for t in frame["text"]), np.uint64, len(frame))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "fp": fp.view(np.int64)})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    rows = rows.mapInPandas(prints, "doc_id long, text_hash long, fp long").checkpoint()
    smallest = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(smallest, radius)).withColumnRenamed("node", "fp")
    classes = smallest.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = classes.join(names, "root").select("fp", F.col("root").alias("group_fp"), "component_id")
    return rows.join(groups, "fp").select("doc_id", "text_hash", "fp", "group_fp", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id; columns stay as they are."""
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (near_duplicates(docs, id_col, text_col, **options).groupBy("group_fp").agg(F.min(order).alias("kept"))
            .select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash")))
    marked = docs.withColumn("__row_hash", F.xxhash64(text_col))
    same = (F.col("__row_hash") == F.col("__hash")) & F.col(id_col).cast("long").eqNullSafe(F.col("__id"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__row_hash"]).drop("__row_hash")
