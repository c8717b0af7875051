"""Helpers for code that works on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Recut batches sorted by ``keys`` so that no group spans two of them."""
    rest = None
    for frame in frames:
        if not len(frame):
            continue
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        last = np.ones(len(frame), bool)
        for key in keys:
            last &= (frame[key] == frame[key].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        rest = frame.iloc[cut:].reset_index(drop=True)
    if rest is not None:
        yield rest


def split_groups(rows: DataFrame, key: str, member: Column, most: int) -> DataFrame:
    """Rows of the groups that hold two or more, cut so that no part exceeds about ``2 * most`` rows.

    Groups of up to ``most`` rows stay whole.  A larger one is dealt into
    chunks by a hash of ``member`` and every pair of chunks becomes a part, so
    any two rows of a group still meet in at least one part.  Adds column
    ``part``; (``key``, ``part``) names the part.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
    n_chunks = F.ceil(F.col("n") / most).cast("int")
    chunk = F.pmod(F.xxhash64(member), n_chunks).cast("int")
    other = F.sequence(F.lit(0), n_chunks - 1)
    pairs = F.transform(F.filter(other, lambda c: c != chunk),
                        lambda c: F.least(c, chunk) * n_chunks + F.greatest(c, chunk))
    return (rows.join(counts, key)
            .withColumn("part", F.explode(F.when(n_chunks == 1, F.array(F.lit(0))).otherwise(pairs)))
            .drop("n"))


def in_parts(rows: DataFrame, keys: list[str], work: Callable, schema: str) -> DataFrame:
    """Bring the rows of each key together, sorted, and run ``work`` over frames of whole groups."""
    def run(frames):
        for frame in whole_groups(frames, keys):
            yield from work(frame)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


class Forest:
    """Groups of positions 0..n-1 that grow with links; remembers the links that joined two groups."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.left: list[np.ndarray] = []
        self.right: list[np.ndarray] = []

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            # every group but the smallest hooks onto a smaller one, by one link
            high, at = np.unique(np.maximum(a, b), return_index=True)
            self.left.append(left[at])
            self.right.append(right[at])
            onto = np.arange(len(self.root))
            onto[high] = np.minimum(a, b)[at]
            while (onto != onto[onto]).any():
                onto = onto[onto]
            self.root = onto[self.root]

    def joins(self, names: np.ndarray) -> pd.DataFrame:
        """The remembered links, fewer than there are positions, by the members' names."""
        none = [np.zeros(0, np.int64)]
        return pd.DataFrame({"a": names[np.concatenate(self.left or none)], "b": names[np.concatenate(self.right or none)]})
