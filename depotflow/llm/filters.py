"""Bloom filters that keep rows without a partner out of a shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 1 << 29  # 64 MB; a fuller filter lets more rows through, never fewer
SLICES = 64  # parts of a filter that tasks build on their own
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _cells(hashes: np.ndarray, step: int, bits: int) -> np.ndarray:
    """The bit of each hash for one step: its lowest bits name the slice, the step a place in there."""
    width = bits // SLICES
    return hashes % np.uint64(SLICES) * np.uint64(width) + (hashes * STEPS[step] >> np.uint64(65 - width.bit_length()))


def build_filter(hashes: DataFrame, n: int) -> np.ndarray:
    """A filter of the ``n`` 64-bit hashes in the only column, of 32 bits or more for each up to a fixed size.

    All hashes of a slice meet in one task, which sends only the bits of that
    slice; so the driver gets each bit once, however many tasks there are.
    """
    column = hashes.columns[0]
    bits = min(MAX_BITS, 1 << max(16, (32 * n).bit_length()))
    width = bits // SLICES

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slices: dict[int, np.ndarray] = {}
        for frame in frames:
            found = frame["h"].to_numpy(np.int64).view(np.uint64)
            for part in np.unique(frame["slice"]).tolist():
                own, cells = found[frame["slice"] == part], slices.setdefault(part, np.zeros(width, bool))
                for step in range(len(STEPS)):
                    cells[_cells(own, step, bits).astype(np.int64) - part * width] = True
        yield pd.DataFrame({"slice": slices.keys(), "bits": [np.packbits(cells).tobytes() for cells in slices.values()]})

    bloom = np.zeros(bits // 8, np.uint8)
    rows = hashes.select(F.col(column).alias("h"), F.pmod(F.col(column), F.lit(SLICES)).alias("slice")).repartition("slice")
    for row in rows.mapInPandas(fill, "slice long, bits binary").toLocalIterator():
        at = row["slice"] * width // 8
        bloom[at:at + width // 8] = np.frombuffer(row["bits"], np.uint8)
    return bloom


def passing(hashes: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the filter may hold."""
    at = np.arange(len(hashes))
    for step in range(len(STEPS)):
        cell = _cells(hashes[at], step, 8 * len(bloom))
        at = at[bloom[cell >> np.uint64(3)] & (128 >> (cell & np.uint64(7)).astype(np.int64)).astype(np.uint8) > 0]
    return at
