"""Exact k-means over integer vectors that skips most distances: bounds and a shrinking search ball."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_CLUSTERS = 16
ROUNDS = 3
DIMS = 64
SCALE = 64
SLACK = 1e-9  # relative; bounds are doubles, and a distance is skipped only if it is longer beyond rounding

STATE = "vec_id long, point binary, near int, second int, upper double, lower double"


@dataclass
class Centroids:
    """Integer centroids, one per row, and how far each has moved since the round before."""

    points: np.ndarray
    moved: np.ndarray | None = None

    @cached_property
    def gaps(self) -> np.ndarray:
        """Distances between all centroids."""
        p = self.points
        return np.sqrt(np.stack([np.square(p - row).sum(axis=1) for row in p]).astype(np.float64))

    @cached_property
    def neighbours(self) -> np.ndarray:
        """For each centroid the others, nearest first."""
        order = np.argsort(self.gaps + np.diag(np.full(len(self.points), -1.0)), axis=1, kind="stable")
        return order[:, 1:]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to the centroid in the same row."""
    apart = points.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


def two_nearest(points: np.ndarray, near: np.ndarray, second: np.ndarray,
                to: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each point, and both squared distances.

    The search starts from the closer of the two remembered centroids and walks
    through its neighbours in order of distance.  A centroid further from the
    start than the point's distance to the start plus that to its second-nearest
    cannot come closer; this ball shrinks as better centroids turn up.  Survivors
    are compared in integers; of equally near centroids the smaller number wins.
    """
    near, second = near.copy(), second.copy()
    first, other = (squared_distances(points, to.points[c]) for c in (near, second))

    def put_in_order(rows: np.ndarray) -> None:
        swap = rows[(other[rows] < first[rows]) | ((other[rows] == first[rows]) & (second[rows] < near[rows]))]
        near[swap], second[swap], first[swap], other[swap] = second[swap], near[swap], other[swap], first[swap]

    rows = np.arange(len(points))
    put_in_order(rows)
    start, reach = near.copy(), np.sqrt(first.astype(np.float64))
    known = second.copy()
    for rank in range(to.neighbours.shape[1]):
        candidate = to.neighbours[start[rows], rank]
        inside = to.gaps[start[rows], candidate] <= (reach[rows] + np.sqrt(other[rows].astype(np.float64))) * (1 + SLACK)
        rows, candidate = rows[inside], candidate[inside]
        if not len(rows):
            break
        new = candidate != known[rows]
        at, candidate = rows[new], candidate[new]
        distance = squared_distances(points[at], to.points[candidate])
        closer = (distance < other[at]) | ((distance == other[at]) & (candidate < second[at]))
        at = at[closer]
        second[at], other[at] = candidate[closer], distance[closer]
        put_in_order(at)
    return near, second, first, other


def assign(points: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray,
           to: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Move every point to its nearest centroid; returns ``near``, ``second``, ``upper`` and ``lower`` anew.

    ``upper`` bounds the distance to the nearest centroid from above and ``lower``
    that to all others from below, both as of the round before.  Where they still
    tell the two apart, or do so with the exact distance to ``near``, nothing is searched.
    """
    near, second, upper, lower = near.copy(), second.copy(), upper.copy(), lower.copy()
    if to.moved is not None:
        most = to.moved.argmax()
        rest = np.delete(to.moved, most).max(initial=0.0)
        upper += to.moved[near]
        lower -= np.where(near == most, rest, to.moved[most])
    half = np.where(np.eye(len(to.gaps), dtype=bool), np.inf, to.gaps).min(axis=1) / 2
    apart = np.maximum(lower, half[near]) * (1 - SLACK)
    doubt = np.flatnonzero(upper * (1 + SLACK) >= apart)
    upper[doubt] = np.sqrt(squared_distances(points[doubt], to.points[near[doubt]]).astype(np.float64))
    doubt = doubt[upper[doubt] * (1 + SLACK) >= apart[doubt]]
    near[doubt], second[doubt], first, other = two_nearest(points[doubt], near[doubt], second[doubt], to)
    upper[doubt], lower[doubt] = np.sqrt(first.astype(np.float64)), np.sqrt(other.astype(np.float64))
    return near, second, upper, lower


def _unpack(points: pd.Series, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(points), "<i4").reshape(-1, dims)


def _assigner(to: Centroids, measure: bool = False) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Assigns the vectors of a task; with ``measure`` it returns their clusters and exact distances instead of their state."""
    names = ["near", "second", "upper", "lower"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = _unpack(frame["point"], to.points.shape[1])
            found = assign(points, *(frame[c].to_numpy() for c in names), to)
            if measure:
                yield pd.DataFrame({"vec_id": frame["vec_id"], "cluster": found[0], "distance": squared_distances(points, to.points[found[0]])})
            else:
                yield frame.assign(**dict(zip(names, found)))
    return run


def _new_centroids(state: DataFrame, old: Centroids) -> Centroids:
    """The floor of each cluster's exact mean; an empty cluster keeps its centroid."""
    dims = old.points.shape[1]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros_like(old.points), np.zeros(len(old.points), np.int64)
        for frame in frames:
            points, near = _unpack(frame["point"], dims), frame["near"].to_numpy()
            for cluster in np.unique(near):
                sums[cluster] += points[near == cluster].sum(axis=0, dtype=np.int64)
            counts += np.bincount(near, minlength=len(counts))
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cluster": used, "n": counts[used], "total": list(sums[used])})

    exact = "decimal(38,0)"  # sums of many tasks may pass 64 bits
    rows = (state.select("point", "near").mapInPandas(add, "cluster int, n long, total array<long>")
            .select("cluster", "n", F.posexplode("total").alias("place", "total")).groupBy("cluster", "place")
            .agg(F.sum(F.col("n").cast(exact)).alias("n"), F.sum(F.col("total").cast(exact)).alias("total")).collect())
    points = old.points.copy()
    for row in rows:  # one number for each cluster and dimension
        points[row["cluster"], row["place"]] = int(row["total"]) // int(row["n"])
    return Centroids(points, np.sqrt(squared_distances(points, old.points).astype(np.float64)))


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", n_clusters: int = N_CLUSTERS,
                    rounds: int = ROUNDS, dims: int = DIMS, scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Cluster all vectors of ``dims`` numbers around ``n_clusters`` centroids, in exact integer arithmetic.

    A number ``x`` counts as ``floor(scale * x)``.  The first centroids are the
    vectors whose ``seed:id`` has the smallest SHA-256; each of ``rounds`` rounds
    assigns all vectors and moves every centroid to the floor of its mean, then all
    are assigned once more.  Returns ``vec_id``, ``cluster`` and ``distance``
    (squared) of each vector, and the final centroids.

    Vectors that are null, of another length, hold null or non-finite numbers, or
    numbers too large for exact 64-bit distances are left out.  Repeated rows count
    each; a vector with a null id is clustered but never a first centroid; fewer
    vectors than clusters give fewer clusters; other columns are ignored.
    """
    most = isqrt((1 << 63) // dims) // (2 * scale) - 1
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter((F.size("v") == dims) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= most)))
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = rows.filter("vec_id is not null").orderBy(drawn, "v").limit(n_clusters).select("v").collect()
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dims), np.int64)

    def whole(values: list) -> np.ndarray:
        return np.floor(scale * np.stack(values).astype(np.float64)).astype(np.int64)

    def begin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                points = [p.tobytes() for p in whole([*frame["v"]]).astype("<i4")]
                yield pd.DataFrame({"vec_id": frame["vec_id"], "point": points, "near": 0, "second": min(1, len(first) - 1),
                                    "upper": np.inf, "lower": 0.0})

    to = Centroids(whole([r["v"] for r in first]))
    state = rows.mapInPandas(begin, STATE)
    for _ in range(rounds):
        state = state.mapInPandas(_assigner(to), STATE).checkpoint()
        to = _new_centroids(state, to)
    return state.mapInPandas(_assigner(to, measure=True), "vec_id long, cluster int, distance long").checkpoint(), to.points
