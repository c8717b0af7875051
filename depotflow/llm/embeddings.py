"""Near-duplicate embeddings: an epsilon grid order join on the leading principal directions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.batches import Forest
from depotflow.llm.components import connected_components

MIN_COSINE = 0.95
CELL_DIMS = 4  # directions whose grid cells order the vectors
BOX_DIMS = 16  # directions on which distances between blocks are bounded
INTERVAL = 4096  # vectors of one stretch of the order
LEAF = 512  # stretches of this size are compared in full
TILE = 16  # a task compares up to so many stretches with as many others; fewer while there are few stretches
PART_STRETCHES = 1 << 20  # more than one part of the order can hold


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; very small and very large ones are first brought near 1 by powers of two, which changes no digit."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0.0))[1])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_directions(vectors: DataFrame, dims: int) -> np.ndarray:
    """The leading directions of all unit vectors, from sums whose size depends only on their length."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = unit(np.stack(frame["embedding"]).astype(np.float64))
            yield pd.DataFrame({"i": np.arange(x.shape[1] + 1), "v": list(np.vstack([x.T @ x, x.sum(axis=0)])), "n": len(x)})

    rows = vectors.select("embedding").mapInPandas(add, "i int, v array<double>, n long")
    sums = (rows.select("i", "n", F.posexplode("v")).groupBy("i", "pos").agg(F.sum("col").alias("v"), F.sum("n").alias("n")).toPandas())
    table = sums.pivot(index="i", columns="pos", values="v").to_numpy()
    n = sums["n"].max()
    mean = table[-1] / n
    return np.linalg.eigh(table[:-1] / n - np.outer(mean, mean))[1][:, ::-1][:, :dims]


def grid_join(x: np.ndarray, y: np.ndarray, places: tuple[np.ndarray, np.ndarray], radius: float, cosine: float,
              same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of rows of ``x`` and ``y`` with at least ``cosine``; with ``same`` each pair of ``x`` once.

    ``places`` holds their coordinates in the leading directions.  Stretches
    whose boxes lie further apart than ``radius`` are skipped, others are halved until small.
    """
    def visit(a: int, b: int, c: int, d: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if same and (a, b) == (c, d):
            if b - a > LEAF:
                m = (a + b) // 2
                yield from visit(a, m, a, m)
                yield from visit(a, m, m, b)
                yield from visit(m, b, m, b)
                return
        else:
            p, q = places[0][a:b], places[1][c:d]
            gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0), q.min(axis=0) - p.max(axis=0)))
            if gap @ gap > radius * radius:
                return
            if max(b - a, d - c) > LEAF:
                m, n = (a + b) // 2, (c + d) // 2
                for low, high in ((a, m), (m, b)) if b - a > LEAF else ((a, b),):
                    for first, last in ((c, n), (n, d)) if d - c > LEAF else ((c, d),):
                        yield from visit(low, high, first, last)
                return
        i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
        keep = i < j if same and (a, b) == (c, d) else slice(None)
        yield a + i[keep], c + j[keep]

    if len(x) and len(y):
        yield from visit(0, len(x), 0, len(y))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    cosine: float = MIN_COSINE) -> DataFrame:
    """Link all vectors with a cosine of at least ``cosine``, computed in double precision.

    One row per input row: ``vec_id``, ``n_links`` (other rows linked directly)
    and ``component_id`` (smallest id reachable by links, itself included).
    Null, empty and zero vectors, and those with null or non-finite numbers,
    link with nothing; vectors of different lengths do not link.  Repeated rows
    link with each other; rows with a null id count as partners but name no
    group; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    usable = F.expr("size(embedding) > 0 and forall(embedding, v -> v is not null and not isnan(v) and abs(v) < double('inf')) "
                    "and exists(embedding, v -> v != 0)")
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    lengths = sorted(r["n"] for r in rows.filter("usable").select(F.size("embedding").alias("n")).distinct().collect())
    found = rows.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for n in lengths:
        found = linked_vectors(rows.filter(F.col("usable") & (F.size("embedding") == n)), cosine).union(found)
    return found


def linked_vectors(rows: DataFrame, cosine: float) -> DataFrame:
    """``near_duplicates`` of usable vectors of one length.

    Equal vectors are compared once.  All others are sorted by their grid cells
    and cut into stretches; only pairs of stretches that may hold a link meet.
    """
    distinct = (rows.groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
                .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    axes = principal_directions(distinct, BOX_DIMS)
    radius = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = unit(np.stack(frame["embedding"]).astype(np.float64)) @ axes
            frame["cells"] = list(np.floor(at[:, :CELL_DIMS] / radius).astype(np.int64))
            frame["at"] = list(at)
            yield frame

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() * PART_STRETCHES  # stretches are numbered along the order
        rest = []
        for frame in frames:
            for start in range(0, len(frame), INTERVAL):
                rest.append(frame.iloc[start:start + INTERVAL])
                if sum(map(len, rest)) >= INTERVAL:
                    yield stretch(pd.concat(rest), number)
                    number, rest = number + 1, []
        if rest:
            yield stretch(pd.concat(rest), number)

    def stretch(frame: pd.DataFrame, number: int) -> pd.DataFrame:
        at = np.stack(frame["at"])
        return pd.DataFrame({"stretch": [number], "nodes": [frame["node"].to_numpy()],
                             "copies": [frame["copies"].to_numpy()], "vectors": [np.stack(frame["embedding"]).tobytes()],
                             "low": [at.min(axis=0)], "high": [at.max(axis=0)]})

    n_stretches = -(-distinct.count() // INTERVAL)
    order = [*[F.get("cells", F.lit(k)) for k in range(CELL_DIMS)], F.get("at", F.lit(0)), F.get("at", F.lit(1))]  # short vectors have fewer
    stretches = (distinct.select("node", "copies", "embedding")
                 .mapInPandas(place, "node long, copies long, embedding array<double>, cells array<long>, at array<double>")
                 .repartitionByRange(n_stretches, *order).sortWithinPartitions(*order)
                 .mapInPandas(cut, "stretch long, nodes array<long>, copies array<long>, vectors binary, low array<double>, high array<double>")
                 .checkpoint())

    # Stretches meet in the cells of the first direction that both reach, give or take the radius.
    def reach(side: str, more: int) -> DataFrame:
        cell = F.explode(F.sequence(F.floor(F.col("low")[0] / radius), F.floor(F.col("high")[0] / radius) + more))
        return stretches.select(F.col("stretch").alias(side), F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high"), cell.alias("cell"))

    gap = F.expr("aggregate(sequence(0, size(x_low) - 1), 0D, (sum, k) -> "
                 "sum + pow(greatest(0D, x_low[k] - y_high[k], y_low[k] - x_high[k]), 2))")
    near = reach("x", 1).join(reach("y", 1), "cell").filter(gap <= radius * radius)
    pairs = near.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()

    # Pairs of one square of the order go to one task, which gets each of their stretches once.
    width = max(1, min(TILE, n_stretches // TILE))
    tile = [F.floor(F.col(side) / (width * PART_STRETCHES)).alias(f"tile_{side}") for side in "xy"]
    needed = (pairs.select(*tile, F.col("x").alias("stretch"), F.array("y").alias("others"))
              .union(pairs.select(*tile, F.col("y").alias("stretch"), F.array().cast("array<long>")))
              .groupBy("tile_x", "tile_y", "stretch").agg(F.flatten(F.collect_list("others")).alias("others")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held = None, {}
        for frame in frames:
            for row in frame.itertuples(index=False):
                if now != (row.tile_x, row.tile_y):
                    yield from compare_tile(held)
                    now, held = (row.tile_x, row.tile_y), {}
                held[row.stretch] = row
        yield from compare_tile(held)

    def compare_tile(held: dict) -> Iterator[pd.DataFrame]:
        points = {name: unit(np.frombuffer(row.vectors).reshape(len(row.nodes), -1)) for name, row in held.items()}
        places = {name: x @ axes for name, x in points.items()}
        for a, row in held.items():
            for b in row.others:
                same, other = a == b, held[b]
                nodes, copies = np.concatenate([row.nodes, other.nodes]), np.concatenate([row.copies, other.copies])
                forest, links = Forest(len(nodes)), np.zeros(len(nodes))
                for i, j in grid_join(points[a], points[b], (places[a], places[b]), radius, cosine, same):
                    j = j if same else j + len(row.nodes)
                    links += np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                    forest.link(i, j)
                some = np.flatnonzero(links)
                yield pd.DataFrame({"a": nodes[some], "b": nodes[some], "n": links[some].astype(np.int64)})
                yield forest.joins(nodes).assign(n=0)

    found = (needed.join(stretches.select("stretch", "nodes", "copies", "vectors"), "stretch")
             .repartition("tile_x", "tile_y").sortWithinPartitions("tile_x", "tile_y")
             .mapInPandas(compare, "a long, b long, n long").checkpoint())
    roots = connected_components(found.filter("a != b"))
    sums = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    classes = (distinct.join(sums, "node", "left").join(roots, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    names = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = classes.join(names, "root").select("embedding", "component_id",
                                               (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(known, "embedding").select("vec_id", "n_links", "component_id")
