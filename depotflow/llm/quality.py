"""Quality classifier: random-indexing word vectors pooled per document, and a small calibrated network."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15  # words share vectors by hash, so the table has a fixed size
DIMS = 32
SPARSE = 4  # places of a word's index vector that are not zero
HIDDEN = 128
TOKEN = re.compile(r"\w+|[^\w\s]+")
CHUNK = 1 << 16
PART_ROWS = 100_000  # a task sums up about as many rows to learn from, fewer only to keep all cores busy


def _bucket(word: str) -> int:
    shape = "A" if word.isupper() and len(word) > 1 else "."
    return zlib.crc32((shape + word.lower()).encode("utf-8", "surrogatepass")) % BUCKETS


class WordIds(dict):
    """Buckets of words, remembered up to a fixed number."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = bucket = _bucket(word)
        return bucket

    def of(self, text: str | None) -> np.ndarray:
        words = TOKEN.findall(text or "")
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each bucket the places and signs of its sparse random index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMS, (SPARSE, BUCKETS)), rng.choice([-1.0, 1.0], (SPARSE, BUCKETS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A context vector for each word bucket from the whole corpus: the sum of its neighbours' index vectors.

    Every task adds up its documents in a table of fixed size; the tables are
    summed by bucket in a shuffle, so the result (4 MB) does not depend on how many there are.
    """
    places, signs = index_vectors()

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = np.zeros(BUCKETS * DIMS), WordIds()

        def add(ids: np.ndarray) -> None:
            for word, near in ((ids[1:], ids[:-1]), (ids[:-1], ids[1:])):
                for k in range(SPARSE):
                    table[:] += np.bincount(word * DIMS + places[k][near], signs[k][near], BUCKETS * DIMS)

        waiting, size = [], 0
        for frame in frames:
            for text in frame["text"]:
                waiting.append(known.of(text))
                size += len(waiting[-1])
                if size > 20 * CHUNK:
                    add(np.concatenate(waiting))
                    waiting, size = [], 0
        if size:
            add(np.concatenate(waiting))
        table = table.reshape(BUCKETS, DIMS)
        used = np.flatnonzero(table.any(axis=1))
        if len(used):
            yield pd.DataFrame({"bucket": used, "vector": list(table[used])})

    sums = [F.sum(F.col("vector")[k]).alias(f"v{k}") for k in range(DIMS)]
    rows = (docs.select("text").mapInPandas(gather, "bucket int, vector array<double>")
            .groupBy("bucket").agg(*sums).toPandas())
    vectors = np.zeros((BUCKETS, DIMS), np.float32)
    if not len(rows):
        return vectors
    found = rows.drop(columns="bucket").to_numpy(np.float64)
    vectors[rows["bucket"].to_numpy()] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, and how alike neighbouring words are."""
    out = np.zeros(2 * DIMS + 1, np.float64)
    for low in range(0, len(ids), CHUNK):
        found = vectors[ids[low:low + CHUNK]]
        out[:DIMS] += found.sum(axis=0)
        out[DIMS:-1] += np.square(found).sum(axis=0)
        out[-1] += np.einsum("ij,ij->", found[1:], found[:-1])
    out /= max(1, len(ids))
    out[DIMS:-1] = np.sqrt(np.maximum(0, out[DIMS:-1] - np.square(out[:DIMS])))
    return out


@dataclass
class Network:
    """Two-layer network on standardised inputs; ``temperature`` divides the logit.

    The hidden units look in fixed random directions.  The output weights also
    reach the inputs themselves, so that fitting them has one best solution.
    """

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def units(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) / self.scale
        return np.hstack([np.ones((len(z), 1)), z, np.tanh(z @ self.hidden[1:] + self.hidden[0])])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.units(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -30, 30)))


def _losses(logit: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(y == 1, -logit, logit))


def summed(rows: DataFrame, table_of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of the tables that ``table_of`` makes from batches of inputs ``x`` and labels ``y``.

    Every task adds up its batches and a shuffle adds up the tasks' tables line by line,
    so neither the driver nor a task holds more than a few tables.
    """
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = 0.0
        for frame in frames:
            if len(frame):
                table = table + table_of(np.stack(frame["x"]).astype(np.float64), frame["y"].to_numpy(np.float64))
        if np.ndim(table):
            yield pd.DataFrame({"line": np.arange(len(table)), "sums": list(table)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        # in order of size, so that the sum does not depend on which task ends first
        return pd.DataFrame({"line": frame["line"][:1], "sums": [np.sort(np.stack(frame["sums"]), axis=0).sum(axis=0)]})

    schema = "line int, sums array<double>"
    found = rows.mapInPandas(gather, schema).groupBy("line").applyInPandas(add, schema).toPandas().sort_values("line")
    return np.stack(found["sums"]) if len(found) else np.zeros((0, 0))


def in_large_parts(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows in at most one partition for each core or, if that is more, for each ``PART_ROWS`` rows.

    Every pass of ``fit`` shuffles one table for each partition, however few rows that has.
    """
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, n // PART_ROWS))


def fit(rows: DataFrame, steps: int = 25) -> Network:
    """Fit the output weights on four fifths of the rows by Newton's method; set the temperature on the rest.

    ``rows`` holds ``x``, ``y`` and ``rest``.  Each step is one pass over all of them.
    """
    train, rest = rows.filter("not rest").select("x", "y"), rows.filter("rest").select("x", "y")
    count, total, squares = summed(rows.select("x", "y"), lambda x, y: np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), np.square(x).sum(axis=0)]))
    mean, width = total / count, len(total)
    rng = np.random.default_rng(3)
    hidden = np.vstack([rng.uniform(-1, 1, HIDDEN), rng.normal(0, width ** -0.5, (width, HIDDEN))])
    net = Network(mean, np.sqrt(np.maximum(0, squares / count - np.square(mean))) + 1e-6, hidden, np.zeros(1 + width + HIDDEN))

    def slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        units = net.units(x)
        logit = units @ net.weights
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        return np.column_stack([units.T @ (units * (p * (1 - p))[:, None]), units.T @ (p - (y == 1)),
                                np.full(units.shape[1], _losses(logit, y).sum())])

    best, least, move = net.weights, np.inf, np.zeros_like(net.weights)
    for _ in range(steps):
        table = summed(train, slopes)
        if not len(table):
            break
        loss = table[0, -1] + np.square(net.weights).sum() / 2
        if loss > least:  # the step went too far
            move = move / 2
        else:
            gain, best, least = least - loss, net.weights, loss
            if gain < 1e-6 * loss:
                break
            move = -np.linalg.solve(table[:, :-2] + np.eye(len(table)), table[:, -2] + best)
        net.weights = best + move
    net.weights = best
    scales = np.geomspace(0.25, 8, 61)
    losses = summed(rest, lambda x, y: np.stack([[_losses(net.logit(x) / t, y).sum() for t in scales]]))
    if len(losses):
        net.temperature = float(scales[losses[0].argmin()])
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """Score every whole text: ``doc_id``, ``text_hash`` (``xxhash64`` of the text) and ``score`` (0 to 1).

    ``labels`` holds the rows to learn from, 1 for good text; all of them are used.
    Word vectors come from all of ``docs``; only the text enters a score.  Null and empty texts are
    scored like texts without words; repeated rows are scored each; labels that
    are null, of a null id or without a document are ignored.  If no label is
    left, or only one kind, every score is the share of label 1 (0.5 without labels).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(rows))

    def pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds()
        for frame in frames:
            found = [pooled(known.of(text), vectors.value).astype(np.float32) for text in frame["text"]]
            if not found:
                continue
            yield pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"], "x": found})

    doc_type = rows.schema["doc_id"].dataType.simpleString()
    inputs = rows.withColumn("text_hash", F.xxhash64("text")).mapInPandas(
        pool, f"doc_id {doc_type}, text_hash long, x array<float>").checkpoint()
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("y")).dropna().groupBy("doc_id").agg(F.min("y").alias("y"))
    learn = (inputs.dropDuplicates(["doc_id"]).join(known, "doc_id")
             .select("x", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("rest")).checkpoint())
    kinds = learn.agg(F.avg("y").alias("share"), F.count_distinct("y").alias("n"), F.count("y").alias("rows")).first()
    net = fit(in_large_parts(learn, kinds["rows"])) if kinds["n"] == 2 else None
    constant = 0.5 if kinds["share"] is None else float(kinds["share"])

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.stack(frame["x"]).astype(np.float64) if len(frame) else np.zeros((0, 2 * DIMS + 1))
            frame["score"] = net.score(x) if net else constant
            yield frame[["doc_id", "text_hash", "score"]]

    return inputs.mapInPandas(score, f"doc_id {doc_type}, text_hash long, score double")
