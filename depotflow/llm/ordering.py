"""Write token sequences in training order: a keyed permutation gives every sequence its global slot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 4096  # 16.8 MB a shard with 16-bit ids
ROUNDS = 4


def slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Permute 0..n-1: a keyed Feistel network on the next even number of bits, walked until it falls below n."""
    half = max(1, -(-int(n - 1).bit_length() // 2))
    mask, low = np.uint64((1 << half) - 1), np.uint64(half)
    round_keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)
    slot = index.astype(np.uint64)
    walking = np.arange(len(slot))
    while len(walking):
        left, right = slot[walking] >> low, slot[walking] & mask
        for k in round_keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        slot[walking] = left << low | right
        walking = walking[slot[walking] >= n]
    return slot.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                    length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Run the documents of each task together, an ``end_id`` after each, and cut them every ``length`` ids.

    Columns ``task`` and ``place`` number the sequences, ``doc_ids`` lists the
    documents in each, ``ids`` holds the 16-bit ids.  The last
    sequence of a task is filled up with ``end_id``.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, place, rest, owners = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2"), []

        def row(ids: np.ndarray, doc_ids: list) -> tuple:
            return task, place, list(dict.fromkeys(doc_ids)), ids.tobytes()

        for frame in frames:
            for low in range(0, len(frame), 256):
                part, out = frame.iloc[low:low + 256], []
                for doc_id, ids in zip(part["doc_id"], encoder(tokenizer).encode([t or "" for t in part["text"]])):
                    rest = np.concatenate([rest, np.frombuffer(ids, "<u4").astype("<u2"), np.array([end_id], "<u2")])
                    owners.append(None if pd.isna(doc_id) else doc_id)
                    whole = len(rest) // length
                    for k in range(whole):
                        out.append(row(rest[k * length:(k + 1) * length], owners))
                        place, owners = place + 1, owners[-1:]
                    rest = rest[whole * length:]
                    if not len(rest):
                        owners = []
                yield pd.DataFrame(out, columns=["task", "place", "doc_ids", "ids"])
        if len(rest):
            yield pd.DataFrame([row(np.pad(rest, (0, length - len(rest)), constant_values=end_id), owners)],
                               columns=["task", "place", "doc_ids", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"task int, place long, doc_ids array<{doc_type}>, ids binary")


def write_in_order(docs: DataFrame, tokenizer: str, folder: str, key: int, end_id: int = 50256,
                   id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS,
                   shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Tokenize whole documents and write all sequences below ``folder`` in a keyed random order.

    The ids of a tokenizer of at most 65,536 entries are written as 16-bit
    little-endian integers.  ``folder/shards/shard=K`` holds one binary file with
    the slots from ``K * shard_sequences`` on; every record takes ``2 * length + 2``
    bytes, its ids and a closing zero, so a reader seeks any slot and resumes there.
    ``folder/sequences`` keeps the sequences in corpus order until the folder is dropped.

    Returns ``slot`` and ``doc_ids`` of each sequence.  Null and empty texts
    add only their end id; repeated rows are written each; null ids appear as
    nulls in ``doc_ids``; an empty table writes nothing; other columns are ignored.
    """
    spark = docs.sparkSession
    staged = f"{folder}/sequences"
    token_sequences(docs, tokenizer, end_id, id_col, text_col, length).write.option("compression", "zstd").parquet(staged)
    rows = spark.read.parquet(staged)
    tasks = sorted(rows.groupBy("task").count().collect())  # one small row for each task of the scan
    total = sum(t["count"] for t in tasks)
    if not total:
        return rows.select(F.lit(0).cast("long").alias("slot"), "doc_ids")
    before = dict(zip([t["task"] for t in tasks], np.cumsum([0, *(t["count"] for t in tasks)]).tolist()))

    @F.pandas_udf("long")
    def slot_of(task: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(slots((task.map(before) + place).to_numpy(), total, key))

    @F.pandas_udf("binary")
    def squeezed(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdCompressor(level=3).compress)

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand = zstandard.ZstdDecompressor().decompress
        for frame in frames:
            for low in range(0, len(frame), 512):
                part = frame.iloc[low:low + 512]
                yield pd.DataFrame({"shard": part["shard"], "record": [expand(ids) + b"\0" for ids in part["ids"]]})

    placed = rows.withColumn("slot", slot_of("task", "place"))
    n_shards = -(-total // shard_sequences)
    shard = F.floor(F.col("slot") / shard_sequences).cast("int")
    # The text writer ends each record with the separator, here the second byte of the closing zero.
    (placed.select(shard.alias("shard"), "slot", squeezed("ids").alias("ids")).repartitionById(n_shards, F.col("shard"))
     .sortWithinPartitions("shard", "slot").mapInPandas(unpack, "shard int, record binary")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0").text(f"{folder}/shards"))
    return placed.select("slot", "doc_ids")


def read_in_order(spark: SparkSession, folder: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS,
                  shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The written sequences from ``first_slot`` on: columns ``slot`` and ``ids``; earlier shards are not opened."""
    stride = 2 * length + 2

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, content in zip(frame["shard"], frame["content"]):
                table = np.frombuffer(content, "<u2").reshape(-1, stride // 2)[:, :length]
                at = np.arange(len(table)) + shard * shard_sequences
                for low in range(0, len(table), 512):
                    keep = slice(max(low, first_slot - at[0]), low + 512)
                    yield pd.DataFrame({"slot": at[keep], "ids": list(table[keep].astype(np.int32))})

    files = spark.read.format("binaryFile").load(f"{folder}/shards").filter(F.col("shard") >= first_slot // shard_sequences)
    return files.select("shard", "content").mapInPandas(records, "slot long, ids array<int>")
