"""Jobs of the corpus operators: each takes a session and the folder of a data set and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (alignment, clustering, decontaminate, embeddings, extraction, lines, ordering, packing, pii, quality,
                           secret_scan, simhash, warc)
from depotflow.session import run_folder, state_folder

MIN_QUALITY = 0.3
ORDER_KEY = 20240131  # a new key gives a new training order
ARCHIVE_DATE = "2024-01-31T00:00:00Z"


def table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model() -> str:
    """The subword-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_passages(spark: SparkSession, data: str) -> DataFrame:
    """Benchmark passages found in training documents, so that those can be left out of training."""
    return decontaminate.contaminated_passages(table(spark, data, "documents"), table(spark, data, "benchmark"))


def page_articles(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every crawled page and its length in code points."""
    return extraction.extract_articles(table(spark, data, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_groups(spark: SparkSession, data: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, data, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def training_order(spark: SparkSession, data: str) -> DataFrame:
    """Write all token sequences in a random but repeatable order; lists where each one lies.

    The shards go to a new folder below the session's shared folder, named in column ``folder``.
    """
    folder = run_folder(spark, "training_order")
    placed = ordering.write_in_order(table(spark, data, "documents"), tokenizer_file(), folder, ORDER_KEY)
    place = F.col("slot") % ordering.SHARD_SEQUENCES
    return placed.select("slot", F.floor(F.col("slot") / ordering.SHARD_SEQUENCES).cast("int").alias("shard"),
                         (place * (2 * ordering.SEQUENCE_TOKENS + 2)).alias("first_byte"), "doc_ids", F.lit(folder).alias("folder"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data: str) -> DataFrame:
    """A quality score for every document; a fifth of the labels is held out to measure the classifier."""
    scores = quality.quality_scores(table(spark, data, "documents"), table(spark, data, "labels").filter(~_held_out()))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def unrepeated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Every document without the lines that an earlier place already has, exactly or nearly."""
    docs = table(spark, data, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and list what each record holds."""
    folder = run_folder(spark, "archives")
    warc.write_archives(table(spark, data, "pages"), folder, ARCHIVE_DATE)
    found = warc.read_archives(spark, folder).select(
        "page_id", "record_type", "refers_to", "payload_digest", F.length("payload").cast("long").alias("size")).checkpoint()
    sizes = (found.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("size").alias("shared"))
             .distinct())
    return (found.join(sizes, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("size", "shared").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))


def vector_groups(spark: SparkSession, data: str) -> DataFrame:
    """Near-duplicate embeddings: links and group of each vector, and whether it is the one to keep."""
    groups = embeddings.near_duplicates(table(spark, data, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """All documents as token ids, packed into sequences for training."""
    return packing.pack_documents(table(spark, data, "documents"), tokenizer_file())


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plainly written spans, and all spans.

    ``spans`` also lists disguised identifiers, counted in ``n_disguised``.
    """
    def listed(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, pii.KINDS))
        ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind"))))
        return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = pii.find_personal_data(table(spark, data, "documents"))
    counts = map(count, pii.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
                        listed(F.concat("plain", "disguised")).alias("spans"), F.size("disguised").cast("long").alias("n_disguised"))


def clustered_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The cluster of every embedding, its squared distance to the centroid, and how tight the clusters are."""
    found, centroids = clustering.cluster_vectors(table(spark, data, "embeddings"))
    sums = {r["cluster"]: int(r["inertia"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    names = [hashlib.sha256(",".join(map(str, point)).encode()).hexdigest() for point in centroids.tolist()]
    clusters = spark.createDataFrame([(k, sums.get(k, 0), sum(sums.values()), name) for k, name in enumerate(names)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def leaked_secrets(spark: SparkSession, data: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document; texts that an earlier run over the same data has scanned are not scanned again."""
    found = secret_scan.scan_versions(table(spark, data, "documents"), ledger or state_folder(spark, "secret_scan", data), ["doc_id"])
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("found", lambda s: s["kind"] == rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"), "blob")


def aligned_tokens(spark: SparkSession, data: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return alignment.align_tokens(table(spark, data, "documents"), tokenizer_file(), piece_model())
