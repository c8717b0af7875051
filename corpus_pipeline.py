"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import decontaminate, lines, packing, quality, simhash
from depotflow.llm.jobs import MIN_QUALITY, table, tokenizer_file
from depotflow.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier, trained on all labels, does not reject."""
    scores = quality.quality_scores(docs, table(spark, sf_dir, "labels"))
    rejected = scores.filter(F.col("score") < MIN_QUALITY).select("text_hash").distinct()
    return docs.join(rejected, F.xxhash64(docs["text"]) == rejected["text_hash"], "left_anti")


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those of which nothing is left go."""
    kept = lines.without_repeated_lines(docs)
    return (kept.filter((F.col("lines_removed") == 0) | (F.trim(F.translate("text", "\n", " ")) != ""))
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_contamination(docs, table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("line de-duplication", unrepeated_lines),
    ("near-duplicate documents", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
