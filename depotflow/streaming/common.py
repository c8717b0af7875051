"""Shared pieces of the streaming jobs.

Sources are folders of Parquet files that the replication appends to; each
stream reads new files as they land.  Sinks are written from ``foreachBatch``
into a folder per micro-batch id, overwritten on replay, so a restart from
the checkpoint after a stop neither loses nor doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sources.schemas import schema_of
from depotflow.sources.tables import table_path


def read_stream(spark: SparkSession, folder: str, table: str, files: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` as they land.

    By default the table is ``<table>.parquet`` in ``folder``, a file or a
    folder of part files; ``files`` is a file-name glob for landing folders that
    hold the parts of several tables side by side.
    """
    reader = spark.readStream.schema(schema_of(table))
    if files:
        reader = reader.option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # streams take a plain path for a folder; a pattern may name a single file as well
    return reader.parquet(folder if files else table_path(folder, table).replace(".parquet", ".parque[t]"))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All micro-batch folders below ``root`` with their ``batch_id``; empty when none exist."""
    from pyspark.sql.types import LongType, StructField, StructType
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], full)


def latest_update(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key from its latest micro-batch.

    An update-mode aggregation writes each changed key's running total per
    batch; the newest one is the current total.  ``max_by`` keeps this a plain
    grouped aggregate with partial aggregation.
    """
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available now, then stops; wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def current_values(spark: SparkSession, work: str, schema, keys: list[str], values: list[str]) -> DataFrame:
    """Latest value per key: the newest snapshot plus the update folders written after it.

    Readers never list or read update folders a snapshot already covers (the
    ``batch_id`` filter prunes them), so the read cost stays bounded as the
    stream runs.
    """
    from pyspark.sql.types import LongType, StructField, StructType
    snap_schema = StructType(list(schema.fields) + [StructField("upto", LongType())])
    snaps = read_partitioned(spark, f"{work}/snapshots", snap_schema)
    upto = snaps.select(F.max("upto")).collect()[0][0]
    updates = read_batches(spark, f"{work}/updates", schema)
    if upto is None:
        return latest_update(updates, keys, values)
    base = snaps.filter(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return latest_update(base.unionByName(updates.filter(F.col("batch_id") > upto)), keys, values)


def read_partitioned(spark: SparkSession, root: str, schema) -> DataFrame:
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def write_update_batch(df: DataFrame, work: str, batch_id: int, schema, keys: list[str], values: list[str],
                       compact_every: int = 100) -> None:
    """Write a micro-batch's updated keys, and every ``compact_every`` batches a snapshot.

    The snapshot holds the latest value of every key up to this batch; it is
    derived only from earlier snapshots and updates, so a replayed batch
    rewrites the same snapshot.
    """
    write_batch(df, f"{work}/updates", batch_id)
    if compact_every and (batch_id + 1) % compact_every == 0:
        snap = current_values(df.sparkSession, work, schema, keys, values)
        snap.write.mode("overwrite").parquet(f"{work}/snapshots/upto={batch_id}")
