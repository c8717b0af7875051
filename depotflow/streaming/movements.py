"""Streaming movement jobs: running net per stock id and late replicated movements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, DateType, StringType

from depotflow.functions.codes import signed_quantity
from depotflow.plans.movements import movement_day
from depotflow.streaming.common import current_values, read_stream, run_available, write_update_batch

NET_SCHEMA = StructType([StructField("vgngei", LongType()), StructField("net", LongType()),
                         StructField("moves", LongType())])
LATE_SCHEMA = StructType([StructField("day", DateType()), StructField("vgctvg", StringType()),
                          StructField("late", LongType()), StructField("rows", LongType())])


def running_net(moves: DataFrame) -> DataFrame:
    """Streaming aggregate: signed net quantity and movements per stock id."""
    return moves.groupBy("vgngei").agg(F.sum(signed_quantity()).alias("net"),
                                       F.count(F.lit(1)).alias("moves"))


def stream_stock_net(spark: SparkSession, folder: str, work: str, files: str | None = None,
                     max_files_per_trigger: int | None = None, compact_every: int = 100) -> DataFrame:
    """Keep the net quantity per stock id current while movements arrive.

    The running totals live in the stream's state store; each micro-batch
    writes the keys it changed, and the current table is each key's latest
    update.  The result equals the batch net over the whole table whatever
    the batch boundaries or arrival order.
    """
    agg = running_net(read_stream(spark, folder, "stock_moves", files, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_update_batch(df, work, batch_id, NET_SCHEMA, ["vgngei"], ["net", "moves"],
                                                compact_every))
    run_available(writer, f"{work}/checkpoint")
    return current_stock_net(spark, work)


def current_stock_net(spark: SparkSession, work: str) -> DataFrame:
    return current_values(spark, work, NET_SCHEMA, ["vgngei"], ["net", "moves"])


def late_moves(moves: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Streaming aggregate of movements replicated late, per movement day and type.

    Late means a change time at or after midnight ``late_after_days`` days
    after the movement day.
    """
    dated = moves.withColumn("day", movement_day()).filter(F.col("day").isNotNull())
    is_late = F.col("hvr_change_time") >= F.date_add("day", late_after_days).cast("timestamp_ntz")
    return dated.groupBy("day", "vgctvg").agg(F.count(F.when(is_late, True)).alias("late"),
                                             F.count(F.lit(1)).alias("rows"))


def stream_late_moves(spark: SparkSession, folder: str, work: str, files: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 100) -> DataFrame:
    """Count late replicated movements per movement day and type as movements arrive."""
    keys, values = ["day", "vgctvg"], ["late", "rows"]
    agg = late_moves(read_stream(spark, folder, "stock_moves", files, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_update_batch(df, work, batch_id, LATE_SCHEMA, keys, values, compact_every))
    run_available(writer, f"{work}/checkpoint")
    return current_values(spark, work, LATE_SCHEMA, keys, values)


STREAM_LATE_MOVES_SQL = """
WITH m AS (
  SELECT *, CASE WHEN vgscre * 100 + vgacre BETWEEN 1 AND 9999 AND vgmcre BETWEEN 1 AND 12 AND vgjcre BETWEEN 1 AND 31
    THEN try_cast(format('{:04d}-{:02d}-{:02d}', vgscre * 100 + vgacre, vgmcre, vgjcre) AS DATE) END AS day
  FROM stock_moves)
SELECT day, vgctvg, count(*) FILTER (WHERE hvr_change_time >= CAST(day + INTERVAL 2 DAY AS TIMESTAMP)) AS late,
       count(*) AS rows
FROM m WHERE day IS NOT NULL GROUP BY ALL
"""


def _check_sql():
    from depotflow.plans.movements import NET_MOVEMENTS_SQL
    return NET_MOVEMENTS_SQL


# After every movement has arrived, the running net equals the batch net.
STREAM_STOCK_NET_SQL = _check_sql()
