"""Streaming current state of each shipment from the replicated change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.plans.preparations import SHIP_KEY
from depotflow.sources.schemas import schema_of
from depotflow.streaming.common import current_values, read_stream, run_available, write_update_batch

STATE_COLUMNS = ["shttkp", "shttks", "shcinv", "shdtks", "hvr_change_time"]


def latest_shipment_row(changes: DataFrame) -> DataFrame:
    """Streaming aggregate: per shipment key, the newest version of its row.

    Rows order by change time, then shipped time, then invoice code, NULL
    lowest in each, with the remaining columns as final tie-break; ``max`` of
    a struct does exactly this and keeps one row of state per key.
    """
    rest = [c for c in changes.columns if c not in SHIP_KEY + ["hvr_change_time", "shdtks", "shcinv"]]
    order = F.struct("hvr_change_time", "shdtks", "shcinv", *rest)
    return changes.groupBy(*SHIP_KEY).agg(F.max(order).alias("row"))


def _state_schema():
    from pyspark.sql.types import StructField, StructType
    ship = schema_of("shipments")
    rest = [f for f in ship.fields if f.name not in SHIP_KEY + ["hvr_change_time", "shdtks", "shcinv"]]
    by = {f.name: f for f in ship.fields}
    row = StructType([by["hvr_change_time"], by["shdtks"], by["shcinv"], *rest])
    return StructType([by[k] for k in SHIP_KEY] + [StructField("row", row)])


def stream_shipment_state(spark: SparkSession, folder: str, work: str, files: str | None = None,
                          max_files_per_trigger: int | None = None, compact_every: int = 100) -> DataFrame:
    """Current state of every shipment key; keys whose newest row is soft-deleted are left out."""
    schema = _state_schema()
    agg = latest_shipment_row(read_stream(spark, folder, "shipments", files, max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_update_batch(df, work, batch_id, schema, SHIP_KEY, ["row"], compact_every))
    run_available(writer, f"{work}/checkpoint")
    return current_shipment_state(spark, work)


def current_shipment_state(spark: SparkSession, work: str) -> DataFrame:
    current = current_values(spark, work, _state_schema(), SHIP_KEY, ["row"])
    return (current.filter(F.col("row.ggs_deleted").isNull())
            .select(*SHIP_KEY, *[F.col(f"row.{c}").alias(c) for c in STATE_COLUMNS]))


STREAM_SHIPMENT_STATE_SQL = """
SELECT shcdep, shcact, shnann, shnprp, shttkp, shttks, shcinv, shdtks, hvr_change_time FROM (
  SELECT *, row_number() OVER (PARTITION BY shcdep, shcact, shnann, shnprp
    ORDER BY hvr_change_time DESC NULLS LAST, shdtks DESC NULLS LAST, shcinv DESC NULLS LAST) AS rn
  FROM shipments)
WHERE rn = 1 AND ggs_deleted IS NULL
"""
