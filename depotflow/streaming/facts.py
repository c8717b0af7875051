"""Streaming upkeep of the item master and the billing fact.

Changed source rows arrive as streams.  Each micro-batch is landed and added to
a history that is kept by blocks of item or preparation numbers, like the facts
themselves.  The product is then recomputed only for the entities the batch
touched, from the history of their blocks alone, and swapped into the blocks of
the fact, so the work of a batch depends on what it touches and not on what has
arrived before.  Because every step rewrites the same result for the same batch,
replays after a restart are harmless, and the final fact equals the batch
product over the whole input whatever the batch boundaries or the order in which
the streams deliver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.loading import FactStore, Layout, merge_rows, part_name, replace_keys
from depotflow.plans.billing import BILLING_COLUMNS, billing_vas, split_matches
from depotflow.plans.items import item_master
from depotflow.plans.loads import ITEM_BLOCK, PREPARATION_BLOCK
from depotflow.plans.preparations import PREP_KEY
from depotflow.sources import Sources
from depotflow.sources.schemas import schema_of
from depotflow.streaming.common import read_partitioned, read_stream, run_available, write_batch

ITEM_FACT = "stream_item_master"
BILLING_FACT = "stream_billing_vas"
MOTHER_BLOCK = PREPARATION_BLOCK.replace("p1nanp", "clnanp").replace("p1npre", "clnpre")  # requests name the mother preparation


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of several tables: a tag column and one struct column per table."""
    names = list(streams)
    parts = []
    for name, df in streams.items():
        cols = [F.lit(name).alias("_table")]
        for other in names:
            if other == name:
                cols.append(F.struct(*df.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(schema_of(other)).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _land(batch: DataFrame, bronze: str, batch_id: int, tables: list[str]) -> dict[str, DataFrame]:
    """Write each table's rows of the micro-batch to bronze and return what was written."""
    spark = batch.sparkSession
    landed = {}
    for t in tables:
        rows = batch.filter(F.col("_table") == t).select(f"{t}.*")
        write_batch(rows, f"{bronze}/{t}", batch_id)
        landed[t] = spark.read.schema(schema_of(t)).parquet(f"{bronze}/{t}/batch_id={batch_id}")
    return landed


class History:
    """All landed rows of a table, in folders by the part that ``rule`` gives them and by micro-batch."""

    def __init__(self, spark: SparkSession, root: str, table: str, rule: str):
        self.spark, self.path, self.table, self.rule = spark, f"{root}/{table}", table, rule

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch; a replay overwrites the same folders."""
        (rows.withColumn("_part", part_name(self.rule)).withColumn("batch_id", F.lit(batch_id)).write
         .partitionBy("_part", "batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path))

    def of(self, parts: set[str]) -> DataFrame:
        """The rows of the named parts; no other folder is opened."""
        pattern = f"{self.path}/_part={{{','.join(sorted(parts)) or 'none'}}}/*"
        return read_partitioned(self.spark, pattern, schema_of(self.table))


def _parts(keys: DataFrame, rule: str) -> set[str]:
    """The parts that some keys lie in; few, as a part holds many thousands of them."""
    return {r[0] for r in keys.select(part_name(rule)).distinct().collect()}


def stream_item_master(spark: SparkSession, folder: str, work: str, article_files: str | None = None,
                       barcode_files: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the item master current while item and barcode changes arrive as streams."""
    bronze, store = f"{work}/bronze", _store(spark, work)
    items, codes = (History(spark, f"{work}/history", *of) for of in (("articles", "left(caskuc, 6)"), ("barcodes", "left(vicart, 6)")))
    streams = {"articles": read_stream(spark, folder, "articles", article_files, max_files_per_trigger),
               "barcodes": read_stream(spark, folder, "barcodes", barcode_files, max_files_per_trigger)}

    def upkeep(batch: DataFrame, batch_id: int) -> None:
        landed = _land(batch, bronze, batch_id, ["articles", "barcodes"])
        touched = (landed["articles"].select(F.col("caskuc").alias("sku"))
                   .unionByName(landed["barcodes"].select(F.col("vicart").alias("sku"))).distinct())
        items.add(landed["articles"], batch_id)
        codes.add(landed["barcodes"], batch_id)
        parts = _parts(touched, ITEM_BLOCK)
        arts = items.of(parts).join(touched, F.col("caskuc") == F.col("sku"), "left_semi")
        bars = codes.of(parts).join(touched, F.col("vicart") == F.col("sku"), "left_semi")
        merge_rows(store, ITEM_FACT, item_master(arts, bars), ["activity", "sku"], "updated_date")

    run_available(_tagged(streams).writeStream.foreachBatch(upkeep), f"{work}/checkpoint")
    return current_fact(spark, work, ITEM_FACT, item_master_schema(spark))


def item_master_schema(spark: SparkSession):
    empty = {t: spark.createDataFrame([], schema_of(t)) for t in ("articles", "barcodes")}
    return item_master(empty["articles"], empty["barcodes"]).schema


def _store(spark: SparkSession, work: str) -> FactStore:
    return FactStore(spark, f"{work}/facts", {ITEM_FACT: Layout(ITEM_BLOCK), BILLING_FACT: Layout(PREPARATION_BLOCK)})


def current_fact(spark: SparkSession, work: str, name: str, schema) -> DataFrame:
    return _store(spark, work).current(name, spark.createDataFrame([], schema))


def stream_billing_vas(spark: SparkSession, folder: str, work: str, line_files: str | None = None,
                       request_files: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the billing fact current as preparation lines and service requests arrive.

    The other inputs are tables read at each batch, shipments and headers only
    in the range of numbers that the batch touches.  A batch's lines touch their preparations; its
    requests touch the preparations whose mother and order they name.  All
    billing rows of a touched preparation are recomputed and replaced.
    """
    bronze, store = f"{work}/bronze", _store(spark, work)
    lines = History(spark, f"{work}/history", "prep_lines", PREPARATION_BLOCK)
    requests = History(spark, f"{work}/history", "service_requests", MOTHER_BLOCK)
    dims = Sources(spark, folder)
    streams = {"prep_lines": read_stream(spark, folder, "prep_lines", line_files, max_files_per_trigger),
               "service_requests": read_stream(spark, folder, "service_requests", request_files,
                                               max_files_per_trigger)}

    def upkeep(batch: DataFrame, batch_id: int) -> None:
        landed = _land(batch, bronze, batch_id, ["prep_lines", "service_requests"])
        lines.add(landed["prep_lines"], batch_id)
        requests.add(landed["service_requests"], batch_id)
        by_lines = landed["prep_lines"].select(*PREP_KEY)
        asked = landed["service_requests"].select("clcdpo", "clcact", "clrcde", "clnanp", "clnpre").distinct()
        mothers = split_matches(dims.prep_splits)
        on = ((F.col("clcdpo") == F.col("p1cdpo")) & (F.col("clcact") == F.col("p1cact"))
              & (F.col("clrcde") == F.col("sap_orderid")) & (F.col("clnanp") == F.col("mother_year"))
              & (F.col("clnpre") == F.col("mother_number")))
        by_requests = mothers.join(asked, on, "left_semi").select(*PREP_KEY)
        touched = store.stage(by_lines.unionByName(by_requests).distinct(), f"touched-{uuid.uuid4().hex}")
        low, high = touched.agg(F.min("p1npre"), F.max("p1npre")).first()
        # only the requests of the touched preparations' mothers can change their rows
        wanted = mothers.join(touched, PREP_KEY, "left_semi").select(
            F.col("p1cdpo").alias("clcdpo"), F.col("p1cact").alias("clcact"), F.col("sap_orderid").alias("clrcde"),
            F.col("mother_year").alias("clnanp"), F.col("mother_number").alias("clnpre")).distinct()
        their_requests = requests.of(_parts(wanted, MOTHER_BLOCK)).join(wanted, ["clcdpo", "clcact", "clrcde", "clnanp", "clnpre"], "left_semi")
        their_lines = lines.of(_parts(touched, PREPARATION_BLOCK)).join(touched, PREP_KEY, "left_semi")
        rows = billing_vas(their_lines, dims.shipments.filter(F.col("shnprp").between(low, high)), dims.prep_splits, their_requests,
                           dims.service_catalog, dims.preparations.filter(F.col("penpre").between(low, high)), dims.articles)
        replace_keys(store, BILLING_FACT, rows, touched, PREP_KEY, "updated_ts")

    run_available(_tagged(streams).writeStream.foreachBatch(upkeep), f"{work}/checkpoint")
    return current_fact(spark, work, BILLING_FACT, billing_schema(spark))


def billing_schema(spark: SparkSession):
    e = {t: spark.createDataFrame([], schema_of(t)) for t in
         ("prep_lines", "shipments", "prep_splits", "service_requests", "service_catalog", "preparations",
          "articles")}
    return billing_vas(e["prep_lines"], e["shipments"], e["prep_splits"], e["service_requests"],
                       e["service_catalog"], e["preparations"], e["articles"]).select(*BILLING_COLUMNS).schema


def _check_sql():
    from depotflow.plans.billing import BILLING_VAS_SQL
    from depotflow.plans.items import ITEM_MASTER_SQL
    return BILLING_VAS_SQL, ITEM_MASTER_SQL


_B, _I = _check_sql()

# After every row has arrived, the facts equal the batch products.
STREAM_ITEM_MASTER_SQL = _I
STREAM_BILLING_VAS_SQL = (f"SELECT p1cdpo, p1cact, p1nanp, p1npre, vas_code, quantity_pre, quantity_fix "
                          f"FROM ({_B})")
