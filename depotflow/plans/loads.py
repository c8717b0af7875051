"""Incremental loads of the billing, item and stock facts.

Each load takes the whole product (no change window inside it, so totals are
never partial), keeps the rows changed since the stored watermark less 4
hours and upserts them by the fact's key.  The keys are the products' full
grain: the coarser keys the facts were first merged on would insert
duplicates that break the next load.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from depotflow.operators.loading import FactStore, Layout, LoadResult
from depotflow.plans.billing import BILLING_KEY, BILLING_MERGE_KEY, billing_vas
from depotflow.plans.items import item_master
from depotflow.plans.stock import stock_position
from depotflow.sources import Sources

BILLING_OBJECT = "BILLING_VAS"
ITEM_OBJECT = "05_ITEMMASTERDATA"
STOCK_OBJECT = "04_STOCK"
OUTBOUND_OBJECT = "02_OUTBOUND"
STOCK_KEY = ["gengei", "sku"]
OUTBOUND_KEY = ["pk_fact_outbound"]
ITEM_KEY = ["pk", "activity"]


def _billing(src: Sources) -> DataFrame:
    return billing_vas(src.prep_lines, src.shipments, src.prep_splits, src.service_requests,
                       src.service_catalog, src.preparations, src.articles)


def _as_is(keys: DataFrame) -> DataFrame:
    return keys


def billing_increment(src: Sources, since, stage: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Billing rows with ``updated_ts >= since``, computed only for the preparations that changed.

    A billing row's change time is the latest change of its lines, its
    shipment and its mother's requests, so only preparations with such a
    change at or after ``since`` can hold qualifying rows.  Those preparations
    are found from filtered scans (the bound reaches the Parquet reader), and
    billing is computed over all their lines and requests, so totals stay
    whole.  Before the no-change floor every row qualifies and the whole
    product is returned.  ``stage`` may write the keys of what changed and read them
    again: their size is then known, and few keys reach the large tables without a shuffle.
    """
    from depotflow.functions.dates import NO_CHANGE_TS
    from depotflow.operators.windows import ts_lit
    from depotflow.plans.billing import split_matches
    from depotflow.plans.preparations import HEADER_KEY, PREP_KEY, SHIP_KEY
    from pyspark.sql import functions as F
    bound = ts_lit(since)
    if since <= datetime.fromisoformat(NO_CHANGE_TS):
        return _billing(src).filter(F.col("updated_ts") >= bound)
    changed = lambda df: df.filter(F.col("hvr_change_time") >= bound)
    by_lines = changed(src.prep_lines).select(*PREP_KEY)
    by_ships = changed(src.shipments).select(*[F.col(a).alias(b) for a, b in zip(SHIP_KEY, PREP_KEY)])
    asked = changed(src.service_requests).select(
        F.col("clcdpo").alias("p1cdpo"), F.col("clcact").alias("p1cact"), F.col("clrcde").alias("sap_orderid"),
        F.col("clnanp").alias("mother_year"), F.col("clnpre").alias("mother_number")).distinct()
    by_requests = split_matches(src.prep_splits).join(
        asked, ["p1cdpo", "p1cact", "sap_orderid", "mother_year", "mother_number"], "left_semi").select(*PREP_KEY)
    touched = stage(by_lines.unionByName(by_ships).unionByName(by_requests).distinct())
    mothers = stage(split_matches(src.prep_splits).join(touched, PREP_KEY, "left_semi").select(
        F.col("p1cdpo").alias("clcdpo"), F.col("p1cact").alias("clcact"), F.col("sap_orderid").alias("clrcde"),
        F.col("mother_year").alias("clnanp"), F.col("mother_number").alias("clnpre")).distinct())
    lines = src.prep_lines.join(touched, PREP_KEY, "left_semi")
    ships = src.shipments.join(touched.select(*[F.col(p).alias(s) for s, p in zip(SHIP_KEY, PREP_KEY)]), SHIP_KEY, "left_semi")
    heads = src.preparations.join(touched.select(*[F.col(p).alias(h) for h, p in zip(HEADER_KEY, PREP_KEY)]), HEADER_KEY, "left_semi")
    requests = src.service_requests.join(mothers, mothers.columns, "left_semi")
    rows = billing_vas(lines, ships, src.prep_splits, requests, src.service_catalog, heads, src.articles)
    return rows.filter(F.col("updated_ts") >= bound)


def load_billing_vas(store: FactStore, src: Sources, overlap_hours: int = 4) -> LoadResult:
    """Upsert billing rows changed since the watermark; NULL key parts match null-safely.

    The batch is computed for the changed preparations only (``billing_increment``).
    """
    from depotflow.operators.windows import cutoff
    since = cutoff(store.control.state(BILLING_OBJECT).watermark, overlap_hours)
    return store.incremental_load(BILLING_OBJECT, billing_increment(src, since, store.stage), "updated_ts", BILLING_KEY,
                                  BILLING_MERGE_KEY, overlap_hours)


def rebuild_billing_vas(store: FactStore, src: Sources) -> LoadResult:
    """Rebuild the billing fact from scratch and reset its watermark.

    This is the remedy for rows whose key changed: an incremental load never
    deletes the row under the old key.
    """
    return store.full_rebuild(BILLING_OBJECT, _billing(src), "updated_ts")


def item_increment(src: Sources, since, stage: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Item-master rows with ``updated_date >= since``, computed only for the SKUs that changed.

    A row's change time is the later of the item's and its chosen barcode's,
    so only SKUs with an item or barcode change at or after ``since`` can
    qualify; they are recomputed over all their rows and barcodes.
    """
    from depotflow.functions.dates import NO_DATE_TS, timestamp_from_parts
    from depotflow.operators.windows import ts_lit
    from pyspark.sql import functions as F
    bound = ts_lit(since)
    if since <= datetime.fromisoformat(NO_DATE_TS):
        return item_master(src.articles, src.barcodes).filter(F.col("updated_date") >= bound)
    by_items = src.articles.filter(F.col("cadmaj") >= bound).select(F.col("caskuc").alias("sku"))
    stamp = timestamp_from_parts("vismaj", "viamaj", "vimmaj", "vijmaj", "vihmaj")
    by_codes = src.barcodes.filter(stamp >= bound).select(F.col("vicart").alias("sku"))
    touched = stage(by_items.unionByName(by_codes).distinct())
    arts = src.articles.join(touched, F.col("caskuc") == F.col("sku"), "left_semi")
    codes = src.barcodes.join(touched, F.col("vicart") == F.col("sku"), "left_semi")
    return item_master(arts, codes).filter(F.col("updated_date") >= bound)


def load_item_master(store: FactStore, src: Sources, overlap_hours: int = 4) -> LoadResult:
    """Upsert item-master rows changed since the watermark, keyed by hashed SKU and activity.

    The batch is computed for the changed SKUs only (``item_increment``).
    """
    from depotflow.operators.windows import cutoff
    since = cutoff(store.control.state(ITEM_OBJECT).watermark, overlap_hours)
    return store.incremental_load(ITEM_OBJECT, item_increment(src, since, store.stage), "updated_date",
                                  ITEM_KEY, ITEM_KEY, overlap_hours)


def stock_load_batch(src: Sources) -> DataFrame:
    """Stock positions to load: one row per stock row and SKU.

    Matching items on SKU alone repeats a stock row for an item listed under
    two activities; the repeats are identical, so they collapse here, and a
    stock row that still repeats its key is a real conflict the load rejects.
    """
    return stock_position(src.stock_rows, src.supports, src.locations, src.articles).distinct()


def load_stock(store: FactStore, src: Sources, overlap_hours: int = 4) -> LoadResult:
    """Upsert stock positions changed since the watermark, keyed by stock id and SKU.

    Nothing is deleted, so stock that left the warehouse stays in the fact
    until a rebuild.
    """
    return store.incremental_load(STOCK_OBJECT, stock_load_batch(src), "updated_date", STOCK_KEY,
                                  ["gengei"], overlap_hours)


# Changes gather among recent preparations, items and stock rows, whose numbers rise with time.  So facts are kept in
# blocks of numbers: a load rewrites a few recent blocks, whatever the age of the fact.
PREPARATION_BLOCK = "concat_ws('-', p1nanp, floor(p1npre / 100000))"
ITEM_BLOCK = "left(sku, 6)"
LAYOUTS = {
    BILLING_OBJECT: Layout(PREPARATION_BLOCK, ("activity_date", "p1cdpo", "p1cact")),
    ITEM_OBJECT: Layout(ITEM_BLOCK, ("activity", "sku")),
    STOCK_OBJECT: Layout("floor(gengei / 1000000)", ("gengei",)),
    OUTBOUND_OBJECT: Layout("left(preparation_number, 7)", ("updated_date",)),
}


def store_for(spark: SparkSession, root: str) -> FactStore:
    """A fact store below ``root`` with the facts' layouts."""
    return FactStore(spark, root, LAYOUTS)


def _check_sql():
    from depotflow.plans.billing import BILLING_VAS_SQL
    from depotflow.plans.items import ITEM_MASTER_SQL
    from depotflow.plans.stock import STOCK_POSITION_SQL
    return BILLING_VAS_SQL, ITEM_MASTER_SQL, STOCK_POSITION_SQL


_B, _I, _S = _check_sql()

# From an empty fact with no watermark, a load returns the whole product.
BILLING_VAS_LOAD_SQL = _B
ITEM_MASTER_LOAD_SQL = _I
STOCK_LOAD_SQL = f"SELECT DISTINCT * FROM ({_S}) WHERE updated_date IS NOT NULL"
FULL_REBUILD_BILLING_SQL = (f"SELECT p1cdpo, p1cact, p1nanp, p1npre, vas_code, quantity_pre, quantity_fix, "
                            f"updated_ts FROM ({_B})")


def outbound_batch(src: Sources) -> DataFrame:
    """Outbound status of every order and preparation, with its requested service."""
    from depotflow.plans.outbound import family_quantity, outbound_status, preparation_services
    from depotflow.plans.preparations import HEADER_KEY, PREP_KEY
    stored = family_quantity(src.prep_lines, src.item_variants).withColumnsRenamed(dict(zip(PREP_KEY, HEADER_KEY)))
    services = preparation_services(src.prep_lines, src.prep_splits, src.service_requests, src.service_catalog)
    return outbound_status(src.preparations, src.prep_lines, src.shipments, src.articles, src.stock_rows,
                           src.supports, src.locations, services, extras=[stored])


def outbound_increment(src: Sources, since, stage: Callable[[DataFrame], DataFrame] = _as_is) -> DataFrame:
    """Outbound rows with ``updated_date >= since``, computed only for the preparations that changed.

    A row's change time is the latest change of its lines and of its mother and
    child shipment rows; a changed mother row touches every preparation of its
    order.  The touched preparations are recomputed over all their inputs.
    """
    from depotflow.functions.dates import NO_CHANGE_TS
    from depotflow.operators.windows import ts_lit
    from depotflow.plans.preparations import HEADER_KEY, PREP_KEY
    from pyspark.sql import functions as F
    bound = ts_lit(since)
    if since <= datetime.fromisoformat(NO_CHANGE_TS):
        return outbound_batch(src).filter(F.col("updated_date") >= bound)
    changed = lambda df: df.filter(F.col("hvr_change_time") >= bound)
    as_header = [F.col(p).alias(h) for p, h in zip(PREP_KEY, HEADER_KEY)]
    by_lines = changed(src.prep_lines).select(*as_header)
    ships = changed(src.shipments)
    by_child = ships.select(F.col("shcdep").alias("pecdpo"), F.col("shcact").alias("pecact"),
                            F.col("shnann").alias("penann"), F.col("shnprp").alias("penpre"))
    orders = ships.filter(F.col("shnann") == 0).select(F.col("shcdep").alias("pecdpo"),
                                                       F.col("shcact").alias("pecact"),
                                                       F.col("shrdor").alias("perodp")).distinct()
    orders = stage(orders)
    by_mother = src.preparations.join(orders, ["pecdpo", "pecact", "perodp"], "left_semi").select(*HEADER_KEY)
    touched = stage(by_lines.unionByName(by_child).unionByName(by_mother).distinct())
    heads = src.preparations.join(touched, HEADER_KEY, "left_semi")
    lines = src.prep_lines.join(touched.select(*[F.col(h).alias(p) for h, p in zip(HEADER_KEY, PREP_KEY)]),
                                PREP_KEY, "left_semi")
    return outbound_batch(src.replace(preparations=heads, prep_lines=lines)).filter(F.col("updated_date") >= bound)


def load_outbound(store: FactStore, src: Sources, overlap_hours: int = 4) -> LoadResult:
    """Upsert outbound status rows changed since the watermark by their hashed key.

    The text widths and number sizes that the fact declares are checked before
    anything is written; an overflowing value rejects the whole batch.
    """
    from depotflow.operators.windows import cutoff
    from depotflow.plans.outbound import OUTBOUND_FACT_NUMBERS, OUTBOUND_FACT_WIDTHS
    since = cutoff(store.control.state(OUTBOUND_OBJECT).watermark, overlap_hours)
    return store.incremental_load(OUTBOUND_OBJECT, outbound_increment(src, since, store.stage), "updated_date", OUTBOUND_KEY,
                                  OUTBOUND_KEY, overlap_hours, widths=OUTBOUND_FACT_WIDTHS, numbers=OUTBOUND_FACT_NUMBERS)


# The loads of a refresh in their order, with the name each fact is reported under.
REFRESH = {"billing_vas": load_billing_vas, "item_master": load_item_master, "stock": load_stock, "outbound": load_outbound}


def refresh_facts(store: FactStore, src: Sources, run: int = 1) -> list[tuple]:
    """Run all loads, each from its stored watermark; one (run, fact, batch rows, fact rows, watermark) for each.

    A rejected batch stops the refresh; the facts loaded before it stay.
    """
    results = [(name, load(store, src)) for name, load in REFRESH.items()]
    return [(run, name, r.batch_rows, r.fact_rows, r.watermark) for name, r in results]


def billing_drift(store: FactStore, src: Sources, cut: datetime | str) -> DataFrame:
    """Billing rows in which a fact loaded before and after ``cut`` differs from a rebuild over all rows.

    The first load sees only the rows changed before ``cut``, the second all of them.
    ``drift`` tells whether the fact lacks a row, still has one that the rebuild has
    not, or holds other quantities or another change time.
    """
    from pyspark.sql import functions as F

    from depotflow.operators.windows import ts_lit
    stamps = {"prep_lines": "hvr_change_time", "shipments": "hvr_change_time", "service_requests": "hvr_change_time",
              "preparations": "hvr_change_time", "articles": "cadmaj"}
    early = {name: src.table(name).filter(F.col(stamp).isNull() | (F.col(stamp) < ts_lit(cut))) for name, stamp in stamps.items()}
    load_billing_vas(store, src.replace(**early))
    loaded = load_billing_vas(store, src).fact
    values = F.struct("quantity_pre", "quantity_fix", "updated_ts")
    sides = (loaded.select(*BILLING_KEY, values.alias("loaded"))
             .unionByName(_billing(src).select(*BILLING_KEY, values.alias("rebuilt")), allowMissingColumns=True))
    both = sides.groupBy(*BILLING_KEY).agg(F.max("loaded").alias("loaded"), F.max("rebuilt").alias("rebuilt"))
    drift = F.when(F.col("loaded").isNull(), "missing").when(F.col("rebuilt").isNull(), "leftover").otherwise("changed")
    return both.filter(~F.col("loaded").eqNullSafe(F.col("rebuilt"))).select(
        *BILLING_KEY, drift.alias("drift"), F.col("loaded.quantity_fix").alias("loaded_fix"), F.col("rebuilt.quantity_fix").alias("rebuilt_fix"))
