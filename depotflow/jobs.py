"""Runnable jobs: each takes a Spark session and the folder of a data set's source tables.

These are the entry points a scheduler calls.  Loads and streams keep their
facts, watermarks and checkpoints in a folder of their own for each data set,
``state`` or else one below the shared root named by ``spark.checkpoint.dir``,
and go on from there at the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.plans import audits, billing, departures, items, loads, movements, preparations, slotting, stock
from depotflow.session import run_folder, state_folder
from depotflow.sources import Sources


def _src(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def _billing(s: Sources) -> DataFrame:
    return billing.billing_vas(s.prep_lines, s.shipments, s.prep_splits, s.service_requests,
                               s.service_catalog, s.preparations, s.articles)


# Items and barcodes

def item_master(spark: SparkSession, root: str) -> DataFrame:
    s = _src(spark, root)
    return items.item_master(s.articles, s.barcodes)


def latest_barcode(spark, root):
    return items.latest_barcode(_src(spark, root).barcodes)


def latest_barcode_ties(spark, root):
    return items.latest_barcode_ties(_src(spark, root).barcodes)


def barcode_change_times(spark, root):
    return items.barcode_change_times(_src(spark, root).barcodes)


def item_measurements(spark, root):
    return items.item_measurements(_src(spark, root).articles)


def items_without_barcode(spark, root):
    s = _src(spark, root)
    return items.items_without_barcode(s.articles, s.barcodes)


def shared_barcodes(spark, root):
    return items.shared_barcodes(_src(spark, root).barcodes)


def item_change_extract(spark, root):
    return items.item_change_extract(_src(spark, root).articles)


# Preparations and shipments

def cancelled_preparations(spark, root):
    return preparations.cancelled_preparations(_src(spark, root).preparations)


def preparation_load_dates(spark, root):
    return preparations.preparation_load_dates(_src(spark, root).preparations)


def order_line_summary(spark, root):
    return preparations.order_line_summary(_src(spark, root).prep_lines)


def inherit_shipment(spark, root):
    s = _src(spark, root)
    return preparations.inherit_shipment(s.preparations, s.shipments)


def carrier_width_violations(spark, root):
    s = _src(spark, root)
    return preparations.carrier_width_violations(s.preparations, s.shipments)


def changed_lines_extract(spark, root):
    s = _src(spark, root)
    return preparations.changed_lines_extract(s.prep_lines, s.shipments)


def order_split_profile(spark, root):
    return preparations.order_split_profile(_src(spark, root).prep_splits)


def shipment_lead_times(spark, root):
    return preparations.shipment_lead_times(_src(spark, root).shipments)


def approx_lead_time_quantiles(spark, root):
    return preparations.approx_lead_time_quantiles(_src(spark, root).shipments)


# Service billing

def billing_vas(spark, root):
    return _billing(_src(spark, root))


def billing_vas_legacy(spark, root):
    s = _src(spark, root)
    return billing.billing_vas_legacy(s.prep_lines, s.shipments, s.prep_splits, s.service_requests,
                                      s.service_catalog, s.preparations, s.articles)


def prepared_lines(spark, root):
    s = _src(spark, root)
    return billing.prepared_lines(s.prep_lines, s.shipments)


def resolve_mother(spark, root):
    s = _src(spark, root)
    return billing.resolve_mother(s.prep_lines, s.prep_splits)


def service_lines(spark, root):
    return billing.service_lines(_src(spark, root).service_requests)


def service_quantities(spark, root):
    s = _src(spark, root)
    return billing.service_quantities(s.service_requests, s.service_catalog)


def service_slot_positions(spark, root):
    return billing.service_slot_positions(_src(spark, root).service_requests)


def vas_cluster_text(spark, root):
    return billing.vas_cluster_text(_src(spark, root).service_catalog)


def unknown_service_codes(spark, root):
    s = _src(spark, root)
    return billing.unknown_service_codes(s.service_requests, s.service_catalog)


def billing_key_violations(spark, root):
    return billing.billing_key_violations(_billing(_src(spark, root)))


def vas_billing_monthly(spark, root):
    return billing.vas_billing_monthly(_billing(_src(spark, root)))


def service_fill_rate(spark, root):
    s = _src(spark, root)
    return billing.service_fill_rate(_billing(s), billing.service_quantities(s.service_requests,
                                                                             s.service_catalog))


def unbilled_packed_preparations(spark, root):
    s = _src(spark, root)
    return billing.unbilled_packed_preparations(s.prep_lines, s.shipments, s.prep_splits,
                                                s.service_requests, s.service_catalog, s.preparations,
                                                _billing(s))


# Loads

def billing_vas_load(spark, root, state=None):
    store = loads.store_for(spark, state or state_folder(spark, "billing_vas_load", root))
    return loads.load_billing_vas(store, _src(spark, root)).fact


def full_rebuild_billing(spark, root, state=None):
    store = loads.store_for(spark, state or state_folder(spark, "full_rebuild_billing", root))
    fact = loads.rebuild_billing_vas(store, _src(spark, root)).fact
    return fact.select("p1cdpo", "p1cact", "p1nanp", "p1npre", "vas_code", "quantity_pre", "quantity_fix",
                       "updated_ts")


def item_master_load(spark, root, state=None):
    store = loads.store_for(spark, state or state_folder(spark, "item_master_load", root))
    return loads.load_item_master(store, _src(spark, root)).fact


def stock_load(spark, root, state=None):
    store = loads.store_for(spark, state or state_folder(spark, "stock_load", root))
    return loads.load_stock(store, _src(spark, root)).fact


def fact_refresh(spark, root, runs=2):
    """Load all facts from nothing, several times in a row, and report what every run did; outbound is loaded but not reported."""
    store = loads.store_for(spark, run_folder(spark, "fact_refresh"))
    rows = [row for run in range(1, runs + 1) for row in loads.refresh_facts(store, _src(spark, root), run) if row[1] != "outbound"]
    return spark.createDataFrame(rows, "run int, fact string, batch_rows long, fact_rows long, watermark timestamp_ntz")


def billing_drift(spark, root, cut="2025-08-26 00:00:00"):
    return loads.billing_drift(loads.store_for(spark, run_folder(spark, "billing_drift")), _src(spark, root), cut)


# Stock

def stock_position(spark, root):
    s = _src(spark, root)
    return stock.stock_position(s.stock_rows, s.supports, s.locations, s.articles)


def storage_area(spark, root):
    return stock.storage_area(_src(spark, root).locations)


def stock_visibility(spark, root):
    return stock.stock_visibility(_src(spark, root).stock_rows)


def stock_by_area_visibility(spark, root):
    s = _src(spark, root)
    return stock.stock_by_area_visibility(s.stock_rows, s.supports, s.locations, s.articles)


def stock_age_buckets(spark, root):
    return stock.stock_age_buckets(_src(spark, root).stock_rows)


def location_occupancy(spark, root):
    s = _src(spark, root)
    return stock.location_occupancy(s.locations, s.supports, s.stock_rows)


# Movements

def net_movements(spark, root):
    return movements.net_movements(_src(spark, root).stock_moves)


def stock_vs_movements(spark, root):
    s = _src(spark, root)
    return movements.stock_vs_movements(s.stock_rows, s.stock_moves)


def daily_receiving(spark, root):
    return movements.daily_receiving(_src(spark, root).stock_moves)


def daily_packing_moves(spark, root):
    return movements.daily_packing_moves(_src(spark, root).stock_moves)


def movement_daily_flow(spark, root):
    return movements.movement_daily_flow(_src(spark, root).stock_moves)


def approx_parcels_per_day(spark, root):
    return movements.approx_parcels_per_day(_src(spark, root).stock_moves)


def hot_item_share(spark, root):
    s = _src(spark, root)
    return movements.hot_item_share(s.prep_lines, s.stock_rows, s.stock_moves)


def top_items_prepared(spark, root):
    return movements.top_items_prepared(_src(spark, root).prep_lines)


def orphan_line_items(spark, root):
    s = _src(spark, root)
    return movements.orphan_line_items(s.prep_lines, s.articles)


def stock_history(spark, root):
    s = _src(spark, root)
    return movements.stock_history(s.stock_rows, s.stock_moves)


# Departures

def preparation_events(spark, root):
    s = _src(spark, root)
    return departures.preparation_events(s.preparations, s.shipments)


def truck_readiness(spark, root):
    s = _src(spark, root)
    return departures.truck_readiness(s.preparations, s.prep_lines, s.shipments, s.prep_parcels)


def stock_shortages(spark, root):
    s = _src(spark, root)
    return departures.stock_shortages(s.prep_lines, s.preparations, s.shipments, s.stock_rows)


# Audits and lake

def soft_deleted_rows(spark, root):
    return audits.soft_deleted_rows(_src(spark, root))


def source_key_audit(spark, root):
    return audits.source_key_audit(_src(spark, root))


def source_dedup(spark, root):
    return audits.source_dedup(spark, _src(spark, root), run_folder(spark, "source_dedup"))


def source_ingest(spark, root):
    return audits.source_ingest(spark, root, run_folder(spark, "source_ingest"))


# Streams: each table of the data set is read as it grows; a second run goes on where the first stopped.

def stream_stock_net(spark, root, state=None):
    from depotflow.streaming.movements import stream_stock_net as run
    return run(spark, root, state or state_folder(spark, "stream_stock_net", root))


def stream_late_moves(spark, root, state=None):
    from depotflow.streaming.movements import stream_late_moves as run
    return run(spark, root, state or state_folder(spark, "stream_late_moves", root))


def stream_shipment_state(spark, root, state=None):
    from depotflow.streaming.shipments import stream_shipment_state as run
    return run(spark, root, state or state_folder(spark, "stream_shipment_state", root))


def stream_item_master(spark, root, state=None):
    from depotflow.streaming.facts import stream_item_master as run
    return run(spark, root, state or state_folder(spark, "stream_item_master", root))


def stream_billing_vas(spark, root, state=None):
    from depotflow.streaming.facts import stream_billing_vas as run
    fact = run(spark, root, state or state_folder(spark, "stream_billing_vas", root))
    return fact.select("p1cdpo", "p1cact", "p1nanp", "p1npre", "vas_code", "quantity_pre", "quantity_fix")


# Outbound

def outbound_status(spark, root):
    return loads.outbound_batch(_src(spark, root))


def fulfilment_status(spark, root):
    from depotflow.plans import outbound
    s = _src(spark, root)
    services = outbound.preparation_services(s.prep_lines, s.prep_splits, s.service_requests, s.service_catalog)
    return outbound.fulfilment_status(s.preparations, s.prep_lines, s.shipments, s.articles, s.stock_rows,
                                      s.supports, s.locations, services)


def family_quantity(spark, root):
    from depotflow.plans import outbound
    s = _src(spark, root)
    return outbound.family_quantity(s.prep_lines, s.item_variants)


def packing_progress(spark, root):
    from depotflow.plans import outbound
    s = _src(spark, root)
    return outbound.packing_progress(s.prep_lines, s.stock_rows, s.supports, s.locations)


def outbound_load(spark, root, state=None):
    store = loads.store_for(spark, state or state_folder(spark, "outbound_load", root))
    return loads.load_outbound(store, _src(spark, root)).fact


# Daily activity

def daily_putaway(spark, root):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.daily_putaway(s.stock_moves, s.supports, s.locations)


def daily_pick_pack(spark, root):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.daily_pick_pack(s.stock_moves, s.articles, s.prep_lines)


def daily_shipped_parcels(spark, root):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.daily_shipped_parcels(s.prep_parcels, s.prep_lines, s.shipments)


def daily_mezzanine(spark, root):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.daily_mezzanine(s.stock_moves, s.supports, s.locations)


def daily_activity_report(spark, root):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.daily_activity_report(s.stock_moves, s.prep_lines, s.supports, s.locations, s.articles, s.prep_parcels, s.shipments)


def day_report(spark, root, day="2025-08-25"):
    from depotflow.plans import daily
    s = _src(spark, root)
    return daily.day_report(day, s.stock_moves, s.articles, s.prep_lines, s.prep_parcels, s.shipments)


def slotting_neighbours(spark, root):
    return slotting.slotting_neighbours(_src(spark, root).prep_lines)


# Inbound

def inbound_reconciliation(spark, root):
    from depotflow.plans import inbound
    s = _src(spark, root)
    return inbound.inbound_reconciliation(s.announced_receipts, s.receipts, s.stock_moves, s.articles, s.barcodes)


def invoiced_parcels(spark, root):
    s = _src(spark, root)
    return stock.invoiced_parcels(s.stock_rows, s.prep_parcels, s.shipments)


def stock_fact(spark, root, scope=None):
    s = _src(spark, root)
    return stock.stock_fact(s.stock_rows, s.supports, s.locations, s.articles, s.barcodes, s.item_variants, s.receipts,
                            s.prep_parcels, s.shipments, scope)


def item_master_detail(spark, root):
    s = _src(spark, root)
    return items.item_master_detail(s.articles, s.barcodes)
