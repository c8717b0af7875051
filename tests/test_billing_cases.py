"""Hand-computed billing cases on rows built here (all made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotflow.plans import billing
from depotflow.sources.schemas import SLOT_COLUMNS, schema_of


def _rows(spark, table, rows):
    cols = schema_of(table).fieldNames()
    out = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        out.append(base)
    return spark.createDataFrame(out, schema_of(table))


T = dt.datetime(2025, 8, 5, 10)
PREP = dict(p1cdpo="001", p1cact="100", p1nanp=25, p1npre=11)


def _case(spark, request_a=7, deleted=None):
    lines = _rows(spark, "prep_lines", [
        dict(PREP, p1nann=25, p1nlpr=1, p1cart="A", p1cprp="GUG", p1cqal="1ST", p1qpre=3, hvr_change_time=T),
        dict(PREP, p1nann=25, p1nlpr=2, p1cart="A", p1cprp="GUG", p1cqal="1ST", p1qpre=2, hvr_change_time=T,
             ggs_deleted=deleted),
        dict(PREP, p1nann=25, p1nlpr=3, p1cart="B", p1cprp="GUG", p1cqal="1ST", p1qpre=4, hvr_change_time=T),
        dict(PREP, p1nann=25, p1nlpr=4, p1cart="B", p1cprp="GUG", p1cqal="1ST", p1qpre=0, hvr_change_time=T)])
    ships = _rows(spark, "shipments", [dict(shcdep="001", shcact="100", shnann=25, shnprp=11, shttkp=1, shthmk=0,
                                            shdtkp=dt.datetime(2025, 8, 6, 9), hvr_change_time=T)])
    splits = _rows(spark, "prep_splits", [dict(kpcdep="001", kpcact="100", kprodp="SO1", kpnaor=25, kpnpor=10,
                                               kpnacr=25, kpnpcr=11)])
    slots_a = {SLOT_COLUMNS[0]: "GIFT001X", SLOT_COLUMNS[1]: "TAG0001"}
    slots_b = {SLOT_COLUMNS[0]: "GIFT001", SLOT_COLUMNS[1]: " "}
    reqs = _rows(spark, "service_requests", [
        dict(clcdpo="001", clcact="100", clrcde="SO1", clnanp=25, clnpre=10, clnlpr=1, clcart="A",
             clqppp=request_a, clslan="1", hvr_change_time=T, **slots_a),
        dict(clcdpo="001", clcact="100", clrcde="SO1", clnanp=25, clnpre=10, clnlpr=2, clcart="B",
             clqppp=1, clslan="1", hvr_change_time=T, **slots_b)])
    catalog = _rows(spark, "service_catalog", [dict(vtctva="GIFT001", vtdvas="Gift (#PACK)")])
    headers = _rows(spark, "preparations", [dict(pecdpo="001", pecact="100", penann=25, penpre=11, pet1pp=9,
                                                 petsol="0")])
    arts = _rows(spark, "articles", [dict(cacact="100", caskuc="A", cabrdc="14"), dict(cacact="100", caskuc="B",
                                                                                   cabrdc="14")])
    return lines, ships, splits, reqs, catalog, headers, arts


def test_billing_cap(spark):
    out = {r.vas_code: r for r in billing.billing_vas(*_case(spark)).collect()}
    assert set(out) == {"GIFT001", "TAG0001"}
    g, t = out["GIFT001"], out["TAG0001"]
    assert (g.quantity_pre, g.quantity_fix, g.vas_cluster) == (9, 6, "PACK")
    assert (t.quantity_pre, t.quantity_fix, t.vas_cluster) == (5, 5, None)
    for r in (g, t):
        assert r.brand == "YSL" and r.preparation_child == "25/000000011"
        assert r.preparation_mother == "25/000000010" and r.sap_orderid == "SO1"
        assert r.activity_date == dt.date(2025, 8, 6) and r.version == "1.0"


def test_null_request_bills_null(spark):
    out = {r.vas_code: r for r in billing.billing_vas(*_case(spark, request_a=None)).collect()}
    # item A's request is NULL: its share of GIFT001 is NULL and drops out of the sum
    assert out["GIFT001"].quantity_fix == 1
    assert out["TAG0001"].quantity_fix is None


def test_cancelled_or_hallmarked_do_not_bill(spark):
    lines, ships, splits, reqs, catalog, headers, arts = _case(spark)
    cancelled = headers.withColumn("pet1pp", F.lit(0).cast("bigint"))
    assert billing.billing_vas(lines, ships, splits, reqs, catalog, cancelled, arts).count() == 0
    unknown = headers.withColumn("pet1pp", F.lit(None).cast("bigint"))
    assert billing.billing_vas(lines, ships, splits, reqs, catalog, unknown, arts).count() == 0
    hallmarked = ships.withColumn("shthmk", F.lit(1))
    assert billing.billing_vas(lines, hallmarked, splits, reqs, catalog, headers, arts).count() == 0


def test_legacy_drops_soft_deleted_and_splits_no_code(spark):
    args = _case(spark, deleted=T)
    rows = billing.billing_vas_legacy(*args).collect()
    # one row per cluster: the current rule's 'PACK' becomes 'PACK' too ('Gift (#PACK)'), codes not split
    by_cluster = {r.vas_cluster: r for r in rows}
    assert set(by_cluster) == {"PACK", None}
    # the deleted line of item A is gone: A prepared 3, so GIFT001 bills min(7,3) + min(1,4)
    assert by_cluster["PACK"].quantity_fix == 4 and by_cluster["PACK"].quantity_pre == 7
    assert by_cluster[None].quantity_fix == 3


def test_legacy_lookback_selects_recent_packing(spark):
    args = _case(spark)
    assert billing.billing_vas_legacy(*args, watermark="2025-08-07 12:00:00").count() == 2
    assert billing.billing_vas_legacy(*args, watermark="2025-08-08 00:00:00").count() == 0
