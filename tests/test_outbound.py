import datetime as dt

import pytest

from depotflow.plans import preparations as prep
from depotflow.sources.schemas import schema_of
from tests.compare import assert_same, duck


def _rows(spark, table, rows):
    cols = schema_of(table).fieldNames()
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schema_of(table))


@pytest.fixture()
def case(spark):
    # made-up order: child 25/11 of mother preparation 25/10, order reference R1
    headers = _rows(spark, "preparations", [
        dict(pecdpo="001", pecact="100", penann=25, penpre=11, perodp="R1", pet1pp=5, petbpv=4, petsop="1",
             petsol="0", pecmop="VAN"),
        dict(pecdpo="001", pecact="100", penann=25, penpre=12, perodp="R2", pet1pp=0, petbpv=0, petsop="0",
             petsol="0", pecmop="XXX")])
    ships = _rows(spark, "shipments", [
        dict(shcdep="001", shcact="100", shnann=0, shnprp=10, shrdor="R1", shpayd="FR", shturg="1",
             shcinv="INV-M", shctrp="0000102963", shtcee=None, shdipa=dt.datetime(1, 1, 1)),
        dict(shcdep="001", shcact="100", shnann=25, shnprp=11, shrdor="R1", shpayd="IT", shturg=None,
             shcinv=None, shttkp=1, shdtkp=dt.datetime(2025, 8, 5, 9, 5, 1), shtcee="1",
             shdipa=dt.datetime(2025, 8, 4, 8, 0))])
    lines = _rows(spark, "prep_lines", [
        dict(p1cdpo="001", p1cact="100", p1nanp=25, p1npre=11, p1nann=25, p1nlpr=1, p1nano=25, p1nodp=7,
             pecdod="001", p1cart="8000000001", p1cprp="GUG", p1cqal="1ST", p1qodp=5, p1qpre=5),
        dict(p1cdpo="001", p1cact="100", p1nanp=25, p1npre=12, p1nann=25, p1nlpr=2, p1nano=25, p1nodp=8,
             pecdod="001", p1cart="8000000001", p1cprp="GUG", p1cqal="1ST", p1qodp=3, p1qpre=0)])
    arts = _rows(spark, "articles", [dict(cacact="100", caskuc="8000000001", caprca="RTW")])
    empty = {t: _rows(spark, t, []) for t in ("stock_rows", "supports", "locations")}
    return headers, ships, lines, arts, empty


def test_precedence_rules(spark, case):
    headers, ships, *_ = case
    got = {r.penpre: r for r in prep.inherit_shipment(headers, ships).collect()}
    child = got[11]
    assert child.country == "FR"              # mother first
    assert child.urgent == "1"                # child first, its NULL falls back to the mother
    assert child.invoice_code is None         # the child row exists, so its NULL wins
    assert child.packed_time == dt.datetime(2025, 8, 5, 9, 5, 1)
    assert child.planned_packing == dt.datetime(2025, 8, 4, 8, 0)   # mother's empty date skipped
    assert child.carrier == "0000102963"      # mother only
    assert child.flag_cee == "CEE"            # mother NULL, child '1'
    other = got[12]
    assert other.country is None and other.flag_cee == "EXTRA" and other.invoice_code is None


def test_width_violation_example(spark, case):
    headers, ships, *_ = case
    rows = {r.column_name: r for r in prep.carrier_width_violations(headers, ships).collect()}
    assert rows["carrier"].violations == 1 and rows["carrier"].example == "0000102963"
    assert rows["flag_cee"].violations == 1 and rows["cancel_flag"].violations == 0


def test_fulfilment_against_sql(spark, sf_dir):
    from depotflow import jobs
    sql = """
    SELECT p.p1cdpo, p.p1cact, p.p1nanp, p.p1npre, any_value(CASE WHEN petsop = '1' THEN petbpv ELSE coalesce(packed, 0) END) AS quantity_packed
    FROM (SELECT DISTINCT l.* EXCLUDE (p1cart) FROM (SELECT p1cdpo, p1cact, p1nanp, p1npre, p1cart FROM prep_lines) l
      JOIN articles ON cacact = p1cact AND caskuc = p1cart) p
    JOIN preparations ON pecdpo = p1cdpo AND pecact = p1cact AND penann = p1nanp AND penpre = p1npre
    LEFT JOIN (SELECT n.p1cdpo, n.p1cact, n.p1nanp, n.p1npre, CAST(sum(geqgei) AS BIGINT) AS packed
      FROM (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1nlpr FROM prep_lines WHERE p1nlpr <> 0) n
      JOIN stock_rows ON gecdpo = p1cdpo AND gecact = p1cact AND genprl = p1nlpr AND gencol <> ' '
      JOIN supports ON sucdpo = gecdpo AND sunsup = gensup JOIN locations ON emcdpo = sucdpo AND emnemp = sunemp GROUP BY ALL) k
      USING (p1cdpo, p1cact, p1nanp, p1npre) GROUP BY ALL"""
    columns = ["p1cdpo", "p1cact", "p1nanp", "p1npre", "quantity_packed"]
    assert_same(jobs.fulfilment_status(spark, sf_dir).select(*columns).distinct(), duck(sf_dir), sql, columns)
