"""Event logs, departures, shortages and stock over time, on made-up rows and by their laws."""

import datetime as dt

from pyspark.sql import functions as F

from depotflow import jobs
from depotflow.plans import departures, inbound, movements
from depotflow.sources.schemas import schema_of
from tests.compare import assert_same, duck


def _rows(spark, table, rows):
    return spark.createDataFrame([dict.fromkeys(schema_of(table).fieldNames()) | row for row in rows], schema_of(table))


def test_products_match_check_sql(spark, sf_dir):
    con = duck(sf_dir)
    for name, sql in (("preparation_events", departures.PREPARATION_EVENTS_SQL), ("truck_readiness", departures.TRUCK_READINESS_SQL),
                      ("stock_shortages", departures.STOCK_SHORTAGES_SQL), ("stock_history", movements.STOCK_HISTORY_SQL)):
        found = getattr(jobs, name)(spark, sf_dir)
        assert_same(found, con, sql, [c[0] for c in con.execute(sql).description])
        assert found.count()


def test_events_in_order(spark):
    own = dict(shcdep="001", shcact="100", shnann=25)
    at = lambda hour: dt.datetime(2025, 8, 1, hour)
    heads = _rows(spark, "preparations", [dict(pecdpo="001", pecact="100", penann=25, penpre=n) for n in (1, 2, 3)])
    ships = _rows(spark, "shipments", [
        dict(own, shnprp=1, shdcor=at(6), shttkp=1, shdtkp=at(8), shttks=0, shdtks=at(9), shdinv=at(8), shddel=dt.datetime(1, 1, 1)),
        dict(own, shnprp=2, shddel=at(5), shdcor=at(7)), dict(own, shnprp=3)])
    got = [(r.penpre, r.position, r.milestone, r.hours_since_previous) for r in departures.preparation_events(heads, ships).collect()]
    assert sorted(got) == [(1, 1, "created", None), (1, 2, "packed", 2.0), (1, 3, "invoiced", 0.0), (2, 1, "delivered", None), (2, 2, "created", 2.0)]


def test_stock_history_laws(spark, sf_dir):
    rows = jobs.stock_history(spark, sf_dir).orderBy("item", "day").collect()
    assert all(a.closing_stock == b.opening_stock for a, b in zip(rows, rows[1:]) if a.item == b.item)
    stock = {r.gecart: r.q for r in jobs._src(spark, sf_dir).stock_rows.groupBy("gecart").agg(F.sum("geqgei").alias("q")).collect()}
    last = {r.item: r.closing_stock for r in rows}
    assert last == {item: stock.get(item) or 0 for item in last}


def test_put_away_follows_the_receipt(spark):
    def move(kind, support, day, **more):
        return dict(vgcdpo="001", vgcact="100", vgnann=25, vgnrec=1, vgcart="8", vgctvg=kind, vgnsup=support, vgqmvg=1, vgscre=20, vgacre=25, vgmcre=8,
                    vgjcre=day) | more
    moves = _rows(spark, "stock_moves", [move("100", "A", 5), move("010", "A", 4), move("010", "A", 7), move("010", "A", 9), move("100", "B", 5),
                                         move("100", "C", 5), move("010", "C", 5), move("100", "C", 6), move("010", "C", 8), move("100", None, 5),
                                         move("010", None, 6), move("100", "D", 5), move("010", "D", 6, vgcdpo="002")])
    heads = spark.createDataFrame([("001", "100", 25, 1, "R", None, 20, 25, 8, 5, 90000)], "recdpo string, recact string, renann int, renrec long, "
                                  "renblf string, rerrec string, resval int, reaval int, remval int, rejval int, rehvar int")
    got = {r.support: r.put_away_at and r.put_away_at.day for r in inbound.confirmed_receipts(moves, heads).collect()}
    assert got == {"A": 7, "B": None, "C": 8, None: None, "D": None}
    assert sorted((r.vgnsup, r.day.day, r.put_away.day) for r in inbound.put_away_days(moves).collect()) == [("A", 5, 7), ("C", 5, 5), ("C", 6, 8)]
