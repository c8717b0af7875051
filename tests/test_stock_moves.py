import re

import pytest

from depotflow import jobs
from depotflow.plans import movements as mv
from depotflow.sources import Sources
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def src(spark, sf_dir):
    return Sources(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_net_movements(src, con):
    assert_same(mv.net_movements(src.stock_moves), con, mv.NET_MOVEMENTS_SQL)


def test_stock_vs_movements(src, con):
    assert_same(mv.stock_vs_movements(src.stock_rows, src.stock_moves), con, mv.STOCK_VS_MOVEMENTS_SQL)


def test_daily_receiving(src, con):
    assert_same(mv.daily_receiving(src.stock_moves), con, mv.DAILY_RECEIVING_SQL)


def test_daily_packing_moves(src, con):
    assert_same(mv.daily_packing_moves(src.stock_moves), con, mv.DAILY_PACKING_MOVES_SQL)


def test_movement_daily_flow(src, con):
    assert_same(mv.movement_daily_flow(src.stock_moves), con, mv.MOVEMENT_DAILY_FLOW_SQL)


def test_approx_parcels_within_five_percent(src, con):
    exact = {(str(d), t): (p, m) for d, t, p, m in con.execute(f"""
        SELECT day, vgctvg, count(DISTINCT vgncol), count(*) FROM
        (SELECT *, {mv._DAY_SQL} AS day FROM stock_moves) WHERE day IS NOT NULL GROUP BY ALL""").fetchall()}
    got = {(str(r.day), r.vgctvg): (r.parcels, r.moves) for r in mv.approx_parcels_per_day(src.stock_moves).collect()}
    assert set(got) == set(exact)
    for k, (p, m) in exact.items():
        assert got[k][1] == m
        assert abs(got[k][0] - p) <= 0.05 * p


def test_hot_item_share(src, con):
    assert_same(mv.hot_item_share(src.prep_lines, src.stock_rows, src.stock_moves), con, mv.HOT_ITEM_SHARE_SQL)


def test_top_items_prepared(src, con):
    assert_same(mv.top_items_prepared(src.prep_lines), con, mv.TOP_ITEMS_PREPARED_SQL)


def test_orphan_line_items(src, con):
    assert_same(mv.orphan_line_items(src.prep_lines, src.articles), con, mv.ORPHAN_LINE_ITEMS_SQL)


def test_signed_quantity_rules(spark):
    # made-up movements: '+' adds; '-', blank and NULL signs subtract; NULL quantity adds nothing
    df = spark.createDataFrame([(1, 5, "+"), (1, 2, "-"), (1, 1, " "), (1, 1, None), (1, None, "+"),
                                (2, None, "+")], "vgngei long, vgqmvg long, vgsmvg string")
    got = {r.vgngei: (r.net, r.moves) for r in mv.net_movements(df).collect()}
    assert got == {1: (1, 5), 2: (None, 1)}


def test_stock_without_parcel_is_spread(spark, sf_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.stock_fact(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = re.findall(r"hashpartitioning\((gecdpo#\w+, gecact#\w+, gencol#\w+, \w+)#", plan)
    assert keys and all(key.endswith("_spread") for key in keys)
