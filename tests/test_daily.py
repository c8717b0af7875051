from pyspark.sql import functions as F

from depotflow import jobs
from depotflow.plans import daily, movements
from depotflow.sources import Sources
from depotflow.sources.schemas import schema_of


def _rows(spark, table, rows):
    cols = schema_of(table).fieldNames()
    out = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        out.append(base)
    return spark.createDataFrame(out, schema_of(table))


def test_idle_day_is_zero_filled(spark):
    # made-up receipts on 2025-08-01 and 2025-08-03; nothing happens on 2025-08-02
    mv = _rows(spark, "stock_moves", [
        dict(vgcdpo="001", vgngei=1, vgctvg="100", vgsmvg="+", vgqmvg=5, vgctst="GOH", vgcqal="1ST",
             vgnsup="S1", vgscre=20, vgacre=25, vgmcre=8, vgjcre=1),
        dict(vgcdpo="001", vgngei=2, vgctvg="100", vgsmvg="+", vgqmvg=3, vgctst="STD", vgcqal="T49",
             vgnsup="S2", vgscre=20, vgacre=25, vgmcre=8, vgjcre=3)])
    empty = [_rows(spark, t, []) for t in ("prep_lines", "supports", "locations", "articles", "shipments")]
    parcels = spark.createDataFrame([], "prccdpo string, prccact string, prcnann int, prcnpre long, prcncol string")
    rows = {str(r.day): r for r in daily.daily_activity_report(mv, *empty[:4], parcels, empty[4]).collect()}
    assert sorted(rows) == ["2025-08-01", "2025-08-02", "2025-08-03"]
    idle = rows["2025-08-02"]
    assert all(getattr(idle, m) == 0 for m in daily.REPORT_MEASURES) and idle.samples_outbound == ""
    assert rows["2025-08-01"].unloading_goh == 5
    assert rows["2025-08-03"].samples_units == 3 and rows["2025-08-03"].flat_supports == 0


def test_report_covers_every_day(spark, sf_dir):
    rep = jobs.daily_activity_report(spark, sf_dir)
    b = rep.agg(F.min("day"), F.max("day"), F.count(F.lit(1))).collect()[0]
    assert (b[1] - b[0]).days + 1 == b[2]
    assert rep.select("day").distinct().count() == b[2]


def test_putaway_buckets(spark):
    # made-up put-away of one support located in receiving zone 'RECV' 'A'
    mv = _rows(spark, "stock_moves", [dict(vgcdpo="001", vgngei=1, vgctvg="010", vgsmvg="+", vgqmvg=4,
                                           vgctst="GOH", vgnsup="S1", vgscre=20, vgacre=25, vgmcre=8, vgjcre=1)])
    sup = _rows(spark, "supports", [dict(sucdpo="001", sunsup="S1", sunemp=7)])
    loc = _rows(spark, "locations", [dict(emcdpo="001", emnemp=7, emc1em="RECV", emc3em="A")])
    r = daily.daily_putaway(mv, sup, loc).collect()
    assert [(x.zone_bucket, x.units, x.supports) for x in r] == [("A", 4, 1)]


def test_daily_counters_match_check_sql(spark, sf_dir):
    from tests.compare import assert_same, duck
    s = Sources(spark, sf_dir)
    con = duck(sf_dir)
    assert_same(daily.daily_putaway(s.stock_moves, s.supports, s.locations), con, daily.DAILY_PUTAWAY_SQL)
    assert_same(daily.daily_pick_pack(s.stock_moves, s.articles, s.prep_lines), con, daily.DAILY_PICK_PACK_SQL)
    assert_same(daily.daily_shipped_parcels(s.prep_parcels, s.prep_lines, s.shipments), con,
                daily.DAILY_SHIPPED_PARCELS_SQL)
    assert_same(daily.daily_mezzanine(s.stock_moves, s.supports, s.locations), con, daily.DAILY_MEZZANINE_SQL)


def test_day_report_matches_sql(spark, sf_dir):
    from tests.compare import assert_same, duck
    s = Sources(spark, sf_dir)
    report = daily.day_report("2025-08-25", s.stock_moves, s.articles, s.prep_lines, s.prep_parcels, s.shipments)
    assert_same(report, duck(sf_dir), daily.DAY_REPORT_SQL)


def test_mezzanine_needs_a_mezzanine_aisle(spark):
    # made-up moves of a support in mezzanine aisle 'MC01' and one in quality control
    day = dict(vgcdpo="001", vgctvg="500", vgsmvg="+", vgqmvg=1, vgscre=20, vgacre=25, vgmcre=8, vgjcre=1)
    mv = _rows(spark, "stock_moves", [dict(vgngei=1, vgnsup="S1", **day), dict(vgngei=2, vgnsup="S2", **day)])
    sup = _rows(spark, "supports", [dict(sucdpo="001", sunsup="S1", sunemp=1), dict(sucdpo="001", sunsup="S2", sunemp=2)])
    loc = _rows(spark, "locations", [dict(emcdpo="001", emnemp=1, emc1em="MC01"), dict(emcdpo="001", emnemp=2, emc1em="QC")])
    assert [r.mezzanine_supports for r in daily.daily_mezzanine(mv, sup, loc).collect()] == [1]


def test_report_equals_the_single_counters(spark, sf_dir):
    s, totals = Sources(spark, sf_dir), {}

    def add(rows, **names):
        for row in rows.collect():
            for measure, value in names.items():
                totals[row.day, measure] = totals.get((row.day, measure), 0) + (getattr(row, value) or 0)
    receiving = movements.daily_receiving(s.stock_moves)
    add(receiving, samples_units="samples")
    add(receiving.filter("vgctst = 'GOH'").withColumn("units", F.col("units") - F.col("samples")), unloading_goh="units")
    put = daily.daily_putaway(s.stock_moves, s.supports, s.locations)
    add(put, putaway_supports="supports")
    for bucket, measure in (("GOH", {"putaway_goh_units": "units"}), ("A", {"putaway_lane_supports": "supports"}), ("C", {"putaway_mezzanine_supports": "supports"})):
        add(put.filter(F.col("zone_bucket") == bucket), **measure)
    work = daily.daily_pick_pack(s.stock_moves, s.articles, s.prep_lines)
    add(work, picked_units="picked_units")
    add(work.filter("family = 'HANGING'"), picked_hanging="picked_units", packed_hanging="packed_units")
    add(work.filter("family = 'FLAT'"), picked_flat="picked_units", packed_flat="packed_units")
    add(daily.daily_shipped_parcels(s.prep_parcels, s.prep_lines, s.shipments), shipped_parcels="shipped_parcels")
    add(daily.daily_mezzanine(s.stock_moves, s.supports, s.locations), mezzanine_supports="mezzanine_supports")
    rows = jobs.daily_activity_report(spark, sf_dir).collect()
    for measure in set(daily.REPORT_MEASURES) - {"flat_supports"}:
        assert {r.day: r[measure] for r in rows} == {r.day: totals.get((r.day, measure), 0) for r in rows}, measure
        assert any(r[measure] for r in rows) or measure.startswith("putaway_"), measure


def test_pick_and_pack_counters(spark):
    # made-up work on 2025-08-01: item 'h' hangs in activity 100 only
    line = dict(p1cdpo="001", p1ssca=20, p1anca=25, p1moca=8, p1joca=1)
    lines = _rows(spark, "prep_lines", [line | dict(p1cact=a, p1cart=i, p1qpre=q) for a, i, q in
                                        (("100", "h", 2), ("100", "h", 3), ("200", "h", 4), ("100", "f", 5), ("100", "f", 0), ("100", "f", -1), ("100", None, 1))])
    move = dict(vgcdpo="001", vgcact="100", vgctvg="330", vgscre=20, vgacre=25, vgmcre=8, vgjcre=1, vgncol="P")
    moves = _rows(spark, "stock_moves", [move | dict(vgcart="h", vgqmvg=5, vgsmvg="+"), move | dict(vgcart="f", vgqmvg=2, vgsmvg="+"),
                                         move | dict(vgcart="f", vgqmvg=2, vgsmvg="-")])
    items = _rows(spark, "articles", [dict(cacact="100", caskuc="h", cahffg="H"), dict(cacact="100", caskuc="f", cahffg="F")])
    got = {r.family: tuple(r)[2:] for r in daily.daily_pick_pack(moves, items, lines).collect()}
    assert got == {"HANGING": (5, 2, 5, 1, 1), "FLAT": (10, 3, 0, 0, 0)}


def test_report_reads_the_movements_once(spark, sf_dir):
    plan = daily.movement_totals(Sources(spark, sf_dir).stock_moves)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    report = jobs.daily_activity_report(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "stock_moves.parquet" not in report
