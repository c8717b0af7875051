import glob
import os

import pytest
from pyspark.sql import functions as F

from depotflow.operators.loading import FactStore, Layout, LoadRejected, replace_keys, upsert
from depotflow.operators.relational import contract_violations
from depotflow.plans import loads
from depotflow.plans.billing import billing_vas
from depotflow.plans.items import item_master
from depotflow.sources import Sources
from tests.compare import spark_rows

SCHEMA = "k string, v long, ts timestamp_ntz"


def _df(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, ts string").selectExpr(
        "k", "v", "cast(ts as timestamp_ntz) ts")


def test_upsert_replaces_and_inserts_null_safe(spark):
    fact = _df(spark, [("a", 1, "2025-08-01 00:00:00"), (None, 2, "2025-08-01 00:00:00"),
                       ("c", 3, "2025-08-01 00:00:00")])
    batch = _df(spark, [("a", 10, "2025-08-02 00:00:00"), (None, 20, "2025-08-02 00:00:00"),
                        ("d", 40, "2025-08-02 00:00:00")])
    got = sorted((r.k or "", r.v) for r in upsert(fact, batch, ["k"]).collect())
    assert got == [("", 20), ("a", 10), ("c", 3), ("d", 40)]


def test_load_laws(spark, scratch):
    store = FactStore(spark, scratch)
    first = _df(spark, [("a", 1, "2025-08-01 12:00:00"), ("b", 2, "2025-08-01 07:59:59")])
    r1 = store.incremental_load("T", first, "ts", ["k"], ["k"])
    assert sorted(r.k for r in r1.fact.collect()) == ["a", "b"]
    assert str(r1.watermark) == "2025-08-01 12:00:00"
    # replaying the same input changes nothing
    r2 = store.incremental_load("T", first, "ts", ["k"], ["k"])
    assert spark_rows(r2.fact) == spark_rows(r1.fact) and r2.watermark == r1.watermark
    # the 4-hour overlap keeps 08:00:00 and drops 07:59:59
    later = _df(spark, [("a", 5, "2025-08-01 08:00:00"), ("b", 6, "2025-08-01 07:59:59")])
    r3 = store.incremental_load("T", later, "ts", ["k"], ["k"])
    assert r3.batch_rows == 1
    assert sorted((r.k, r.v) for r in r3.fact.collect()) == [("a", 5), ("b", 2)]
    # the watermark never falls
    assert r3.watermark == r1.watermark
    # an empty batch keeps fact and watermark
    empty = _df(spark, [("z", 9, "2025-07-01 00:00:00")])
    r4 = store.incremental_load("T", empty, "ts", ["k"], ["k"])
    assert r4.batch_rows == 0 and r4.watermark == r1.watermark
    assert sorted((r.k, r.v) for r in r4.fact.collect()) == [("a", 5), ("b", 2)]


def test_rejected_batch_writes_nothing(spark, scratch):
    store = FactStore(spark, scratch)
    ok = _df(spark, [("a", 1, "2025-08-01 12:00:00")])
    store.incremental_load("T", ok, "ts", ["k"], ["k"])
    before = store.control.state("T")
    dup = _df(spark, [("b", 1, "2025-08-02 12:00:00"), ("b", 2, "2025-08-02 12:00:00")])
    with pytest.raises(LoadRejected):
        store.incremental_load("T", dup, "ts", ["k"], ["k"])
    nul = _df(spark, [(None, 1, "2025-08-02 12:00:00")])
    with pytest.raises(LoadRejected):
        store.incremental_load("T", nul, "ts", ["k"], ["k"])
    assert store.control.state("T") == before


def test_billing_load_from_empty_equals_product(spark, sf_dir, scratch):
    src = Sources(spark, sf_dir)
    store = FactStore(spark, scratch)
    r = loads.load_billing_vas(store, src)
    product = billing_vas(src.prep_lines, src.shipments, src.prep_splits, src.service_requests,
                          src.service_catalog, src.preparations, src.articles)
    assert spark_rows(r.fact) == spark_rows(product)
    assert r.watermark == product.agg(F.max("updated_ts")).collect()[0][0]
    again = loads.load_billing_vas(store, src)
    assert spark_rows(again.fact) == spark_rows(r.fact) and again.watermark == r.watermark


def test_item_load_and_rebuild(spark, sf_dir, scratch):
    src = Sources(spark, sf_dir)
    store = FactStore(spark, scratch)
    r = loads.load_item_master(store, src)
    assert spark_rows(r.fact) == spark_rows(item_master(src.articles, src.barcodes))
    rb = loads.rebuild_billing_vas(store, src)
    assert rb.batch_rows == rb.fact.count()


def test_stock_load_keeps_rows_with_change_time(spark, sf_dir, scratch):
    src = Sources(spark, sf_dir)
    store = FactStore(spark, scratch)
    r = loads.load_stock(store, src)
    expected = loads.stock_load_batch(src).filter(F.col("updated_date").isNotNull())
    assert spark_rows(r.fact) == spark_rows(expected)


def test_incremental_equals_full_rebuild(spark, sf_dir, scratch):
    src = Sources(spark, sf_dir)
    full = item_master(src.articles, src.barcodes)
    cut = full.selectExpr("percentile_approx(updated_date, 0.5)").collect()[0][0]
    store = FactStore(spark, scratch)
    early = full.filter(F.col("updated_date") < F.lit(cut))
    first = store.incremental_load("ITEMS", early, "updated_date", ["pk", "activity"], ["pk", "activity"])
    assert first.batch_rows == early.count()
    second = store.incremental_load("ITEMS", full, "updated_date", ["pk", "activity"], ["pk", "activity"])
    assert second.batch_rows < full.count()
    assert spark_rows(second.fact) == spark_rows(full)


@pytest.mark.parametrize("since", ["2025-07-15 00:00:00", "2025-08-20 12:00:00", "2025-09-15 00:00:00"])
def test_billing_increment_equals_filtered_product(spark, sf_dir, since):
    import datetime as dt
    src = Sources(spark, sf_dir)
    full = billing_vas(src.prep_lines, src.shipments, src.prep_splits, src.service_requests,
                       src.service_catalog, src.preparations, src.articles)
    bound = dt.datetime.fromisoformat(since)
    want = full.filter(F.col("updated_ts") >= F.lit(since).cast("timestamp_ntz"))
    got = loads.billing_increment(src, bound)
    assert spark_rows(got) == spark_rows(want)
    assert want.count() < full.count()


@pytest.mark.parametrize("since", ["2025-07-01 00:00:00", "2025-09-01 00:00:00"])
def test_item_increment_equals_filtered_product(spark, sf_dir, since):
    import datetime as dt
    src = Sources(spark, sf_dir)
    full = item_master(src.articles, src.barcodes)
    want = full.filter(F.col("updated_date") >= F.lit(since).cast("timestamp_ntz"))
    got = loads.item_increment(src, dt.datetime.fromisoformat(since))
    assert spark_rows(got) == spark_rows(want)
    assert 0 < want.count() < full.count()


@pytest.mark.parametrize("since", ["2025-08-01 00:00:00", "2025-09-10 00:00:00"])
def test_outbound_increment_equals_filtered_product(spark, sf_dir, since):
    import datetime as dt
    src = Sources(spark, sf_dir)
    full = loads.outbound_batch(src)
    want = full.filter(F.col("updated_date") >= F.lit(since).cast("timestamp_ntz"))
    got = loads.outbound_increment(src, dt.datetime.fromisoformat(since))
    assert spark_rows(got) == spark_rows(want)
    assert 0 < want.count() < full.count()


def test_status_line(spark, scratch):
    store = FactStore(spark, scratch)
    r = store.incremental_load("T", _df(spark, [("a", 1, "2025-08-01 12:00:00")]), "ts", ["k"], ["k"])
    assert r.status.startswith("loaded 1 rows into ")
    again = store.incremental_load("T", _df(spark, [("a", 1, "2025-07-01 12:00:00")]), "ts", ["k"], ["k"])
    assert again.status == "no changed rows; watermark kept at 2025-08-01 12:00:00"


def _files(root):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{root}/facts/**/*.parquet", recursive=True)}


def test_load_writes_only_the_touched_parts(spark, scratch):
    store = FactStore(spark, scratch, {"T": Layout("left(k, 1)", ("v",))})
    day = "2025-08-0{} 12:00:00"
    first = [("a1", 1, day.format(1)), ("a2", 2, day.format(1)), ("b1", 3, day.format(1)), ("c/1", 4, day.format(1)), (None, 5, day.format(1))]
    store.incremental_load("T", _df(spark, first), "ts", ["k"], [])
    before, parts = _files(scratch), store.control.state("T").parts
    assert sorted(parts) == ["a", "b", "c", "none"]
    result = store.incremental_load("T", _df(spark, [("b1", 30, day.format(2)), ("b2", 31, day.format(2)), ("d1", 40, day.format(2))]), "ts", ["k"], [])
    assert sorted((r.k or "", r.v) for r in result.fact.collect()) == [("", 5), ("a1", 1), ("a2", 2), ("b1", 30), ("b2", 31), ("c/1", 4), ("d1", 40)]
    assert result.fact_rows == 7
    after, now = _files(scratch), store.control.state("T").parts
    assert before.items() <= after.items() and {p.split("_part=")[1][0] for p in after.keys() - before.keys()} == {"b", "d"}
    assert {p for p in now if now[p] != parts.get(p)} == {"b", "d"}


def test_stopped_load_replays_harmlessly(spark, scratch, monkeypatch):
    store = FactStore(spark, scratch, {"T": Layout("left(k, 1)")})
    store.incremental_load("T", _df(spark, [("a", 1, "2025-08-01 12:00:00"), ("b", 2, "2025-08-01 12:00:00")]), "ts", ["k"], ["k"])
    batch = _df(spark, [("a", 9, "2025-08-02 12:00:00")])
    state = store.control.state("T")

    def stop(*_, **__):
        raise InterruptedError
    with monkeypatch.context() as stopped:  # the fact's new part is written, its control row is not
        stopped.setattr(store.control, "commit", stop)
        with pytest.raises(InterruptedError):
            store.incremental_load("T", batch, "ts", ["k"], ["k"])
    assert store.control.state("T") == state
    assert sorted((r.k, r.v) for r in store.current("T", batch).collect()) == [("a", 1), ("b", 2)]
    again = store.incremental_load("T", batch, "ts", ["k"], ["k"])
    assert sorted((r.k, r.v) for r in again.fact.collect()) == [("a", 9), ("b", 2)]


def test_emptied_parts_and_rebuilds(spark, scratch):
    store = FactStore(spark, scratch, {"T": Layout("left(k, 1)")})
    rows = _df(spark, [("a", 1, "2025-08-01 12:00:00"), ("b", 2, "2025-08-01 12:00:00")])
    store.incremental_load("T", rows, "ts", ["k"], ["k"])
    gone = replace_keys(store, "T", rows.limit(0), rows.filter("k = 'a'"), ["k"], "ts")
    assert [r.k for r in gone.fact.collect()] == ["b"] and list(store.control.state("T").parts) == ["b"]
    assert sorted(r.k for r in store.full_rebuild("T", rows.filter("k = 'a'"), "ts").fact.collect()) == ["a"]
    assert [r.k for r in store.current("T", rows).collect()] == ["a"]


def test_contract_violations(spark):
    df = spark.createDataFrame([("abc", "12", 9, "1.25"), ("abcd", "x", 10, "1.2"), (None, None, None, None), ("", "99999", -11, "123.4")],
                               "t string, n string, i int, d string").withColumn("d", F.col("d").cast("decimal(9,3)"))
    rows = {r.column_name: (r.declared, r.violations, r.example)
            for r in contract_violations(df, {"t": 3}, {"n": (4, 0), "i": (1, 0), "d": (4, 1)}).collect()}
    assert rows == {"t": ("text(3)", 1, "abcd"), "n": ("number(4,0)", 2, "99999"), "i": ("number(1,0)", 2, "-11"), "d": ("number(4,1)", 1, "1.250")}
