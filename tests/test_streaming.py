import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from depotflow.plans.billing import BILLING_COLUMNS, billing_vas
from depotflow.plans.items import item_master
from depotflow.plans.movements import net_movements
from depotflow.sources import Sources
from depotflow.streaming import facts, movements, shipments
from tests.compare import assert_same, duck, spark_rows


def _split(src_dir, table, out_dir, parts, prefix=None, reverse=False):
    """Copy a table into ``parts`` files named <prefix>-NN.parquet, in row order or reversed."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(out_dir, f"{prefix or table}-{i:02d}.parquet")
        pq.write_table(c, p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Sources(spark, small_dir)


def test_stream_stock_net_equals_batch_and_survives_restart(spark, small_dir, small, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    paths = _split(small_dir, "stock_moves", land, 3)
    held = paths[-1] + ".held"
    os.rename(paths[-1], held)
    work = os.path.join(scratch, "work")
    movements.stream_stock_net(spark, land, work, "stock_moves-*.parquet", 1)
    os.rename(held, paths[-1])
    # restart from the checkpoint: the first two files are not counted again
    got = movements.stream_stock_net(spark, land, work, "stock_moves-*.parquet", 1)
    assert spark_rows(got) == spark_rows(net_movements(small.stock_moves))


def test_stream_late_moves(spark, small_dir, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _split(small_dir, "stock_moves", land, 2, reverse=True)
    got = movements.stream_late_moves(spark, land, os.path.join(scratch, "w"), "stock_moves-*.parquet", 1)
    assert_same(got, duck(small_dir), movements.STREAM_LATE_MOVES_SQL)


def test_stream_shipment_state(spark, small_dir, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _split(small_dir, "shipments", land, 3)
    got = shipments.stream_shipment_state(spark, land, os.path.join(scratch, "w"), "shipments-*.parquet", 1)
    assert_same(got, duck(small_dir), shipments.STREAM_SHIPMENT_STATE_SQL)


def test_stream_shipment_state_rules(spark, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    from depotflow.sources.schemas import schema_of
    cols = schema_of("shipments").fieldNames()

    def row(**kv):
        base = dict.fromkeys(cols)
        base.update(shcdep="001", shcact="100", shnann=25, shnprp=1)
        base.update(kv)
        return base

    import datetime as dt
    t1, t2 = dt.datetime(2025, 8, 1, 10), dt.datetime(2025, 8, 1, 11)
    # made-up change stream: a NULL time never replaces a timed row; ties keep the greatest shipped time;
    # a key whose newest row is soft-deleted disappears
    batches = [
        [row(hvr_change_time=t1, shttkp=1), row(shnprp=2, hvr_change_time=t1)],
        [row(hvr_change_time=None, shttkp=0), row(shnprp=2, hvr_change_time=t2, ggs_deleted=t2)],
        [row(hvr_change_time=t1, shttkp=1, shdtks=t2, shcinv="INV")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema_of("shipments")).coalesce(1).write.parquet(
            os.path.join(land, f"b{i}"))
    import glob
    for i, d in enumerate(sorted(glob.glob(os.path.join(land, "b*")))):
        for f in glob.glob(os.path.join(d, "*.parquet")):
            os.rename(f, os.path.join(land, f"shipments-{i:02d}.parquet"))
    got = shipments.stream_shipment_state(spark, land, os.path.join(scratch, "w"), "shipments-*.parquet", 1)
    rows = got.collect()
    assert len(rows) == 1
    assert rows[0].shnprp == 1 and rows[0].shdtks == t2 and rows[0].shcinv == "INV" and rows[0].shttkp == 1


def test_stream_item_master_any_order(spark, small_dir, small, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _split(small_dir, "barcodes", land, 3, prefix="a-barcodes")
    _split(small_dir, "articles", land, 2, prefix="b-articles", reverse=True)
    got = facts.stream_item_master(spark, land, os.path.join(scratch, "w"), "b-articles-*.parquet",
                                   "a-barcodes-*.parquet", 1)
    want = item_master(small.articles, small.barcodes)
    assert got.count() == want.count()
    # the tied barcode choice is open; compare everything but the barcode value and its change time
    assert spark_rows(got.drop("ean", "updated_date")) == spark_rows(want.drop("ean", "updated_date"))


def test_stream_billing_vas(spark, small_dir, small, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    for t in ("shipments", "prep_splits", "service_catalog", "preparations", "articles"):
        pq.write_table(pq.read_table(os.path.join(small_dir, f"{t}.parquet")), os.path.join(land, f"{t}.parquet"))
    _split(small_dir, "prep_lines", land, 3, prefix="lines")
    _split(small_dir, "service_requests", land, 2, prefix="requests", reverse=True)
    got = facts.stream_billing_vas(spark, land, os.path.join(scratch, "w"), "lines-*.parquet",
                                   "requests-*.parquet", 1)
    want = billing_vas(small.prep_lines, small.shipments, small.prep_splits, small.service_requests,
                       small.service_catalog, small.preparations, small.articles)
    assert spark_rows(got.select(*BILLING_COLUMNS)) == spark_rows(want)


def test_stream_item_master_restart_without_double_rows(spark, small_dir, small, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    arts = _split(small_dir, "articles", land, 2, prefix="b-articles")
    bars = _split(small_dir, "barcodes", land, 2, prefix="a-barcodes")
    held = [arts[-1], bars[-1]]
    for p in held:
        os.rename(p, p + ".held")
    work = os.path.join(scratch, "w")
    facts.stream_item_master(spark, land, work, "b-articles-*.parquet", "a-barcodes-*.parquet", 1)
    for p in held:
        os.rename(p + ".held", p)
    got = facts.stream_item_master(spark, land, work, "b-articles-*.parquet", "a-barcodes-*.parquet", 1)
    want = item_master(small.articles, small.barcodes)
    assert got.count() == want.count() == got.select("activity", "sku").distinct().count()
    assert spark_rows(got.drop("ean", "updated_date")) == spark_rows(want.drop("ean", "updated_date"))


def test_stream_stock_net_with_snapshots(spark, small_dir, small, scratch):
    land = os.path.join(scratch, "land")
    os.makedirs(land)
    _split(small_dir, "stock_moves", land, 5)
    work = os.path.join(scratch, "work")
    got = movements.stream_stock_net(spark, land, work, "stock_moves-*.parquet", 1, compact_every=2)
    assert sorted(os.listdir(os.path.join(work, "snapshots"))) == ["upto=1", "upto=3"]
    assert spark_rows(got) == spark_rows(net_movements(small.stock_moves))


def test_batches_read_only_the_blocks_they_touch(spark, small_dir, scratch):
    land, work = os.path.join(scratch, "land"), os.path.join(scratch, "w")
    os.makedirs(land)
    items, codes = (pq.read_table(os.path.join(small_dir, f"{t}.parquet")) for t in ("articles", "barcodes"))
    pq.write_table(items, os.path.join(land, "articles-0.parquet"))
    pq.write_table(codes, os.path.join(land, "barcodes-0.parquet"))
    first = facts.stream_item_master(spark, land, work, "articles-*.parquet", "barcodes-*.parquet").collect()
    blocks = {r.sku[:6] for r in first if r.sku}
    assert {"700000", "800000"} <= blocks
    # a file that cannot be read lies in the history of one block; the next batch touches the other
    with open(os.path.join(work, "history/articles/_part=700000/batch_id=0/part-broken.parquet"), "w") as file:
        file.write("not a table")
    changed = items.filter(pc.equal(items["caskuc"], next(r.sku for r in first if (r.sku or "").startswith("8")))).slice(0, 1)
    changed = changed.set_column(changed.schema.get_field_index("cacact"), "cacact", pa.array(["999"]))  # a made-up activity
    pq.write_table(changed, os.path.join(land, "articles-1.parquet"))
    second = facts.stream_item_master(spark, land, work, "articles-*.parquet", "barcodes-*.parquet").collect()
    assert len(second) == len(first) + 1 and [r.activity for r in second].count("999") == 1
