import pytest

from depotflow.plans import items
from depotflow.sources import Sources
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def src(spark, sf_dir):
    return Sources(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_barcode_change_times(src, con):
    assert_same(items.barcode_change_times(src.barcodes), con, items.BARCODE_CHANGE_TIMES_SQL,
                ["vicact", "vicart", "vicivl", "created", "changed"])


def test_latest_barcode_one_per_item(src, con):
    df = items.latest_barcode(src.barcodes)
    assert df.count() == df.select("vicart").distinct().count()
    # the chosen creation parts equal the best of each item, whatever the tie choice
    assert_same(df.drop("vicivl", "vicact"), con,
                f"SELECT vicart, viacre, vimcre, vijcre, vihcre FROM ({items.LATEST_BARCODE_SQL})")


def test_latest_barcode_ties(src, con):
    assert_same(items.latest_barcode_ties(src.barcodes), con, items.LATEST_BARCODE_TIES_SQL)


def test_item_measurements(src, con):
    assert_same(items.item_measurements(src.articles), con, items.ITEM_MEASUREMENTS_SQL)


def test_item_master(src, con):
    df = items.item_master(src.articles, src.barcodes)
    assert df.count() == src.articles.count()
    assert_same(df, con, items.ITEM_MASTER_SQL)


def test_items_without_barcode(src, con):
    assert_same(items.items_without_barcode(src.articles, src.barcodes), con,
                items.ITEMS_WITHOUT_BARCODE_SQL)


def test_shared_barcodes(src, con):
    assert_same(items.shared_barcodes(src.barcodes), con, items.SHARED_BARCODES_SQL)


def test_item_change_extract(src, con):
    assert_same(items.item_change_extract(src.articles), con, items.ITEM_CHANGE_EXTRACT_SQL)


def test_item_change_extract_cutoff_inclusive(spark):
    # made-up rows: watermark 12:00 keeps the row at exactly 08:00 and drops 07:59:59
    df = spark.createDataFrame(
        [("100", "8000000001", "2025-08-01 07:59:59"), ("100", "8000000002", "2025-08-01 08:00:00"),
         ("100", "8000000003", None)],
        "cacact string, caskuc string, cadmaj string").selectExpr(
        "cacact", "caskuc", "cast(cadmaj as timestamp_ntz) cadmaj")
    out = items.item_change_extract(df, "2025-08-01 12:00:00")
    assert [r.caskuc for r in out.collect()] == ["8000000002"]


def test_item_master_detail_extends_the_fact(src):
    from tests.compare import spark_rows
    detail = items.item_master_detail(src.articles, src.barcodes)
    base = items.item_master(src.articles, src.barcodes)
    assert spark_rows(detail.select(*base.columns)) == spark_rows(base)
    assert "piece_weight" in detail.columns and len(detail.columns) == len(base.columns) + 20
