import pytest

from depotflow.plans import audits
from depotflow.sources import Sources
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def src(spark, sf_dir):
    return Sources(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_soft_deleted_rows(src, con):
    assert_same(audits.soft_deleted_rows(src), con, audits.SOFT_DELETED_ROWS_SQL)


def test_source_key_audit(src, con):
    assert_same(audits.source_key_audit(src), con, audits.SOURCE_KEY_AUDIT_SQL)


def test_source_dedup(spark, src, con, scratch):
    assert_same(audits.source_dedup(spark, src, scratch), con, audits.SOURCE_DEDUP_SQL)


def test_source_ingest(spark, sf_dir, con, scratch):
    assert_same(audits.source_ingest(spark, sf_dir, scratch), con, audits.SOURCE_INGEST_SQL)


def test_source_ingest_rejects_changed_schema(spark, scratch):
    import os
    from depotflow.operators.loading import LoadRejected
    from depotflow.sources.tables import table_path
    bad_root = os.path.join(scratch, "bad")
    # a made-up service catalog whose description column has the wrong type
    spark.createDataFrame([("GIFT001", 1)], "vtctva string, vtdvas long").write.parquet(
        table_path(bad_root, "service_catalog"))
    for t in ("articles", "barcodes", "preparations", "prep_lines", "shipments", "prep_splits",
              "service_requests", "stock_rows", "supports", "locations", "stock_moves"):
        from depotflow.sources.schemas import schema_of
        spark.createDataFrame([], schema_of(t)).write.parquet(table_path(bad_root, t))
    with pytest.raises(LoadRejected):
        audits.source_ingest(spark, bad_root, os.path.join(scratch, "lake"))
    assert not os.path.exists(os.path.join(scratch, "lake"))
