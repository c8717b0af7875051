"""Plan checks: no Python evaluation, no Cartesian products, bounds pushed into the scans."""

import pytest

from depotflow import jobs
from depotflow.plans import items, movements
from depotflow.sources import Sources

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "depotflow.jobs"
              and not n.endswith("_load") and not n.startswith("stream_")
              and n not in ("full_rebuild_billing", "source_dedup", "source_ingest")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_watermark_reaches_parquet_scan(spark, sf_dir):
    df = items.item_change_extract(Sources(spark, sf_dir).articles, "2025-08-01 00:00:00")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(cadmaj), GreaterThanOrEqual(cadmaj" in plan


def test_scan_reads_only_needed_columns(spark, sf_dir):
    df = movements.net_movements(Sources(spark, sf_dir).stock_moves)
    plan = _plan(df)
    assert "ReadSchema: struct<vgngei:bigint,vgqmvg:bigint,vgsmvg:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, sf_dir):
    df = movements.top_items_prepared(Sources(spark, sf_dir).prep_lines)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_latest_barcode_limits_before_the_shuffle(spark, sf_dir):
    df = items.latest_barcode(Sources(spark, sf_dir).barcodes)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # a partial top-1 per item runs in every task before the shuffle on the item
    assert plan.count("WindowGroupLimit") >= 2


def test_stock_load_bound_reaches_the_stock_scan(spark, sf_dir):
    from depotflow.operators.windows import changed_since
    from depotflow.plans import loads
    df = changed_since(loads.stock_load_batch(Sources(spark, sf_dir)), "updated_date", "2025-08-01 00:00:00")
    assert "GreaterThanOrEqual(hvr_chang" in _plan(df)


def test_billing_increment_bounds_reach_the_change_scans(spark, sf_dir):
    import datetime as dt
    from depotflow.plans import loads
    plan = _plan(loads.billing_increment(Sources(spark, sf_dir), dt.datetime(2025, 8, 20)))
    # the changed lines, shipments and requests are found by filtered scans
    assert plan.count("GreaterThanOrEqual(hvr_chang") >= 3


@pytest.fixture()
def no_broadcast(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_prepared_lines_are_shuffled_once(spark, sf_dir, no_broadcast):
    # one shuffle of the lines, for their sums and the join, and one of the shipments
    assert _plan(jobs.prepared_lines(spark, sf_dir)).count("Exchange hashpartitioning") == 2
