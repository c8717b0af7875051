"""Several loads in a row, and what they leave behind."""

import pytest

from depotflow import jobs
from depotflow.operators.loading import LoadRejected
from depotflow.plans import loads
from depotflow.plans.billing import BILLING_KEY
from depotflow.sources import Sources
from tests.compare import spark_rows


def test_second_refresh_changes_nothing(spark, small_dir, scratch):
    store, src = loads.store_for(spark, scratch), Sources(spark, small_dir)
    facts = [loads.BILLING_OBJECT, loads.ITEM_OBJECT, loads.STOCK_OBJECT, loads.OUTBOUND_OBJECT]

    def content():
        return [spark_rows(store._read(name, None, store.control.state(name).parts)) for name in facts]
    first = loads.refresh_facts(store, src)
    before = content()
    second = loads.refresh_facts(store, src, 2)
    assert content() == before
    for a, b in zip(first, second):
        assert a[1] == b[1] and a[3:] == b[3:] and a[2] == a[3] and 0 < b[2] < a[2]
    assert [r[1] for r in first] == ["billing_vas", "item_master", "stock", "outbound"]


def test_refresh_report(spark, small_dir, odd_dir):
    rows = jobs.fact_refresh(spark, small_dir).collect()
    assert [(r.run, r.fact) for r in rows] == [(run, fact) for run in (1, 2) for fact in ("billing_vas", "item_master", "stock")]
    with pytest.raises(LoadRejected):  # these tables hold repeated and missing keys on purpose
        jobs.fact_refresh(spark, odd_dir)


def test_billing_drift_equals_a_comparison_of_both_facts(spark, sf_dir, scratch):
    src, cut = Sources(spark, sf_dir), "2025-08-26 00:00:00"
    drift = {tuple(r[:12]): tuple(r[12:]) for r in loads.billing_drift(loads.store_for(spark, scratch), src, cut).collect()}
    fact = loads.store_for(spark, scratch).current(loads.BILLING_OBJECT, jobs.billing_vas(spark, sf_dir))
    values = ["quantity_pre", "quantity_fix", "updated_ts"]
    loaded, rebuilt = ({tuple(r[:12]): tuple(r[12:]) for r in df.select(*BILLING_KEY, *values).collect()} for df in (fact, jobs.billing_vas(spark, sf_dir)))
    want = {}
    for key in loaded.keys() | rebuilt.keys():
        a, b = loaded.get(key), rebuilt.get(key)
        if a != b:
            want[key] = ("missing" if a is None else "leftover" if b is None else "changed", a and a[1], b and b[1])
    assert drift == want and want


def test_no_drift_when_nothing_came_later(spark, small_dir):
    assert jobs.billing_drift(spark, small_dir, "2100-01-01 00:00:00").count() == 0
