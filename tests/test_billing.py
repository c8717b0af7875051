import pytest

from depotflow.plans import billing, preparations as prep
from depotflow.sources import Sources
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def src(spark, sf_dir):
    return Sources(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def _billing(src):
    return billing.billing_vas(src.prep_lines, src.shipments, src.prep_splits, src.service_requests,
                               src.service_catalog, src.preparations, src.articles)


def test_cancelled_preparations(src, con):
    assert_same(prep.cancelled_preparations(src.preparations), con, prep.CANCELLED_PREPARATIONS_SQL)


def test_preparation_load_dates(src, con):
    assert_same(prep.preparation_load_dates(src.preparations), con, prep.PREPARATION_LOAD_DATES_SQL)


def test_order_line_summary(src, con):
    assert_same(prep.order_line_summary(src.prep_lines), con, prep.ORDER_LINE_SUMMARY_SQL)


def test_inherit_shipment(src, con):
    assert_same(prep.inherit_shipment(src.preparations, src.shipments), con, prep.INHERIT_SHIPMENT_SQL)


def test_carrier_width_violations(src, con):
    assert_same(prep.carrier_width_violations(src.preparations, src.shipments), con,
                prep.CARRIER_WIDTH_VIOLATIONS_SQL)


def test_changed_lines_extract(src, con):
    assert_same(prep.changed_lines_extract(src.prep_lines, src.shipments), con, prep.CHANGED_LINES_EXTRACT_SQL)


def test_order_split_profile(src, con):
    assert_same(prep.order_split_profile(src.prep_splits), con, prep.ORDER_SPLIT_PROFILE_SQL)


def test_shipment_lead_times(src, con):
    assert_same(prep.shipment_lead_times(src.shipments), con, prep.SHIPMENT_LEAD_TIMES_SQL)


def test_approx_quantiles_within_rank_error(src, con):
    got = {r.shctrp: r for r in prep.approx_lead_time_quantiles(src.shipments).collect()}
    hours = con.execute("""
        SELECT shctrp, (epoch_us(shdtks) - epoch_us(shdtkp)) / 3600000000.0 AS h FROM shipments
        WHERE shnann <> 0 AND shttkp = 1 AND shttks = 1 AND shdtkp IS NOT NULL AND shdtks IS NOT NULL""").fetchall()
    by = {}
    for carrier, h in hours:
        by.setdefault(carrier, []).append(h)
    assert set(by) == set(got)
    for carrier, values in by.items():
        values.sort()
        n = len(values)
        row = got[carrier]
        assert row.shipments == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_prepared_lines(src, con):
    assert_same(billing.prepared_lines(src.prep_lines, src.shipments), con, billing.PREPARED_LINES_SQL)


def test_resolve_mother(src, con):
    assert_same(billing.resolve_mother(src.prep_lines, src.prep_splits), con, billing.RESOLVE_MOTHER_SQL)


def test_service_lines(src, con):
    assert_same(billing.service_lines(src.service_requests), con, billing.SERVICE_LINES_SQL)


def test_service_slot_positions(src, con):
    assert_same(billing.service_slot_positions(src.service_requests), con, billing.SERVICE_SLOT_POSITIONS_SQL)


def test_vas_cluster_text(src, con):
    assert_same(billing.vas_cluster_text(src.service_catalog), con, billing.VAS_CLUSTER_TEXT_SQL)


def test_service_quantities(src, con):
    assert_same(billing.service_quantities(src.service_requests, src.service_catalog), con,
                billing.SERVICE_QUANTITIES_SQL)


def test_unknown_service_codes(src, con):
    assert_same(billing.unknown_service_codes(src.service_requests, src.service_catalog), con,
                billing.UNKNOWN_SERVICE_CODES_SQL)


def test_billing_vas(src, con):
    df = _billing(src)
    assert df.columns == billing.BILLING_COLUMNS
    assert_same(df, con, billing.BILLING_VAS_SQL)


def test_billing_key_violations(src, con):
    assert_same(billing.billing_key_violations(_billing(src)), con, billing.BILLING_KEY_VIOLATIONS_SQL)


def test_vas_billing_monthly(src, con):
    assert_same(billing.vas_billing_monthly(_billing(src)), con, billing.VAS_BILLING_MONTHLY_SQL)


def test_service_fill_rate(src, con):
    q = billing.service_quantities(src.service_requests, src.service_catalog)
    assert_same(billing.service_fill_rate(_billing(src), q), con, billing.SERVICE_FILL_RATE_SQL)


def test_billable_never_exceeds_prepared(src):
    from pyspark.sql import functions as F
    assert _billing(src).filter(F.col("quantity_fix") > F.col("quantity_pre")).count() == 0


def test_unbilled_packed_preparations(src, con):
    got = billing.unbilled_packed_preparations(src.prep_lines, src.shipments, src.prep_splits,
                                               src.service_requests, src.service_catalog, src.preparations,
                                               _billing(src))
    assert_same(got, con, billing.UNBILLED_PACKED_PREPARATIONS_SQL)
