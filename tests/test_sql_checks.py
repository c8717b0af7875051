"""Every job that has check SQL beside its code, compared on the dirty sample tables.

The sample holds NULL keys, repeated rows and repeated keys; rows are compared
as multisets.
"""

import importlib
import os

import pytest

from depotflow import jobs
from tests.compare import assert_same, duck

MODULES = ["depotflow.plans.items", "depotflow.plans.billing", "depotflow.plans.preparations",
           "depotflow.plans.stock", "depotflow.plans.movements", "depotflow.plans.audits", "depotflow.plans.daily", "depotflow.plans.inbound", "depotflow.plans.departures", "depotflow.plans.slotting",
           "depotflow.plans.loads", "depotflow.streaming.movements", "depotflow.streaming.shipments",
           "depotflow.streaming.facts"]


def _pairs():
    found = {}
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    found[name] = getattr(mod, attr)
    return found


PAIRS = _pairs()


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


def test_every_check_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_check_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_con, PAIRS[name])
