"""Items picked together, on made-up rows and against the check SQL."""

from depotflow import jobs
from depotflow.plans import slotting
from depotflow.sources.schemas import schema_of
from tests.compare import assert_same, duck


def _lines(spark, rows):
    names = ("p1cdpo", "p1cact", "p1nanp", "p1npre", "p1cart", "p1qpre")
    schema = schema_of("prep_lines")
    return spark.createDataFrame([dict.fromkeys(schema.fieldNames()) | dict(zip(names, row)) for row in rows], schema)


def test_neighbours_match_check_sql(spark, sf_dir):
    found = jobs.slotting_neighbours(spark, sf_dir)
    assert_same(found, duck(sf_dir), slotting.SLOTTING_NEIGHBOURS_SQL)
    assert found.filter("strength <= 0 or strength > 1 or item = neighbour").isEmpty() and not found.isEmpty()


def test_ties_and_odd_lines(spark):
    picked = {1: "AB", 2: "AB", 3: "AC", 4: "AC", 5: "D", 6: "EFG"}
    rows = [("001", "100", 25, n, item, 2) for n, items in picked.items() for item in items]
    rows += [rows[0], ("001", "100", 25, 5, "A", 0), ("001", "100", 25, 5, None, 3), ("001", "200", 25, 5, "D", 1), ("002", "100", 25, 1, "B", 1)]
    got = {r.item: (r.preparations, r.neighbour, r.together, r.strength) for r in slotting.slotting_neighbours(_lines(spark, rows)).collect()}
    assert got == {"A": (4, "C", 2, 0.5), "B": (3, "A", 2, 0.4), "C": (2, "A", 2, 0.5), "E": (1, "F", 1, 1.0), "F": (1, "E", 1, 1.0), "G": (1, "E", 1, 1.0)}
    assert slotting.slotting_neighbours(_lines(spark, [])).count() == 0


def test_pairs_travel_as_numbers(spark, sf_dir):
    plan = jobs.slotting_neighbours(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(p1cact#" not in plan and "p1npre" not in plan
