"""Which items to store side by side, from what is picked together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.plans.preparations import PREP_KEY


PAIRS_PER_TASK = 2_000_000  # so that a task counts and ranks its pairs in memory


def slotting_neighbours(prep_lines: DataFrame) -> DataFrame:
    """For every picked item, the other item of its activity most closely tied to it in the same preparations.

    The tie's strength is the number of preparations with both items, divided by
    that with at least one of them.  Items travel as numbers.  Each item of a preparation
    is sent once, with the list of those that are picked more often: lists of the busiest
    items stay short, and all lists of an item meet in one task, which counts its pairs.
    """
    held = (prep_lines.filter((F.col("p1qpre") > 0) & F.col("p1cart").isNotNull())
            .select(*PREP_KEY, F.col("p1cart").alias("item")).distinct())
    # numbered in the order of their codes, so that the smaller number wins a tie
    items = (held.groupBy("p1cact", "item").agg(F.count("*").alias("preparations")).sort("p1cact", "item")
             .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    picked = (held.join(items, ["p1cact", "item"]).groupBy(*PREP_KEY)
              .agg(F.sort_array(F.collect_list(F.struct("preparations", "id"))).alias("held"))
              .select("held").filter(F.size("held") > 1).checkpoint())
    n_pairs = picked.agg(F.sum(F.size("held") * (F.size("held").cast("long") - 1) / 2)).first()[0] or 0
    busier = F.slice("held", F.col("place") + 2, F.size("held"))
    lists = (picked.select("held", F.posexplode("held").alias("place", "one")).filter(F.col("place") < F.size("held") - 1)
             .select("one.id", "one.preparations", busier["id"].alias("others"), busier["preparations"].alias("sizes")))
    pairs = (lists.repartition(1 + int(n_pairs // PAIRS_PER_TASK), "id")
             .select("id", "preparations", F.explode(F.arrays_zip("others", "sizes")).alias("other"))
             .groupBy("id", "preparations", F.col("other.others").alias("other"), F.col("other.sizes").alias("size"))
             .agg(F.count("*").alias("together"))
             .select("id", "other", "together", (F.col("preparations") + F.col("size") - F.col("together")).alias("either")))
    # 62 binary places tell any two fractions of up to two billion preparations apart
    high, rest = "together * 2147483648 div either", "together * 2147483648 % either"
    rank = F.expr(f"({high}) * 2147483648 + ({rest}) * 2147483648 div either")
    sides = F.explode(F.array(F.struct("id", F.col("other").alias("neighbour")), F.struct(F.col("other").alias("id"), F.col("id").alias("neighbour"))))
    best = (pairs.select(sides.alias("of"), (-rank).alias("rank"), (-F.col("together")).alias("less"), "either").groupBy("of.id")
            .agg(F.min(F.struct("rank", "less", "of.neighbour", "either")).alias("best")))
    names = items.select(F.col("id").alias("near"), F.col("item").alias("neighbour"))
    return (best.join(items, "id").join(names, F.col("best.neighbour") == F.col("near"))
            .select("p1cact", "item", "preparations", "neighbour", (-F.col("best.less")).alias("together"),
                    (-F.col("best.less") / F.col("best.either")).alias("strength")))


SLOTTING_NEIGHBOURS_SQL = """
WITH held AS (
  SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1cart AS item FROM prep_lines WHERE p1qpre > 0 AND p1cart IS NOT NULL),
counts AS (SELECT p1cact, item, count(*) AS n FROM held GROUP BY ALL),
pairs AS (
  SELECT a.p1cact, a.item, b.item AS neighbour, count(*) AS together
  FROM held a JOIN held b USING (p1cdpo, p1cact, p1nanp, p1npre) WHERE a.item <> b.item GROUP BY ALL),
tied AS (
  SELECT p.p1cact, p.item, a.n AS preparations, p.neighbour, p.together, p.together / CAST(a.n + b.n - p.together AS DOUBLE) AS strength
  FROM pairs p JOIN counts a ON a.p1cact = p.p1cact AND a.item = p.item JOIN counts b ON b.p1cact = p.p1cact AND b.item = p.neighbour)
SELECT p1cact, item, preparations, neighbour, together, strength FROM tied
QUALIFY row_number() OVER (PARTITION BY p1cact, item ORDER BY strength DESC, together DESC, neighbour) = 1
"""
