"""Stock-movement products: net quantities, daily receiving and packing, flows and skew sizing.

A stock movement records a signed quantity ('+' adds, anything else
subtracts) against a stock id, with a type (100 receipt, 220 adjustment,
330/340 packing, 010 put-away, 500 other) and its date split into parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import SAMPLE_GRADES, signed_quantity
from depotflow.functions.dates import date_from_parts


def movement_day():
    """Calendar day of a movement from its century, year, month and day parts."""
    return date_from_parts("vgscre", "vgacre", "vgmcre", "vgjcre")


def with_day(stock_moves: DataFrame) -> DataFrame:
    """Movements with a valid day; rows with impossible or NULL date parts are dropped."""
    return stock_moves.withColumn("day", movement_day()).filter(F.col("day").isNotNull())


_DAY_SQL = """CASE WHEN vgscre * 100 + vgacre BETWEEN 1 AND 9999 AND vgmcre BETWEEN 1 AND 12 AND vgjcre BETWEEN 1 AND 31
  THEN try_cast(format('{:04d}-{:02d}-{:02d}', vgscre * 100 + vgacre, vgmcre, vgjcre) AS DATE) END"""
_SIGNED_SQL = "CASE WHEN vgsmvg = '+' THEN vgqmvg ELSE -vgqmvg END"


def net_movements(stock_moves: DataFrame) -> DataFrame:
    """Signed net quantity and number of movements per stock id."""
    return stock_moves.groupBy("vgngei").agg(F.sum(signed_quantity()).alias("net"),
                                             F.count(F.lit(1)).alias("moves"))


NET_MOVEMENTS_SQL = f"""
SELECT vgngei, sum({_SIGNED_SQL}) AS net, count(*) AS moves FROM stock_moves GROUP BY vgngei
"""


def stock_vs_movements(stock_rows: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Stock quantity of each stock id against the signed net of its movements.

    Both sides are reduced to one row per stock id before the full outer join.
    """
    stock = stock_rows.groupBy(F.col("gengei").alias("stock_id")).agg(F.sum("geqgei").alias("stock_qty"))
    moves = stock_moves.groupBy(F.col("vgngei").alias("stock_id")).agg(F.sum(signed_quantity()).alias("net"))
    j = stock.join(moves, "stock_id", "full")
    net = F.coalesce("net", F.lit(0))
    return j.select("stock_id", "stock_qty", net.alias("net"), (F.col("stock_qty") - net).alias("difference"),
                    F.col("stock_qty").isNotNull().alias("in_stock"))


STOCK_VS_MOVEMENTS_SQL = f"""
WITH s AS (SELECT gengei AS stock_id, sum(geqgei) AS stock_qty FROM stock_rows GROUP BY 1),
m AS (SELECT vgngei AS stock_id, sum({_SIGNED_SQL}) AS net FROM stock_moves GROUP BY 1)
SELECT coalesce(s.stock_id, m.stock_id) AS stock_id, s.stock_qty, coalesce(m.net, 0) AS net,
       s.stock_qty - coalesce(m.net, 0) AS difference, s.stock_qty IS NOT NULL AS in_stock
FROM s FULL JOIN m ON s.stock_id = m.stock_id
"""


def daily_receiving(stock_moves: DataFrame) -> DataFrame:
    """Net units received per day and stock type, from receipts and receipt corrections.

    Movements are netted per stock id, day and stock type first; only groups
    holding a receipt (type 100) count.  Samples are grades T49 and ZAL.
    """
    receipts = with_day(stock_moves).filter(
        (F.col("vgctvg") == "100") | ((F.col("vgctvg") == "220") & (F.col("vgctms") == "250")))
    q = signed_quantity()
    groups = receipts.groupBy("vgngei", "day", "vgctst").agg(
        F.sum(q).alias("units"),
        F.sum(F.when(F.col("vgcqal").isin(SAMPLE_GRADES), q).otherwise(0)).alias("samples"),
        F.max(F.col("vgctvg") == "100").alias("has_receipt"))
    return (groups.filter("has_receipt").groupBy("day", "vgctst")
            .agg(F.sum("units").alias("units"), F.sum("samples").alias("samples"),
                 F.count(F.lit(1)).alias("stock_rows")))


DAILY_RECEIVING_SQL = f"""
WITH m AS (SELECT *, {_DAY_SQL} AS day, {_SIGNED_SQL} AS q FROM stock_moves),
g AS (
  SELECT vgngei, day, vgctst, sum(q) AS units,
         sum(CASE WHEN vgcqal IN ('T49', 'ZAL') THEN q ELSE 0 END) AS samples,
         bool_or(vgctvg = '100') AS has_receipt
  FROM m WHERE day IS NOT NULL AND (vgctvg = '100' OR (vgctvg = '220' AND vgctms = '250'))
  GROUP BY vgngei, day, vgctst
)
SELECT day, vgctst, sum(units) AS units, sum(samples) AS samples, count(*) AS stock_rows
FROM g WHERE has_receipt GROUP BY day, vgctst
"""


def stock_history(stock_rows: DataFrame, stock_moves: DataFrame) -> DataFrame:
    """Opening and closing stock, receipts and issues of every item on each day with a movement of it.

    Today's stock is traced back: a day closes with it less all later movements.
    Movements are summed per item and day before they are put in order, so even
    the busiest item has no more rows there than days.
    """
    from pyspark.sql import Window
    q = F.coalesce(signed_quantity(), F.lit(0))
    days = (with_day(stock_moves).filter(F.col("vgcart").isNotNull()).groupBy(F.col("vgcart").alias("item"), "day")
            .agg(F.sum(F.greatest(q, F.lit(0))).alias("received"), F.sum(F.greatest(-q, F.lit(0))).alias("issued")))
    stock = stock_rows.groupBy(F.col("gecart").alias("item")).agg(F.sum("geqgei").alias("now"))
    later = Window.partitionBy("item").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.coalesce("now", F.lit(0)) - F.coalesce(F.sum(F.col("received") - F.col("issued")).over(later), F.lit(0))
    closed = days.join(stock, "item", "left").withColumn("closing_stock", closing)
    return closed.select("item", "day", (F.col("closing_stock") - F.col("received") + F.col("issued")).alias("opening_stock"),
                         "received", "issued", "closing_stock")


STOCK_HISTORY_SQL = f"""
WITH m AS (SELECT vgcart AS item, {_DAY_SQL} AS day, coalesce({_SIGNED_SQL}, 0) AS q FROM stock_moves),
d AS (SELECT item, day, sum(q) AS net, sum(q) FILTER (q > 0) AS received, -sum(q) FILTER (q < 0) AS issued
  FROM m WHERE item IS NOT NULL AND day IS NOT NULL GROUP BY item, day),
c AS (SELECT d.*, coalesce((SELECT sum(geqgei) FROM stock_rows WHERE gecart = d.item), 0)
    - coalesce((SELECT sum(l.net) FROM d l WHERE l.item = d.item AND l.day > d.day), 0) AS closing FROM d)
SELECT item, day, CAST(closing - net AS BIGINT) AS opening_stock, CAST(coalesce(received, 0) AS BIGINT) AS received,
  CAST(coalesce(issued, 0) AS BIGINT) AS issued, CAST(closing AS BIGINT) AS closing_stock FROM c
"""


def daily_packing_moves(stock_moves: DataFrame) -> DataFrame:
    """Net packing movements (types 330 and 340) per day and item, non-zero nets only."""
    packing = with_day(stock_moves).filter(F.col("vgctvg").isin("330", "340"))
    return (packing.groupBy("day", "vgcart")
            .agg(F.sum(signed_quantity()).alias("net"), F.count_distinct("vgncol").alias("parcels"))
            .filter(F.col("net") != 0))


DAILY_PACKING_MOVES_SQL = f"""
SELECT day, vgcart, sum(q) AS net, count(DISTINCT vgncol) AS parcels
FROM (SELECT *, {_DAY_SQL} AS day, {_SIGNED_SQL} AS q FROM stock_moves)
WHERE day IS NOT NULL AND vgctvg IN ('330', '340')
GROUP BY day, vgcart HAVING sum(q) <> 0
"""


def movement_daily_flow(stock_moves: DataFrame) -> DataFrame:
    """Movements and units in and out per day, depot and movement type (invalid days as NULL)."""
    plus = F.col("vgsmvg") == "+"
    return (stock_moves.withColumn("day", movement_day())
            .groupBy("day", "vgcdpo", "vgctvg")
            .agg(F.count(F.lit(1)).alias("moves"),
                 F.sum(F.when(plus, F.col("vgqmvg"))).alias("units_in"),
                 F.sum(F.when(~F.coalesce(plus, F.lit(False)), F.col("vgqmvg"))).alias("units_out")))


MOVEMENT_DAILY_FLOW_SQL = f"""
SELECT {_DAY_SQL} AS day, vgcdpo, vgctvg, count(*) AS moves,
  sum(vgqmvg) FILTER (WHERE vgsmvg = '+') AS units_in,
  sum(vgqmvg) FILTER (WHERE vgsmvg IS DISTINCT FROM '+') AS units_out
FROM stock_moves GROUP BY ALL
"""


def approx_parcels_per_day(stock_moves: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct parcels and exact movements per day and movement type.

    A HyperLogLog sketch per group keeps memory fixed however many parcels a
    day holds, and partial sketches merge across tasks.  The sketch counts
    small groups exactly (it keeps the hashed values until they no longer
    fit), and with ``2 ** 14`` buckets large groups stay well inside 5%.
    """
    return (with_day(stock_moves).groupBy("day", "vgctvg")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("vgncol", lg_config_k)).alias("parcels"),
                 F.count(F.lit(1)).alias("moves")))


def hot_item_share(prep_lines: DataFrame, stock_rows: DataFrame, stock_moves: DataFrame,
                   top: int = 10) -> DataFrame:
    """The busiest items by preparation lines, with their share of lines, stock rows and movements.

    Sizes skewed work: the hot items are the keys to salt or split.  Counts are
    partial-aggregated per item; only the ``top`` items meet the other tables,
    and the line total is a scalar subquery rather than a join.
    """
    lines = prep_lines.filter(F.col("p1cart").isNotNull()).groupBy(F.col("p1cart").alias("item")) \
        .agg(F.count(F.lit(1)).alias("line_rows"))
    hot = F.broadcast(lines.orderBy(F.col("line_rows").desc(), F.col("item").asc()).limit(top))
    total = prep_lines.select(F.count(F.lit(1))).scalar()
    stock = stock_rows.groupBy(F.col("gecart").alias("item")).agg(F.count(F.lit(1)).alias("stock_rows"))
    moves = stock_moves.groupBy(F.col("vgcart").alias("item")).agg(F.count(F.lit(1)).alias("move_rows"))
    out = hot.join(stock, "item", "left").join(moves, "item", "left")
    return out.select("item", "line_rows", F.coalesce("stock_rows", F.lit(0)).alias("stock_rows"),
                      F.coalesce("move_rows", F.lit(0)).alias("move_rows"),
                      (F.col("line_rows") / total).cast("double").alias("line_share"))


HOT_ITEM_SHARE_SQL = """
WITH l AS (SELECT p1cart AS item, count(*) AS line_rows FROM prep_lines WHERE p1cart IS NOT NULL GROUP BY 1
           ORDER BY line_rows DESC, item LIMIT 10),
s AS (SELECT gecart AS item, count(*) AS n FROM stock_rows GROUP BY 1),
m AS (SELECT vgcart AS item, count(*) AS n FROM stock_moves GROUP BY 1)
SELECT l.item, l.line_rows, coalesce(s.n, 0) AS stock_rows, coalesce(m.n, 0) AS move_rows,
       l.line_rows::DOUBLE / (SELECT count(*) FROM prep_lines) AS line_share
FROM l LEFT JOIN s ON s.item = l.item LEFT JOIN m ON m.item = l.item
"""


def top_items_prepared(prep_lines: DataFrame, top: int = 20) -> DataFrame:
    """Top items by prepared quantity per activity, ranked 1..top without gaps.

    The rank filter lets Spark keep only the top rows per activity in each task
    before the shuffle (``WindowGroupLimit``), so an activity with millions of
    items never sends them all to one task.
    """
    from pyspark.sql import Window
    sums = (prep_lines.filter((F.col("p1qpre") > 0) & F.col("p1cart").isNotNull())
            .groupBy("p1cact", "p1cart").agg(F.sum("p1qpre").alias("prepared")))
    w = Window.partitionBy("p1cact").orderBy(F.col("prepared").desc(), F.col("p1cart").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("p1cact", F.col("rank").cast("int"), "p1cart", "prepared")


TOP_ITEMS_PREPARED_SQL = """
SELECT p1cact, CAST(rank AS INTEGER) AS rank, p1cart, prepared FROM (
  SELECT *, row_number() OVER (PARTITION BY p1cact ORDER BY prepared DESC, p1cart) AS rank FROM (
    SELECT p1cact, p1cart, sum(p1qpre) AS prepared FROM prep_lines WHERE p1qpre > 0 AND p1cart IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 20
"""


def orphan_line_items(prep_lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Items on preparation lines with no item-master row under the line's activity.

    Lines are summed per item before they meet the item master, so the item
    with the most lines reaches the join as one row.
    """
    known = articles.select(F.col("cacact").alias("p1cact"), F.col("caskuc").alias("p1cart"))
    per_preparation = prep_lines.groupBy("p1cdpo", "p1cact", "p1nanp", "p1npre", "p1cart").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("p1qodp").alias("ordered"), F.sum("p1qpre").alias("prepared"))
    complete = F.col("p1cdpo").isNotNull() & F.col("p1cact").isNotNull() & F.col("p1nanp").isNotNull() & F.col("p1npre").isNotNull()
    per_item = per_preparation.groupBy("p1cact", "p1cart").agg(
        F.sum("lines").alias("lines"), F.sum("ordered").alias("ordered"), F.sum("prepared").alias("prepared"),
        F.count(F.when(complete, 1)).alias("preparations"))
    return per_item.join(known, ["p1cact", "p1cart"], "left_anti")


ORPHAN_LINE_ITEMS_SQL = """
SELECT p1cact, p1cart, count(*) AS lines, sum(p1qodp) AS ordered, sum(p1qpre) AS prepared,
       count(DISTINCT (p1cdpo, p1cact, p1nanp, p1npre)) AS preparations
FROM prep_lines l
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.cacact = l.p1cact AND a.caskuc = l.p1cart)
GROUP BY p1cact, p1cart
"""
