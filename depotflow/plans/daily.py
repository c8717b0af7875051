"""Daily activity counters of the warehouse: receiving, put-away, packing, shipping and
mezzanine work per day, and the report that puts them side by side.

Every counter is grouped by day, so one run covers any range of days; the
report left-joins them to a calendar spanning the movement days, so an idle
day shows zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import SAMPLE_GRADES, signed_quantity
from depotflow.functions.dates import date_from_parts
from depotflow.plans.movements import with_day
from depotflow.plans.preparations import PREP_KEY, SHIP_KEY

# Receiving zones of put-away moves and the bucket each belongs to.
PUTAWAY_ZONES = {"RECVGOH": "GOH", "LANE001": "A", "RECVA": "A", "LANE003": "A", "QC  IN": "A",
                 "RECVMUL": "C", "RECVRET": "C", "RECVHV": "C"}

PUTAWAY_TYPE = "010"
PACKING_TYPES = ["330", "340"]
HANGING_STOCK = "GOH"
MEZZANINE_AISLES = "MC"
NOT_PUTAWAY = "CONSIN"


def _support_places(supports: DataFrame, locations: DataFrame) -> DataFrame:
    return (supports.select("sunsup", "sunemp").distinct()
            .join(locations.select("emnemp", "emc1em", "emc3em"), F.col("sunemp") == F.col("emnemp"), "inner")
            .select(F.col("sunsup").alias("vgnsup"), "emc1em", "emc3em"))


def _zone_bucket() -> Column:
    """Bucket of the zone (aisle, padded to four characters, and level) that a support lies in; NULL for consignment."""
    zone = F.concat(F.rpad("emc1em", F.greatest(F.length("emc1em"), F.lit(4)), F.lit(" ")), F.coalesce("emc3em", F.lit("")))
    buckets = F.create_map(*[F.lit(x) for pair in PUTAWAY_ZONES.items() for x in pair])
    return F.when(~zone.eqNullSafe(NOT_PUTAWAY), F.coalesce(buckets[zone], F.lit("OTHER")))


def daily_putaway(stock_moves: DataFrame, supports: DataFrame, locations: DataFrame) -> DataFrame:
    """Put-away units and supports per day and receiving-zone bucket.

    A put-away move's zone is the aisle of its support's location, padded to
    four characters, and its level; zones outside the receiving lists fall in
    'OTHER' and moves into consignment do not count.  Units count non-standard stock only, as hanging goods are
    counted by the piece and flat goods by the carton.
    """
    moves = with_day(stock_moves).filter(F.col("vgctvg") == PUTAWAY_TYPE)
    placed = moves.join(_support_places(supports, locations), "vgnsup", "left").withColumn("zone_bucket", _zone_bucket())
    return placed.filter(F.col("zone_bucket").isNotNull()).groupBy("day", "zone_bucket").agg(
        F.sum(F.when(F.col("vgctst") != "STD", signed_quantity()).otherwise(0)).alias("units"),
        F.count_distinct("vgnsup").alias("supports"))


def hanging_items(articles: DataFrame) -> DataFrame:
    """Items that hang in an activity, one row each, marked ``hanging``."""
    return articles.filter(F.col("cahffg") == "H").select("cacact", "caskuc").distinct().withColumn("hanging", F.lit(True))


def _with_family(rows: DataFrame, articles: DataFrame, activity: str, item: str) -> DataFrame:
    known = hanging_items(articles).withColumnsRenamed({"cacact": activity, "caskuc": item})
    return rows.join(known, [activity, item], "left").withColumn("hanging", F.coalesce("hanging", F.lit(False)))


def daily_pick_pack(stock_moves: DataFrame, articles: DataFrame, prep_lines: DataFrame) -> DataFrame:
    """Picking and packing counters per day and item family (hanging or flat).

    Picked are the positive prepared quantities of the wave's day.  Packing moves
    are netted per item and day; items whose net is zero are dropped, as in the
    packing report, and the rest summed per family.
    """
    family = F.when(F.col("hanging"), "HANGING").otherwise("FLAT")
    packing = with_day(stock_moves).filter(F.col("vgctvg").isin(PACKING_TYPES))
    per_item = _with_family(packing, articles, "vgcact", "vgcart").groupBy("day", family.alias("family"), "vgcart").agg(
        F.sum(signed_quantity()).alias("net"), F.count_distinct("vgncol").alias("parcels"))
    packed = per_item.filter(F.col("net") != 0).groupBy("day", "family").agg(
        F.sum("net").alias("packed_units"), F.count(F.lit(1)).alias("packed_items"), F.sum("parcels").alias("parcels"))
    picked = (_with_family(picked_items(prep_lines), articles, "p1cact", "p1cart").groupBy("day", family.alias("family"))
              .agg(F.sum("units").alias("picked_units"), F.sum("lines").alias("picked_lines")))
    return picked.unionByName(packed, allowMissingColumns=True).groupBy("day", "family").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("picked_units", "picked_lines", "packed_units", "packed_items", "parcels")])


def daily_shipped_parcels(prep_parcels: DataFrame, prep_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct parcels per shipping day that have both a parcel record and an order record.

    The parcel record names the preparation, whose own shipment row has the
    shipping time; the order record is a line of the preparation.
    """
    def keyed(rows: DataFrame, keys: list[str], *more) -> DataFrame:
        return rows.select(*[F.col(k).alias(p) for k, p in zip(keys, PREP_KEY)], *more)

    sent = keyed(shipments.filter((F.col("shttks") == 1) & F.col("shdtks").isNotNull()), SHIP_KEY, F.col("shdtks").cast("date").alias("day"))
    parcels = keyed(prep_parcels, ["prccdpo", "prccact", "prcnann", "prcnpre"], "prcncol")
    return (parcels.join(prep_lines.select(*PREP_KEY), PREP_KEY, "left_semi").join(sent, PREP_KEY)
            .groupBy("day").agg(F.count_distinct("prcncol").alias("shipped_parcels")))


def daily_mezzanine(stock_moves: DataFrame, supports: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct supports moved per day that lie in a mezzanine aisle (starting with 'MC')."""
    placed = with_day(stock_moves).join(_support_places(supports, locations), "vgnsup", "inner")
    mezz = placed.filter(F.col("emc1em").startswith(MEZZANINE_AISLES))
    return mezz.groupBy("day").agg(F.count_distinct("vgnsup").alias("mezzanine_supports"))


def picked_items(prep_lines: DataFrame) -> DataFrame:
    """Prepared units and lines per wave day, activity and item."""
    day = date_from_parts("p1ssca", "p1anca", "p1moca", "p1joca")
    return (prep_lines.filter(F.col("p1qpre") > 0).groupBy(day.alias("day"), "p1cact", "p1cart")
            .agg(F.sum("p1qpre").alias("units"), F.count(F.lit(1)).alias("lines")).filter(F.col("day").isNotNull()))


def movement_totals(stock_moves: DataFrame) -> DataFrame:
    """All that the daily counters need of the movements, from one scan: sums per day, kind, key and detail.

    A movement adds to its stock id if it is a receipt or its correction (detail:
    the stock type), to its support, and to its item if it packs one (detail: the
    activity).  Sums are partial before the shuffle, so a busy item travels as one
    row for each task.
    """
    units, zero = F.coalesce(signed_quantity(), F.lit(0)), F.lit(0).cast("long")
    receipt, sample = F.col("vgctvg") == "100", F.coalesce(F.col("vgcqal").isin(SAMPLE_GRADES), F.lit(False))
    put_away, hangs = F.col("vgctvg") == PUTAWAY_TYPE, F.coalesce(F.col("vgctst") == HANGING_STOCK, F.lit(False))

    def part(kind: str, key: str, detail: str | None, first, second, marked, also=F.lit(False)):
        return F.struct(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("key"), (F.col(detail) if detail else F.lit("")).alias("detail"),
                        first.alias("units"), second.alias("samples"), F.coalesce(marked, F.lit(False)).alias("marked"), F.coalesce(also, F.lit(False)).alias("placed"))

    parts = [
        F.when(receipt | ((F.col("vgctvg") == "220") & (F.col("vgctms") == "250")),
               part("stock", "vgngei", "vgctst", F.when(sample, zero).otherwise(units), F.when(sample, units).otherwise(zero), receipt)),
        F.when(F.col("vgnsup").isNotNull(), part("support", "vgnsup", None, F.when(put_away & (F.col("vgctst") != "STD"), units).otherwise(zero), zero,
                                                 receipt & ~hangs & ~sample, put_away)),
        F.when(F.col("vgctvg").isin(PACKING_TYPES), part("item", "vgcart", "vgcact", units, zero, F.lit(True))),
    ]
    rows = with_day(stock_moves).select("day", F.inline(F.array_compact(F.array(*parts))))
    return rows.groupBy("day", "kind", "key", "detail").agg(
        F.sum("units").alias("units"), F.sum("samples").alias("samples"), F.max("marked").alias("marked"), F.max("placed").alias("placed"))


# Counters of the daily report in its order.
REPORT_MEASURES = ["unloading_goh", "flat_supports", "samples_units", "putaway_goh_units", "putaway_supports", "putaway_lane_supports",
                   "putaway_mezzanine_supports", "picked_units", "picked_hanging", "picked_flat", "packed_hanging", "packed_flat",
                   "shipped_parcels", "mezzanine_supports"]


def daily_activity_report(stock_moves: DataFrame, prep_lines: DataFrame, supports: DataFrame, locations: DataFrame,
                          articles: DataFrame, prep_parcels: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per day from the first to the last movement day, each counter zero-filled.

    The movements are read and summed once (``movement_totals``) and kept in the
    shared folder; every counter adds up what it needs of that.  Lanes and
    mezzanine are the receiving zones of the buckets A and C.
    """
    totals = movement_totals(stock_moves).checkpoint()

    goh = F.col("detail") == HANGING_STOCK
    received = totals.filter("kind = 'stock' and marked").groupBy("day").agg(
        F.sum(F.when(goh, F.col("units"))).alias("unloading_goh"), F.sum("samples").alias("samples_units"))
    moved = totals.filter("kind = 'support'").withColumnRenamed("key", "vgnsup")
    flat = moved.filter("marked").groupBy("day").agg(F.count("*").alias("flat_supports"))
    placed = moved.join(_support_places(supports, locations), "vgnsup", "left").withColumn("bucket", _zone_bucket())
    put = F.col("placed") & F.col("bucket").isNotNull()
    places = placed.groupBy("day", "vgnsup", "bucket").agg(  # a support may be known at several places
        F.sum(F.when(put, F.col("units"))).alias("units"), F.max(put).alias("put"),
        F.max(F.coalesce(F.col("emc1em").startswith(MEZZANINE_AISLES), F.lit(False))).alias("mezzanine"))
    places = places.groupBy("day", "vgnsup").agg(
        F.sum(F.when(F.col("bucket") == "GOH", F.col("units"))).alias("units"), F.count_if("put").alias("put"),
        F.count_if(F.expr("put and bucket = 'A'")).alias("a"), F.count_if(F.expr("put and bucket = 'C'")).alias("c"), F.max("mezzanine").alias("mezzanine"))
    lain = places.groupBy("day").agg(
        F.sum("units").alias("putaway_goh_units"), F.sum("put").alias("putaway_supports"), F.sum("a").alias("putaway_lane_supports"),
        F.sum("c").alias("putaway_mezzanine_supports"), F.count_if("mezzanine").alias("mezzanine_supports"))
    items = _with_family(totals.filter("kind = 'item'"), articles, "detail", "key").groupBy("day", "hanging", "key").agg(F.sum("units").alias("units"))
    packed = items.groupBy("day").agg(F.sum(F.when(F.col("hanging"), F.col("units"))).alias("packed_hanging"),
                                      F.sum(F.when(~F.col("hanging"), F.col("units"))).alias("packed_flat"))
    picked = _with_family(picked_items(prep_lines), articles, "p1cact", "p1cart").groupBy("day").agg(
        F.sum("units").alias("picked_units"), F.sum(F.when(F.col("hanging"), F.col("units"))).alias("picked_hanging"),
        F.sum(F.when(~F.col("hanging"), F.col("units"))).alias("picked_flat"))
    calendar = (totals.agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    parts = [received, flat, lain, packed, picked, daily_shipped_parcels(prep_parcels, prep_lines, shipments)]
    wide = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("day").agg(
        *[F.sum(m).alias(m) for m in REPORT_MEASURES])
    return calendar.join(wide, "day", "left").select(
        "day", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in REPORT_MEASURES], F.lit("").alias("samples_outbound"))


def day_report(day: str, stock_moves: DataFrame, articles: DataFrame, prep_lines: DataFrame,
               prep_parcels: DataFrame, shipments: DataFrame) -> DataFrame:
    """The receiving, put-away, picking, packing and shipping work of one day (``YYYY-MM-DD``), in one row.

    The day is compared by its numeric parts, which reach the scans.  Hanging
    and flat work is told apart by the item in the record's activity.
    """
    year, month, date = map(int, day.split("-"))

    def on_day(rows: DataFrame, century: str, short_year: str, months: str, days: str) -> DataFrame:
        return rows.filter((F.col(months) == month) & (F.col(days) == date) & (F.col(century) * 100 + F.col(short_year) == year))

    moves = _with_family(on_day(stock_moves, "vgscre", "vgacre", "vgmcre", "vgjcre"), articles, "vgcact", "vgcart")
    lines = _with_family(on_day(prep_lines, "p1ssca", "p1anca", "p1moca", "p1joca"), articles, "p1cact", "p1cart")
    receipt, packing = F.col("vgctvg") == "100", F.col("vgctvg").isin(PACKING_TYPES)
    sample, units = F.col("vgcqal").isin(SAMPLE_GRADES), signed_quantity()
    received = (moves.filter(receipt | ((F.col("vgctvg") == "220") & (F.col("vgctms") == "250"))).groupBy("vgngei", "vgctst")
                .agg(F.max(receipt).alias("kept"), F.sum(F.when(F.col("hanging") & ~sample, units)).alias("unloading_hanging"),
                     F.sum(F.when(sample, units)).alias("samples_inbound")).filter("kept")
                .agg(F.sum("unloading_hanging").alias("unloading_hanging"), F.sum("samples_inbound").alias("samples_inbound")))
    moved = moves.agg(
        F.count_distinct(F.when(receipt & ~F.col("hanging") & ~sample & F.col("vgnsup").isNotNull(), F.struct("vgnsup", "vgcqal"))).alias("cartons_flat"),
        F.count_distinct(F.when(F.col("vgctvg") == PUTAWAY_TYPE, F.col("vgnsup"))).alias("put_away_supports"),
        F.sum(F.when(packing & F.col("hanging"), units)).alias("pack_hanging"),
        F.sum(F.when(packing & ~F.col("hanging"), units)).alias("pack_flat"))
    picked = lines.agg(F.sum(F.when(F.col("hanging"), F.col("p1qpre"))).alias("pick_hanging"),
                       F.sum(F.when(~F.col("hanging"), F.col("p1qpre"))).alias("pick_flat"))
    start = F.lit(day).cast("timestamp_ntz")
    sent = (shipments.filter((F.col("shttks") == 1) & (F.col("shdtks") >= start) & (F.col("shdtks") < start + F.expr("interval 1 day")))
            .select(F.col("shcdep").alias("prccdpo"), F.col("shcact").alias("prccact"), F.col("shnann").alias("prcnann"), F.col("shnprp").alias("prcnpre")))
    shipped = (prep_parcels.join(sent, ["prccdpo", "prccact", "prcnann", "prcnpre"], "left_semi")
               .agg(F.count_distinct("prcncol").alias("shipped_parcels")))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [received, moved, picked, shipped])
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in DAY_COUNTERS]).select(
        F.lit(day).cast("date").alias("day"), *DAY_COUNTERS)


DAY_COUNTERS = ["unloading_hanging", "cartons_flat", "samples_inbound", "put_away_supports", "pick_hanging", "pick_flat",
                "pack_hanging", "pack_flat", "shipped_parcels"]

DAY_REPORT_SQL = """
WITH h AS (SELECT DISTINCT cacact, caskuc FROM articles WHERE cahffg = 'H'),
m AS (SELECT v.*, h.caskuc IS NOT NULL AS hang, vgcqal IN ('T49', 'ZAL') AS sample,
        CASE WHEN vgsmvg = '+' THEN vgqmvg ELSE -vgqmvg END AS q
      FROM stock_moves v LEFT JOIN h ON cacact = vgcact AND caskuc = vgcart
      WHERE vgscre * 100 + vgacre = 2025 AND vgmcre = 8 AND vgjcre = 25),
k AS (SELECT *, count(*) FILTER (vgctvg = '100') OVER (PARTITION BY vgngei, vgctst) AS n FROM m
      WHERE vgctvg = '100' OR (vgctvg = '220' AND vgctms = '250')),
p AS (SELECT l.p1qpre, h.caskuc IS NOT NULL AS hang FROM prep_lines l LEFT JOIN h ON cacact = p1cact AND caskuc = p1cart
      WHERE p1ssca * 100 + p1anca = 2025 AND p1moca = 8 AND p1joca = 25)
SELECT DATE '2025-08-25' AS day,
  (SELECT CAST(coalesce(sum(q), 0) AS BIGINT) FROM k WHERE n > 0 AND hang AND NOT sample) AS unloading_hanging,
  (SELECT count(DISTINCT (vgnsup, vgcqal)) FROM m WHERE vgctvg = '100' AND NOT hang AND NOT sample AND vgnsup IS NOT NULL) AS cartons_flat,
  (SELECT CAST(coalesce(sum(q), 0) AS BIGINT) FROM k WHERE n > 0 AND sample) AS samples_inbound,
  (SELECT count(DISTINCT vgnsup) FROM m WHERE vgctvg = '010') AS put_away_supports,
  (SELECT CAST(coalesce(sum(p1qpre), 0) AS BIGINT) FROM p WHERE hang) AS pick_hanging,
  (SELECT CAST(coalesce(sum(p1qpre), 0) AS BIGINT) FROM p WHERE NOT hang) AS pick_flat,
  (SELECT CAST(coalesce(sum(q), 0) AS BIGINT) FROM m WHERE vgctvg IN ('330', '340') AND hang) AS pack_hanging,
  (SELECT CAST(coalesce(sum(q), 0) AS BIGINT) FROM m WHERE vgctvg IN ('330', '340') AND NOT hang) AS pack_flat,
  (SELECT count(DISTINCT prcncol) FROM prep_parcels WHERE EXISTS (SELECT 1 FROM shipments WHERE shcdep = prccdpo
     AND shcact = prccact AND shnann = prcnann AND shnprp = prcnpre AND shttks = 1 AND CAST(shdtks AS DATE) = DATE '2025-08-25')) AS shipped_parcels
"""


def _check_sql():
    from depotflow.plans.movements import _DAY_SQL, _SIGNED_SQL
    places = ("(SELECT DISTINCT s.sunsup AS vgnsup, l.emc1em, l.emc3em FROM (SELECT DISTINCT sunsup, sunemp FROM supports) s "
              "JOIN locations l ON l.emnemp = s.sunemp)")
    zone = "(p.emc1em || repeat(' ', greatest(0, 4 - length(p.emc1em))) || coalesce(p.emc3em, ''))"
    zones = " ".join(f"WHEN {zone} = '{k}' THEN '{v}'" for k, v in PUTAWAY_ZONES.items())
    putaway = f"""
SELECT day, CASE {zones} ELSE 'OTHER' END AS zone_bucket,
  sum(CASE WHEN vgctst <> 'STD' THEN {_SIGNED_SQL} ELSE 0 END) AS units, count(DISTINCT m.vgnsup) AS supports
FROM (SELECT *, {_DAY_SQL} AS day FROM stock_moves) m LEFT JOIN {places} p ON p.vgnsup = m.vgnsup
WHERE day IS NOT NULL AND vgctvg = '010' AND {zone} IS DISTINCT FROM 'CONSIN' GROUP BY ALL"""
    hangs = "EXISTS (SELECT 1 FROM articles WHERE cacact = {} AND caskuc = {} AND cahffg = 'H')"
    wave = _DAY_SQL.replace("vgscre", "p1ssca").replace("vgacre", "p1anca").replace("vgmcre", "p1moca").replace("vgjcre", "p1joca")
    pick_pack = f"""
WITH i AS (
  SELECT day, CASE WHEN {hangs.format('vgcact', 'vgcart')} THEN 'HANGING' ELSE 'FLAT' END AS family, vgcart,
         sum({_SIGNED_SQL}) AS net, count(DISTINCT vgncol) AS parcels
  FROM (SELECT *, {_DAY_SQL} AS day FROM stock_moves) WHERE day IS NOT NULL AND vgctvg IN ('330', '340')
  GROUP BY ALL),
p AS (SELECT {wave} AS day, CASE WHEN {hangs.format('p1cact', 'p1cart')} THEN 'HANGING' ELSE 'FLAT' END AS family, p1qpre
  FROM prep_lines WHERE p1qpre > 0),
a AS (SELECT day, family, p1qpre AS picked_units, 1 AS picked_lines, 0 AS packed_units, 0 AS packed_items, 0 AS parcels FROM p
  UNION ALL SELECT day, family, 0, 0, net, 1, parcels FROM i WHERE net <> 0)
SELECT day, family, CAST(sum(picked_units) AS BIGINT) AS picked_units, CAST(sum(picked_lines) AS BIGINT) AS picked_lines,
  CAST(sum(packed_units) AS BIGINT) AS packed_units, CAST(sum(packed_items) AS BIGINT) AS packed_items, CAST(sum(parcels) AS BIGINT) AS parcels
FROM a WHERE day IS NOT NULL GROUP BY ALL"""
    shipped = """
SELECT CAST(shdtks AS DATE) AS day, count(DISTINCT prcncol) AS shipped_parcels
FROM prep_parcels JOIN shipments ON shcdep = prccdpo AND shcact = prccact AND shnann = prcnann AND shnprp = prcnpre
WHERE shttks = 1 AND shdtks IS NOT NULL
  AND EXISTS (SELECT 1 FROM prep_lines WHERE p1cdpo = prccdpo AND p1cact = prccact AND p1nanp = prcnann AND p1npre = prcnpre)
GROUP BY 1"""
    mezzanine = f"""
SELECT day, count(DISTINCT m.vgnsup) AS mezzanine_supports
FROM (SELECT *, {_DAY_SQL} AS day FROM stock_moves) m JOIN {places} p ON p.vgnsup = m.vgnsup
WHERE day IS NOT NULL AND p.emc1em LIKE 'MC%' GROUP BY day"""
    return putaway, pick_pack, shipped, mezzanine


DAILY_PUTAWAY_SQL, DAILY_PICK_PACK_SQL, DAILY_SHIPPED_PARCELS_SQL, DAILY_MEZZANINE_SQL = _check_sql()
