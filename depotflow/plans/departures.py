"""From order to truck: the events of each preparation, and which departures can leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import is_cancelled
from depotflow.functions.dates import EMPTY_PLANNED_TS, hours_between, ts_literal
from depotflow.plans.preparations import HEADER_KEY, PREP_KEY, SHIP_KEY, preparation_load_dates
from depotflow.sources.schemas import NATURAL_KEYS

# Milestones of a shipment in their usual order, with their time and the flag that it needs.
MILESTONES = {"created": ("shdcor", None), "packed": ("shdtkp", "shttkp"), "shipped": ("shdtks", "shttks"),
              "invoiced": ("shdinv", None), "delivered": ("shddel", None)}


def _own_shipments(shipments: DataFrame, *columns: str) -> DataFrame:
    """Shipment rows under the key names of the preparation that they belong to."""
    return shipments.select(*[F.col(s).alias(h) for s, h in zip(SHIP_KEY, HEADER_KEY)], *columns)


def preparation_events(preparations: DataFrame, shipments: DataFrame) -> DataFrame:
    """One row per preparation and milestone with a time, in order, with the hours since the one before.

    The few milestones of a preparation are ordered within its row, so the only
    shuffle is that of the join.
    """
    def event(rank: int, time: str, flag: str | None):
        known = F.col(time) != ts_literal(EMPTY_PLANNED_TS)
        return F.when(known if flag is None else known & (F.col(flag) == 1), F.struct(F.col(time).alias("at"), F.lit(rank).alias("rank")))

    columns = [c for pair in MILESTONES.values() for c in pair if c]
    events = F.array(*[event(rank, *of) for rank, of in enumerate(MILESTONES.values())])
    rows = preparations.select(*HEADER_KEY).join(_own_shipments(shipments, *columns), HEADER_KEY)
    rows = rows.select(*HEADER_KEY, F.array_sort(F.array_compact(events)).alias("events"))
    rows = rows.select(*HEADER_KEY, "events", F.posexplode("events").alias("place", "event"))
    before = F.get("events", F.col("place") - 1)["at"]
    name = F.get(F.array(*map(F.lit, MILESTONES)), F.col("event.rank"))
    return rows.select(*HEADER_KEY, (F.col("place") + 1).alias("position"), name.alias("milestone"), F.col("event.at").alias("event_time"),
                       hours_between("event.at", before).alias("hours_since_previous"))


PREPARATION_EVENTS_SQL = """
WITH e AS (
  SELECT p.pecdpo, p.pecact, p.penann, p.penpre, m.rank, m.milestone, m.moment
  FROM preparations p JOIN shipments s ON shcdep = pecdpo AND shcact = pecact AND shnann = penann AND shnprp = penpre,
  LATERAL (VALUES (1, 'created', shdcor), (2, 'packed', CASE WHEN shttkp = 1 THEN shdtkp END),
    (3, 'shipped', CASE WHEN shttks = 1 THEN shdtks END), (4, 'invoiced', shdinv), (5, 'delivered', shddel)) m(rank, milestone, moment)
  WHERE m.moment <> TIMESTAMP '0001-01-01 00:00:00')
SELECT pecdpo, pecact, penann, penpre, CAST(row_number() OVER w AS INTEGER) AS position, milestone, moment AS event_time,
  (epoch_us(moment) - epoch_us(lag(moment) OVER w)) / 3600000000.0 AS hours_since_previous
FROM e WINDOW w AS (PARTITION BY pecdpo, pecact, penann, penpre ORDER BY moment, rank)
"""


def distinct_lines(prep_lines: DataFrame, *columns: str) -> DataFrame:
    """Preparation lines without their replayed copies: the natural key and the given columns."""
    key = NATURAL_KEYS["prep_lines"]
    return prep_lines.select(*key, *[c for c in columns if c not in key]).distinct()


def truck_readiness(preparations: DataFrame, prep_lines: DataFrame, shipments: DataFrame, prep_parcels: DataFrame) -> DataFrame:
    """Per depot, load date and destination: preparations by state, pieces still open and parcels ready.

    A preparation is cancelled, shipped, packed or open, whichever holds first.
    Lines and parcels are summed before they meet the departures; the parcels of a
    departure are counted over distinct pairs, so none is counted twice.
    """
    heads = preparation_load_dates(preparations).filter(F.col("load_date").isNotNull()).distinct()
    heads = heads.join(preparations.select(*HEADER_KEY, "pecdes", is_cancelled().alias("gone")).distinct(), HEADER_KEY)
    as_header = dict(zip(PREP_KEY, HEADER_KEY))
    lines = distinct_lines(prep_lines, "p1qodp").groupBy(*PREP_KEY).agg(F.sum("p1qodp").alias("pieces")).withColumnsRenamed(as_header)
    sent = _own_shipments(shipments, "shttkp", "shttks").groupBy(*HEADER_KEY).agg(F.max("shttkp").alias("shttkp"), F.max("shttks").alias("shttks"))
    state = (F.when(F.col("gone"), "cancelled").when(F.col("shttks") == 1, "shipped").when(F.col("shttkp") == 1, "packed").otherwise("open"))
    rows = heads.join(lines, HEADER_KEY).join(sent, HEADER_KEY, "left").withColumn("state", state)
    departure = ["pecdpo", "load_date", "pecdes"]
    counts = rows.groupBy(*departure).agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in ("cancelled", "shipped", "packed", "open")],
        F.sum(F.when(F.col("state") == "open", F.col("pieces"))).alias("open_pieces"), F.lit(0).cast("long").alias("parcels"))
    keys = ["prccdpo", "prccact", "prcnann", "prcnpre"]
    parcels = prep_parcels.select(*[F.col(k).alias(h) for k, h in zip(keys, HEADER_KEY)], "prcncol")
    ready = (rows.filter("state = 'packed'").join(parcels, HEADER_KEY).select(*departure, "prcncol").filter("prcncol is not null").distinct()
             .groupBy(*departure).agg(F.count("*").alias("parcels")))
    both = counts.unionByName(ready, allowMissingColumns=True).groupBy(*departure).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cancelled", "shipped", "packed", "open", "open_pieces", "parcels")])
    status = F.when(F.col("open") > 0, "WAITING").when(F.col("packed") > 0, "READY").when(F.col("shipped") > 0, "LEFT").otherwise("EMPTY")
    return both.withColumn("status", status)


TRUCK_READINESS_SQL = """
WITH l AS (SELECT p1cdpo, p1cact, p1nanp, p1npre, sum(p1qodp) AS pieces FROM (
    SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1nann, p1nlpr, p1qodp FROM prep_lines) GROUP BY ALL),
p AS (
  SELECT DISTINCT pecdpo, pecact, penann, penpre, pecdes, l.pieces, try_cast(format('{:04d}-{:02d}-{:02d}', coalesce(pessca, 0) * 100
      + coalesce(peanca, 0), coalesce(pemoca, 0), coalesce(pejoca, 0)) AS DATE) AS load_date,
    CASE WHEN pet1pp = 0 OR (petsol = '1' AND pet1pp > 0) THEN 'c' WHEN shttks = 1 THEN 's' WHEN shttkp = 1 THEN 'p' ELSE 'o' END AS state
  FROM preparations JOIN l ON p1cdpo = pecdpo AND p1cact = pecact AND p1nanp = penann AND p1npre = penpre
  LEFT JOIN shipments ON shcdep = pecdpo AND shcact = pecact AND shnann = penann AND shnprp = penpre
  WHERE coalesce(pessca, 0) * 100 + coalesce(peanca, 0) BETWEEN 1 AND 9999),
n AS (SELECT pecdpo, load_date, pecdes, count(DISTINCT prcncol) AS parcels FROM p JOIN prep_parcels
  ON prccdpo = pecdpo AND prccact = pecact AND prcnann = penann AND prcnpre = penpre WHERE state = 'p' GROUP BY ALL),
d AS (SELECT pecdpo, load_date, pecdes, count(*) FILTER (state = 'c') AS cancelled, count(*) FILTER (state = 's') AS shipped,
    count(*) FILTER (state = 'p') AS packed, count(*) FILTER (state = 'o') AS open,
    CAST(coalesce(sum(pieces) FILTER (state = 'o'), 0) AS BIGINT) AS open_pieces
  FROM p WHERE load_date IS NOT NULL GROUP BY ALL)
SELECT d.*, coalesce(parcels, 0) AS parcels,
  CASE WHEN open > 0 THEN 'WAITING' WHEN packed > 0 THEN 'READY' WHEN shipped > 0 THEN 'LEFT' ELSE 'EMPTY' END AS status
FROM d LEFT JOIN n ON n.pecdpo IS NOT DISTINCT FROM d.pecdpo AND n.load_date = d.load_date AND n.pecdes IS NOT DISTINCT FROM d.pecdes
"""


def stock_shortages(prep_lines: DataFrame, preparations: DataFrame, shipments: DataFrame, stock_rows: DataFrame) -> DataFrame:
    """Items of a depot and activity whose open orders exceed the free stock, and by how much.

    Open are the lines of preparations that are neither cancelled nor packed; free
    is on-hand stock that no line holds and the order system sees.  Lines are
    summed per preparation and item first, so a very busy item never lies in one task.
    """
    from depotflow.functions.codes import ON_HAND_STOCK_TYPE, visibility
    place = ["depot", "activity", "item"]
    heads = preparations.filter(~is_cancelled()).select(*[F.col(h).alias(p) for h, p in zip(HEADER_KEY, PREP_KEY)])
    packed = shipments.filter("shttkp = 1").select(*[F.col(s).alias(p) for s, p in zip(SHIP_KEY, PREP_KEY)])
    lines = distinct_lines(prep_lines, "p1cart", "p1qodp").filter(F.col("p1cart").isNotNull())
    asked = (lines.join(heads, PREP_KEY, "left_semi").join(packed, PREP_KEY, "left_anti")
             .groupBy(*PREP_KEY, "p1cart").agg(F.sum("p1qodp").alias("q"))
             .groupBy(F.col("p1cdpo").alias("depot"), F.col("p1cact").alias("activity"), F.col("p1cart").alias("item"))
             .agg(F.count("*").alias("preparations"), F.coalesce(F.sum("q"), F.lit(0)).alias("demanded")))
    free = (stock_rows.filter((F.col("gectst") == ON_HAND_STOCK_TYPE) & (F.col("genprl") == 0) & (visibility() == "VISIBLE"))
            .groupBy(F.col("gecdpo").alias("depot"), F.col("gecact").alias("activity"), F.col("gecart").alias("item"))
            .agg(F.sum("geqgei").alias("available")))
    both = asked.join(free, place, "left").withColumn("available", F.coalesce("available", F.lit(0)))
    return both.withColumn("missing", F.col("demanded") - F.col("available")).filter("missing > 0")


def _shortages_sql() -> str:
    from depotflow.plans.stock import STOCK_VISIBILITY_SQL
    return f"""
WITH v AS ({STOCK_VISIBILITY_SQL}),
a AS (SELECT p1cdpo, p1cact, p1cart, count(DISTINCT (p1nanp, p1npre)) AS preparations, coalesce(sum(p1qodp), 0) AS demanded
  FROM (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1nann, p1nlpr, p1cart, p1qodp FROM prep_lines) l
  WHERE p1cart IS NOT NULL AND EXISTS (SELECT 1 FROM preparations WHERE pecdpo = p1cdpo AND pecact = p1cact AND penann = p1nanp
      AND penpre = p1npre AND NOT (pet1pp = 0 OR (petsol = '1' AND pet1pp > 0)))
    AND NOT EXISTS (SELECT 1 FROM shipments WHERE shcdep = p1cdpo AND shcact = p1cact AND shnann = p1nanp AND shnprp = p1npre AND shttkp = 1)
  GROUP BY ALL),
f AS (SELECT gecdpo, gecact, gecart, sum(geqgei) AS available FROM stock_rows WHERE gectst = '200' AND genprl = 0
  AND gengei IN (SELECT gengei FROM v WHERE sap_visibility = 'VISIBLE') GROUP BY ALL)
SELECT p1cdpo AS depot, p1cact AS activity, p1cart AS item, preparations, CAST(demanded AS BIGINT) AS demanded,
  CAST(coalesce(available, 0) AS BIGINT) AS available, CAST(demanded - coalesce(available, 0) AS BIGINT) AS missing
FROM a LEFT JOIN f ON gecdpo = p1cdpo AND gecact = p1cact AND gecart = p1cart WHERE demanded > coalesce(available, 0)
"""


STOCK_SHORTAGES_SQL = _shortages_sql()
