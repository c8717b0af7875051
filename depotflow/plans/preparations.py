"""Preparation headers, lines, splits and shipments: the outbound building blocks.

A preparation is a picking order keyed by depot, activity, year and number.
It may be split from a mother preparation into children; shipments carry the
packing and shipping state of a preparation (child row) or of the whole order
(mother row, year 0).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.codes import is_cancelled
from depotflow.functions.dates import EMPTY_PLANNED_TS, date_from_ymd, hours_between, ts_literal
from depotflow.operators.relational import width_violations
from depotflow.operators.windows import ts_lit, cutoff

PREP_KEY = ["p1cdpo", "p1cact", "p1nanp", "p1npre"]
HEADER_KEY = ["pecdpo", "pecact", "penann", "penpre"]
SHIP_KEY = ["shcdep", "shcact", "shnann", "shnprp"]


def cancelled_preparations(preparations: DataFrame) -> DataFrame:
    """Cancellation status of each preparation header.

    Cancelled means nothing to pick (``pet1pp = 0``) or cancelled by the sender
    with pieces left; unknown pieces leave it NULL.  Billing keeps only headers
    that are certainly not cancelled; the outbound flag counts NULL as '0'.
    """
    cancelled = is_cancelled()
    return preparations.select(
        *HEADER_KEY, cancelled.alias("cancelled"),
        F.when(cancelled, "1").otherwise("0").alias("cancel_flag"),
        F.coalesce(~cancelled, F.lit(False)).alias("billable"),
    ).distinct()


CANCELLED_PREPARATIONS_SQL = """
SELECT DISTINCT pecdpo, pecact, penann, penpre,
  (pet1pp = 0 OR (petsol = '1' AND pet1pp > 0)) AS cancelled,
  CASE WHEN (pet1pp = 0 OR (petsol = '1' AND pet1pp > 0)) THEN '1' ELSE '0' END AS cancel_flag,
  coalesce(NOT (pet1pp = 0 OR (petsol = '1' AND pet1pp > 0)), false) AS billable
FROM preparations
"""


def preparation_load_dates(preparations: DataFrame) -> DataFrame:
    """Load date and load code of each header, decoded from split date parts.

    NULL parts count as 0; an impossible or out-of-range date gives NULL.
    """
    part = lambda c: F.coalesce(F.col(c), F.lit(0))
    load_date = date_from_ymd(part("pessca") * 100 + part("peanca"), part("pemoca"), part("pejoca"))
    return preparations.select(*HEADER_KEY, load_date.alias("load_date"),
                               F.col("peccha").alias("load_code"))


PREPARATION_LOAD_DATES_SQL = """
WITH p AS (
  SELECT *, coalesce(pessca, 0) * 100 + coalesce(peanca, 0) AS y, coalesce(pemoca, 0) AS m, coalesce(pejoca, 0) AS d
  FROM preparations
)
SELECT pecdpo, pecact, penann, penpre,
  CASE WHEN y BETWEEN 1 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
       THEN try_cast(format('{:04d}-{:02d}-{:02d}', y, m, d) AS DATE) END AS load_date,
  peccha AS load_code
FROM p
"""


def wave_label():
    """Wave text ``CCYY-MM-DD code`` of a line; NULL if any part is NULL."""
    pad = lambda c: F.lpad(F.col(c).cast("string"), 2, "0")
    return F.concat(pad("p1ssca"), pad("p1anca"), F.lit("-"), pad("p1moca"), F.lit("-"), pad("p1joca"),
                    F.lit(" "), F.col("p1cdla"))


def order_line_summary(prep_lines: DataFrame) -> DataFrame:
    """Per order and preparation: ordered quantity, owner and grade, items starting with 7, first wave.

    Lines are first reduced per group and distinct text pair with a hash
    aggregate (text can be a grouping key but not a hash-aggregation buffer);
    only that much smaller result is sorted for the text minimum and maximum.
    """
    keys = ["p1cdpo", "p1cact", "p1nano", "p1nodp", "p1nanp", "p1npre"]
    pairs = prep_lines.groupBy(*keys, F.concat("p1cprp", "p1cqal").alias("_og"), wave_label().alias("_wave")).agg(
        F.sum("p1qodp").alias("_q"),
        F.max(F.when(F.col("p1cart").startswith("7"), 1).otherwise(0)).alias("_seven"))
    return pairs.groupBy(*keys).agg(
        F.sum("_q").alias("quantity_ordered"),
        F.max("_og").alias("owner_grade"),
        F.max("_seven").cast("int").alias("has_item_7"),
        F.min("_wave").alias("wave"),
    )


ORDER_LINE_SUMMARY_SQL = """
SELECT p1cdpo, p1cact, p1nano, p1nodp, p1nanp, p1npre,
  sum(p1qodp) AS quantity_ordered,
  max((p1cprp || p1cqal) COLLATE "C") AS owner_grade,
  CAST(max(CASE WHEN starts_with(p1cart, '7') THEN 1 ELSE 0 END) AS INTEGER) AS has_item_7,
  min((lpad(CAST(p1ssca AS VARCHAR), 2, '0') || lpad(CAST(p1anca AS VARCHAR), 2, '0') || '-' ||
       lpad(CAST(p1moca AS VARCHAR), 2, '0') || '-' || lpad(CAST(p1joca AS VARCHAR), 2, '0') || ' ' || p1cdla) COLLATE "C") AS wave
FROM prep_lines
GROUP BY p1cdpo, p1cact, p1nano, p1nodp, p1nanp, p1npre
"""


def _planned(c):
    """A planned time, with the empty-date stand-in read as NULL."""
    return F.when(c != ts_literal(EMPTY_PLANNED_TS), c)


def shipment_roles(preparations: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each header with its order's mother shipment row (``m_``) and its own child row (``c_``).

    The mother row has year 0 and is matched by order reference; the child row
    by the preparation's year and number.  Several matches give one row per
    combination; a missing row leaves its columns NULL.
    """
    cols = [c for c in shipments.columns]
    mother = shipments.filter(F.col("shnann") == 0).select(*[F.col(c).alias(f"m_{c}") for c in cols])
    child = shipments.select(*[F.col(c).alias(f"c_{c}") for c in cols])
    p = preparations
    joined = p.join(mother, (F.col("m_shcdep") == F.col("pecdpo")) & (F.col("m_shcact") == F.col("pecact"))
                    & (F.col("m_shrdor") == F.col("perodp")), "left")
    joined = joined.join(child, (F.col("c_shcdep") == F.col("pecdpo")) & (F.col("c_shcact") == F.col("pecact"))
                         & (F.col("c_shnann") == F.col("penann")) & (F.col("c_shnprp") == F.col("penpre")),
                         "left")
    return joined


def inherit_shipment(preparations: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment attributes of each preparation, each taken by its own precedence rule.

    Country: mother first.  Urgency: child first.  Invoice code: the child row's
    value whenever a child row exists, even NULL.  Packed time: the child's,
    only when flagged packed.  Planned packing: first real date, mother first.
    Carrier: mother only.  EU flag: 'CEE' when the mother's (else the child's)
    flag is '1', otherwise 'EXTRA'.
    """
    j = shipment_roles(preparations, shipments)
    return j.select(
        *HEADER_KEY,
        F.coalesce("m_shpayd", "c_shpayd").alias("country"),
        F.coalesce("c_shturg", "m_shturg").alias("urgent"),
        F.col("c_shcinv").alias("invoice_code"),
        F.when(F.col("c_shttkp") == 1, F.col("c_shdtkp")).alias("packed_time"),
        F.coalesce(_planned(F.col("m_shdipa")), _planned(F.col("c_shdipa"))).alias("planned_packing"),
        F.col("m_shctrp").alias("carrier"),
        F.when(F.coalesce("m_shtcee", "c_shtcee") == "1", "CEE").otherwise("EXTRA").alias("flag_cee"),
    )


INHERIT_SHIPMENT_SQL = """
SELECT p.pecdpo, p.pecact, p.penann, p.penpre,
  coalesce(m.shpayd, c.shpayd) AS country,
  coalesce(c.shturg, m.shturg) AS urgent,
  c.shcinv AS invoice_code,
  CASE WHEN c.shttkp = 1 THEN c.shdtkp END AS packed_time,
  coalesce(nullif(m.shdipa, TIMESTAMP '0001-01-01 00:00:00'), nullif(c.shdipa, TIMESTAMP '0001-01-01 00:00:00')) AS planned_packing,
  m.shctrp AS carrier,
  CASE WHEN coalesce(m.shtcee, c.shtcee) = '1' THEN 'CEE' ELSE 'EXTRA' END AS flag_cee
FROM preparations p
LEFT JOIN shipments m ON m.shcdep = p.pecdpo AND m.shcact = p.pecact AND m.shnann = 0 AND m.shrdor = p.perodp
LEFT JOIN shipments c ON c.shcdep = p.pecdpo AND c.shcact = p.pecact AND c.shnann = p.penann AND c.shnprp = p.penpre
"""


def carrier_width_violations(preparations: DataFrame, shipments: DataFrame) -> DataFrame:
    """Values that would overflow the outbound fact's declared widths, per column.

    A load must write nothing while any count is above zero.
    """
    inherited = inherit_shipment(preparations, shipments)
    flags = cancelled_preparations(preparations)
    a = width_violations(inherited, {"carrier": 4, "flag_cee": 3})
    b = width_violations(flags, {"cancel_flag": 1})
    return a.unionByName(b)


CARRIER_WIDTH_VIOLATIONS_SQL = """
WITH i AS ({inherit}), c AS ({cancelled})
SELECT 'carrier' AS column_name, 4 AS width, count(*) FILTER (WHERE length(carrier) > 4) AS violations,
       min(carrier) FILTER (WHERE length(carrier) > 4) AS example FROM i
UNION ALL
SELECT 'flag_cee', 3, count(*) FILTER (WHERE length(flag_cee) > 3), min(flag_cee) FILTER (WHERE length(flag_cee) > 3) FROM i
UNION ALL
SELECT 'cancel_flag', 1, count(*) FILTER (WHERE length(cancel_flag) > 1), min(cancel_flag) FILTER (WHERE length(cancel_flag) > 1) FROM c
""".format(inherit=INHERIT_SHIPMENT_SQL, cancelled=CANCELLED_PREPARATIONS_SQL)


def changed_lines_extract(prep_lines: DataFrame, shipments: DataFrame,
                          watermark: datetime | str | None = None, overlap_hours: int = 4) -> DataFrame:
    """Preparations whose lines or shipment changed since ``watermark`` less the overlap.

    These are the driving rows of an incremental billing run.  The changed keys
    are found first from filtered scans (the bound reaches the Parquet reader),
    then only those preparations are aggregated over all their lines.
    """
    bound = ts_lit(cutoff(watermark, overlap_hours))
    line_keys = prep_lines.filter(F.col("hvr_change_time") >= bound).select(*PREP_KEY)
    ship_keys = shipments.filter(F.col("hvr_change_time") >= bound).select(
        *[F.col(s).alias(p) for s, p in zip(SHIP_KEY, PREP_KEY)])
    keys = line_keys.unionByName(ship_keys).distinct()
    lines = prep_lines.join(keys, PREP_KEY, "left_semi")
    line_agg = lines.groupBy(*PREP_KEY).agg(F.max("hvr_change_time").alias("line_changed"))
    ship_agg = (shipments.select(*[F.col(s).alias(p) for s, p in zip(SHIP_KEY, PREP_KEY)], "hvr_change_time")
                .join(keys, PREP_KEY, "left_semi")
                .groupBy(*PREP_KEY).agg(F.max("hvr_change_time").alias("ship_changed")))
    return line_agg.join(ship_agg, PREP_KEY, "left")


CHANGED_LINES_EXTRACT_SQL = """
WITH l AS (SELECT p1cdpo, p1cact, p1nanp, p1npre, max(hvr_change_time) AS line_changed
           FROM prep_lines GROUP BY ALL),
     s AS (SELECT shcdep, shcact, shnann, shnprp, max(hvr_change_time) AS ship_changed
           FROM shipments GROUP BY ALL)
SELECT l.p1cdpo, l.p1cact, l.p1nanp, l.p1npre, l.line_changed, s.ship_changed
FROM l LEFT JOIN s ON s.shcdep = l.p1cdpo AND s.shcact = l.p1cact AND s.shnann = l.p1nanp AND s.shnprp = l.p1npre
WHERE l.line_changed >= TIMESTAMP '1899-12-31 20:00:00' OR s.ship_changed >= TIMESTAMP '1899-12-31 20:00:00'
"""


def order_split_profile(prep_splits: DataFrame) -> DataFrame:
    """Orders counted by their number of child preparations, per activity."""
    splits = prep_splits.distinct()
    not_self = ~((F.col("kpnacr") == F.col("kpnaor")) & (F.col("kpnpcr") == F.col("kpnpor")))
    per_order = splits.groupBy("kpcdep", "kpcact", "kprodp", "kpnaor", "kpnpor").agg(
        F.count_distinct(F.when(not_self, F.col("kpnacr")), F.when(not_self, F.col("kpnpcr")))
        .alias("children"))
    return per_order.groupBy("kpcact", "children").agg(F.count(F.lit(1)).alias("orders"))


ORDER_SPLIT_PROFILE_SQL = """
WITH s AS (SELECT DISTINCT * FROM prep_splits),
o AS (
  SELECT kpcdep, kpcact, kprodp, kpnaor, kpnpor,
    count(DISTINCT CASE WHEN NOT (kpnacr = kpnaor AND kpnpcr = kpnpor) THEN (kpnacr, kpnpcr) END) AS children
  FROM s GROUP BY kpcdep, kpcact, kprodp, kpnaor, kpnpor
)
SELECT kpcact, children, count(*) AS orders FROM o GROUP BY kpcact, children
"""


def _shipped_child_rows(shipments: DataFrame) -> DataFrame:
    return (shipments.filter((F.col("shnann") != 0) & (F.col("shttkp") == 1) & (F.col("shttks") == 1)
                             & F.col("shdtkp").isNotNull() & F.col("shdtks").isNotNull())
            .withColumn("hours", hours_between("shdtks", "shdtkp")))


def shipment_lead_times(shipments: DataFrame) -> DataFrame:
    """Packing-to-shipping hours of shipped preparations per carrier and country."""
    return _shipped_child_rows(shipments).groupBy("shctrp", "shpayd").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"))


SHIPMENT_LEAD_TIMES_SQL = """
SELECT shctrp, shpayd, count(*) AS shipments,
  avg(epoch_us(shdtks) - epoch_us(shdtkp)) / 3600000000.0 AS avg_hours,
  max(epoch_us(shdtks) - epoch_us(shdtkp)) / 3600000000.0 AS max_hours
FROM shipments
WHERE shnann <> 0 AND shttkp = 1 AND shttks = 1 AND shdtkp IS NOT NULL AND shdtks IS NOT NULL
GROUP BY shctrp, shpayd
"""


def approx_lead_time_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of packing-to-shipping hours per carrier.

    ``percentile_approx`` keeps a bounded sketch per carrier, so a carrier with
    a third of all shipments costs no more memory than a small one; the rank
    error is at most ``1 / accuracy`` of the carrier's count.
    """
    return _shipped_child_rows(shipments).groupBy("shctrp").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_q"),
    ).select("shctrp", "shipments", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
