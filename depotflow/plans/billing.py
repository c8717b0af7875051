"""Value-added-service (VAS) billing.

A customer order can request services (gift wrap, tags, ...) per order line in
up to 25 slots.  Requests are recorded against the order's mother
preparation; the warehouse bills, per packed preparation and service code, the
requested quantity capped by the quantity actually prepared.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.codes import (brand_label, capped, is_cancelled, padded_id, service_cluster,
                                       service_cluster_legacy, service_code)
from depotflow.functions.dates import NO_CHANGE_TS, floor_nulls, latest_change
from depotflow.operators.relational import key_violations
from depotflow.operators.windows import NO_WATERMARK, change_window
from depotflow.plans.preparations import PREP_KEY, SHIP_KEY, HEADER_KEY, cancelled_preparations
from depotflow.sources.schemas import SLOT_COLUMNS

LINE_KEY = ["clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clnlpr", "clcart"]

# Key of the billing fact: one row per preparation, service and billing attributes.
BILLING_KEY = ["p1cdpo", "p1cact", "p1nanp", "p1npre", "vas_code", "activity_date",
               "preparation_mother", "sap_orderid", "vas_cluster", "brand", "owner", "grade"]

# The coarser key the billing fact was first merged on.
BILLING_MERGE_KEY = ["p1cdpo", "p1cact", "p1nanp", "p1npre", "vas_code"]

BILLING_COLUMNS = ["version", "quantity_pre", "quantity_fix", "activity_date", "preparation_child",
                   "preparation_mother", "sap_orderid", "vas_cluster", "brand", "owner", "grade",
                   "p1cdpo", "p1cact", "p1nanp", "p1npre", "vas_code", "updated_ts"]


def _ship_as_prep(shipments: DataFrame) -> DataFrame:
    return shipments.select(*[F.col(s).alias(p) for s, p in zip(SHIP_KEY, PREP_KEY)],
                            *[c for c in shipments.columns if c not in SHIP_KEY])


def prepared_lines(prep_lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Prepared quantity per preparation, item, owner and grade, for preparations with a shipment row.

    Lines are brought together by preparation, so that one shuffle serves both their
    sums and the join; shipment rows are counted per preparation, and a group
    counts once per matching shipment row.
    """
    lines = (prep_lines.filter(F.col("p1qpre") > 0)
             .select(*PREP_KEY, "p1cart", "p1cprp", "p1cqal", "p1qpre", "hvr_change_time").repartition(*PREP_KEY)
             .groupBy(*PREP_KEY, "p1cart", "p1cprp", "p1cqal")
             .agg(F.sum("p1qpre").alias("_q"), F.max("hvr_change_time").alias("line_changed")))
    ships = (_ship_as_prep(shipments).groupBy(*PREP_KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.max("hvr_change_time").alias("ship_changed")))
    return lines.join(ships, PREP_KEY, "inner").select(
        *PREP_KEY, "p1cart", "p1cprp", "p1cqal", (F.col("_q") * F.col("_n")).alias("quantity"),
        "line_changed", "ship_changed")


PREPARED_LINES_SQL = """
SELECT p1cdpo, p1cact, p1nanp, p1npre, p1cart, p1cprp, p1cqal, sum(p1qpre) AS quantity,
       max(l.hvr_change_time) AS line_changed, max(s.hvr_change_time) AS ship_changed
FROM prep_lines l JOIN shipments s ON s.shcdep = l.p1cdpo AND s.shcact = l.p1cact AND s.shnann = l.p1nanp AND s.shnprp = l.p1npre
WHERE p1qpre > 0
GROUP BY p1cdpo, p1cact, p1nanp, p1npre, p1cart, p1cprp, p1cqal
"""


def split_matches(prep_splits: DataFrame) -> DataFrame:
    """Winning split matches per preparation key, from one scan of the split table.

    Every split row names a child and a mother; a preparation matched as a
    child keeps only its child matches, otherwise its mother matches.  Equal
    matches are reduced to one where they are read, so even an order split into
    a huge number of children sends few rows to the task that ranks them.
    """
    role = lambda year, number, rank: F.struct(F.col(year).alias("p1nanp"), F.col(number).alias("p1npre"), F.lit(rank).alias("rank"))
    matches = prep_splits.select(
        F.col("kpcdep").alias("p1cdpo"), F.col("kpcact").alias("p1cact"),
        F.inline(F.array(role("kpnacr", "kpnpcr", 1), role("kpnaor", "kpnpor", 2))),
        F.col("kprodp").alias("sap_orderid"), F.col("kpnaor").alias("mother_year"), F.col("kpnpor").alias("mother_number")).distinct()
    best = F.min("rank").over(Window.partitionBy(*PREP_KEY))
    return (matches.withColumn("best", best).filter("rank = best")
            .select(*PREP_KEY, "sap_orderid", "mother_year", "mother_number",
                    F.when(F.col("rank") == 1, "CHILD").otherwise("MOTHER").alias("prepa_type")))


def mother_of(preps: DataFrame, prep_splits: DataFrame) -> DataFrame:
    """Order reference and mother preparation of each row of ``preps`` (keyed by preparation).

    A split row naming the preparation as child wins; otherwise rows naming it
    as mother; otherwise NULL (tagged MOTHER).  One row per distinct winning
    match; other columns of ``preps`` are kept.
    """
    out = preps.join(split_matches(prep_splits), PREP_KEY, "left")
    return out.withColumn("prepa_type", F.coalesce("prepa_type", F.lit("MOTHER")))


def resolve_mother(prep_lines: DataFrame, prep_splits: DataFrame) -> DataFrame:
    """For each preparation with lines, its order reference and mother preparation, tagged CHILD or MOTHER."""
    return mother_of(prep_lines.select(*PREP_KEY).distinct(), prep_splits)


RESOLVE_MOTHER_SQL = """
WITH p AS (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre FROM prep_lines),
c AS (SELECT DISTINCT kpcdep, kpcact, kpnacr, kpnpcr, kprodp, kpnaor, kpnpor FROM prep_splits),
m AS (SELECT DISTINCT kpcdep, kpcact, kprodp, kpnaor, kpnpor FROM prep_splits)
SELECT p.*, c.kprodp AS sap_orderid, c.kpnaor AS mother_year, c.kpnpor AS mother_number, 'CHILD' AS prepa_type
FROM p JOIN c ON c.kpcdep = p.p1cdpo AND c.kpcact = p.p1cact AND c.kpnacr = p.p1nanp AND c.kpnpcr = p.p1npre
UNION ALL
SELECT p.*, m.kprodp, m.kpnaor, m.kpnpor, 'MOTHER'
FROM p LEFT JOIN m ON m.kpcdep = p.p1cdpo AND m.kpcact = p.p1cact AND m.kpnaor = p.p1nanp AND m.kpnpor = p.p1npre
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.kpcdep = p.p1cdpo AND c.kpcact = p.p1cact AND c.kpnacr = p.p1nanp AND c.kpnpcr = p.p1npre)
"""


def launched() -> Column:
    """Launched request: launch flag neither NULL nor a single blank."""
    return F.col("clslan") != " "


def service_lines(service_requests: DataFrame) -> DataFrame:
    """Launched request lines per order line, item and full 25-slot combination."""
    return (service_requests.filter(launched())
            .groupBy(*LINE_KEY, *SLOT_COLUMNS)
            .agg(F.sum("clqppp").alias("requested"), F.max("hvr_change_time").alias("last_change")))


SERVICE_LINES_SQL = """
SELECT clcdpo, clcact, clrcde, clnanp, clnpre, clnlpr, clcart, {slots},
       sum(clqppp) AS requested, max(hvr_change_time) AS last_change
FROM service_requests WHERE clslan <> ' '
GROUP BY ALL
""".format(slots=", ".join(SLOT_COLUMNS))


def service_slot_positions(service_requests: DataFrame) -> DataFrame:
    """One row per filled request slot with its position 1..25; blank values are kept."""
    exploded = service_requests.select(
        "clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clnlpr", "clcart", "clqppp",
        F.posexplode(F.array(*SLOT_COLUMNS)).alias("_pos", "value"))
    return exploded.filter(F.col("value").isNotNull()).select(
        "clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clnlpr", "clcart", "clqppp",
        (F.col("_pos") + 1).cast("int").alias("slot"), "value")


SERVICE_SLOT_POSITIONS_SQL = """
SELECT clcdpo, clcact, clrcde, clnanp, clnpre, clnlpr, clcart, clqppp,
       CAST(substr(slot_name, 5) AS INTEGER) AS slot, value
FROM service_requests UNPIVOT (value FOR slot_name IN ({slots}))
""".format(slots=", ".join(SLOT_COLUMNS))


def catalog_clusters(service_catalog: DataFrame) -> DataFrame:
    """Cluster per trimmed catalog code (the greatest when two entries trim alike)."""
    return (service_catalog.select(F.trim("vtctva").alias("vas_code"),
                                   service_cluster("vtdvas").alias("vas_cluster"))
            .groupBy("vas_code").agg(F.max("vas_cluster").alias("vas_cluster")))


def vas_cluster_text(service_catalog: DataFrame) -> DataFrame:
    """Service cluster of every catalog code under the current and the legacy rule."""
    return service_catalog.select(F.trim("vtctva").alias("vas_code"),
                                  service_cluster("vtdvas").alias("cluster"),
                                  service_cluster_legacy("vtdvas").alias("cluster_legacy"))


VAS_CLUSTER_TEXT_SQL = """
SELECT trim(vtctva) AS vas_code,
  replace(split_part(vtdvas, '#', 2), ')', '') AS cluster,
  nullif(replace(CASE WHEN strpos(vtdvas, '#') = 0 THEN vtdvas ELSE substr(vtdvas, strpos(vtdvas, '#') + 1) END, ')', ''), '') AS cluster_legacy
FROM service_catalog
"""


def slot_codes(lines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per request slot that holds a code: ``keep`` columns plus ``vas_code``.

    NULL slots and slots whose first 7 characters are blank are dropped; a code
    in two slots gives two rows.
    """
    exploded = lines.select(*keep, F.explode(F.array(*SLOT_COLUMNS)).alias("_slot"))
    return (exploded.filter(F.col("_slot").isNotNull() & (service_code("_slot") != ""))
            .select(*keep, service_code("_slot").alias("vas_code")))


def launched_codes(service_requests: DataFrame, keep: list[str]) -> DataFrame:
    """One row per code-bearing slot of every launched request row, with its quantity and change time.

    Summing these rows per code equals summing the identical-row groups first
    and then their slots (addition distributes), so the 25 slot texts never
    travel through a shuffle as a grouping key.
    """
    rows = service_requests.filter(launched()).select(
        *keep, F.col("clqppp").alias("requested"), F.col("hvr_change_time").alias("last_change"), *SLOT_COLUMNS)
    return slot_codes(rows, keep + ["requested", "last_change"])


def service_quantities(service_requests: DataFrame, service_catalog: DataFrame) -> DataFrame:
    """Requested service quantity per mother preparation, order, item and service code."""
    keep = ["clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clcart"]
    codes = launched_codes(service_requests, keep)
    # dealt out by what the prepared lines are joined on, so that sums and join share a shuffle
    out = codes.join(catalog_clusters(service_catalog), "vas_code", "left").repartition("clcdpo", "clcact", "clcart", "clrcde", "clnanp", "clnpre")
    # one cluster per code, so grouping by it keeps the aggregate hash-based
    return out.groupBy("clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clcart", "vas_code", "vas_cluster").agg(
        F.sum("requested").alias("requested"),
        F.max(floor_nulls("last_change", NO_CHANGE_TS)).alias("changed")).select(
        "clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clcart", "vas_code", "requested", "vas_cluster", "changed")


SERVICE_QUANTITIES_SQL = """
WITH g AS ({lines}),
u AS (SELECT clcdpo, clcact, clrcde, clnanp, clnpre, clcart, requested, last_change, v
      FROM g UNPIVOT (v FOR pos IN ({slots}))),
c AS (SELECT trim(vtctva) AS code, max(replace(split_part(vtdvas, '#', 2), ')', '')) AS cl FROM service_catalog GROUP BY 1)
SELECT clcdpo, clcact, clrcde, clnanp, clnpre, clcart, trim(substr(v, 1, 7)) AS vas_code,
       sum(requested) AS requested, max(c.cl) AS vas_cluster,
       max(coalesce(last_change, TIMESTAMP '1900-01-01 00:00:01')) AS changed
FROM u LEFT JOIN c ON c.code = trim(substr(v, 1, 7))
WHERE trim(substr(v, 1, 7)) <> ''
GROUP BY clcdpo, clcact, clrcde, clnanp, clnpre, clcart, trim(substr(v, 1, 7))
""".format(lines=SERVICE_LINES_SQL, slots=", ".join(SLOT_COLUMNS))


def unknown_service_codes(service_requests: DataFrame, service_catalog: DataFrame) -> DataFrame:
    """Requested codes that match no catalog code, launched or not.

    Each request row contributes its distinct codes once, with the number of
    slots holding each, so no row identifier is needed to count requests.
    """
    codes = F.filter(F.transform(F.array(*SLOT_COLUMNS), lambda s: F.trim(F.substring(s, 1, 7))),
                     lambda c: c.isNotNull() & (c != ""))
    rows = service_requests.select(F.coalesce("clqppp", F.lit(0)).alias("q"), codes.alias("codes"))
    per_row = rows.select("q", "codes", F.explode(F.array_distinct("codes")).alias("code"))
    per_row = per_row.select("code", "q", F.size(F.filter("codes", lambda c: c == F.col("code"))).alias("n"))
    known = service_catalog.select(F.trim("vtctva").alias("code"))
    return (per_row.join(known, "code", "left_anti")
            .groupBy("code")
            .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("requests"),
                 F.sum(F.col("n") * F.col("q")).alias("requested")))


UNKNOWN_SERVICE_CODES_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, coalesce(clqppp, 0) AS q, {slots} FROM service_requests),
u AS (SELECT rid, q, trim(substr(v, 1, 7)) AS code FROM r UNPIVOT (v FOR pos IN ({slots})))
SELECT code, count(*) AS occurrences, count(DISTINCT rid) AS requests, sum(q) AS requested
FROM u WHERE code <> '' AND code NOT IN (SELECT trim(vtctva) FROM service_catalog WHERE vtctva IS NOT NULL)
GROUP BY code
""".format(slots=", ".join(SLOT_COLUMNS))


def with_requests(prepared: DataFrame, prep_splits: DataFrame, service_requests: DataFrame,
                  service_catalog: DataFrame) -> DataFrame:
    """Prepared lines with each service requested for their item at their mother preparation.

    Mothers join the prepared lines themselves, so these are computed once.
    Requests are reduced to one row per order line group and code
    (``service_quantities``) before they meet the lines, so the join carries
    aggregates rather than request rows.
    """
    asked = service_quantities(service_requests, service_catalog).withColumnRenamed("changed", "vas_changed")
    on = ((F.col("clcdpo") == F.col("p1cdpo")) & (F.col("clcact") == F.col("p1cact"))
          & (F.col("clcart") == F.col("p1cart")) & (F.col("clrcde") == F.col("sap_orderid"))
          & (F.col("clnanp") == F.col("mother_year")) & (F.col("clnpre") == F.col("mother_number")))
    return prepared.join(split_matches(prep_splits), PREP_KEY).join(asked, on)


def billing_vas(prep_lines: DataFrame, shipments: DataFrame, prep_splits: DataFrame,
                service_requests: DataFrame, service_catalog: DataFrame, preparations: DataFrame,
                articles: DataFrame, window: tuple | None = None) -> DataFrame:
    """Prepared and billable quantity per preparation and service code.

    Billable is the requested quantity capped by the prepared quantity of each
    item (NULL when nothing was requested), summed over items.  Only packed,
    non-hallmarked, certainly-not-cancelled preparations bill.  ``updated_ts``
    is the latest change of line, shipment and request; ``window`` keeps
    result rows whose ``updated_ts`` lies in ``[start, end)``.
    """
    ships = (_ship_as_prep(shipments)
             .filter((F.col("shttkp") == 1) & (F.col("shthmk") != 1))
             .select(*PREP_KEY, "shdtkp", F.col("hvr_change_time").alias("sh_changed")))
    headers = preparations.filter(~is_cancelled()).select(
        *[F.col(h).alias(p) for h, p in zip(HEADER_KEY, PREP_KEY)])
    items = articles.select(F.col("cacact").alias("p1cact"), F.col("caskuc").alias("p1cart"), "cabrdc")
    # all joins by preparation come first, so they share one partitioning
    packed = prepared_lines(prep_lines, shipments).join(ships, PREP_KEY).join(headers, PREP_KEY, "left_semi")
    j = (with_requests(packed, prep_splits, service_requests, service_catalog)
         .join(items, ["p1cact", "p1cart"], "left"))
    grouped = j.groupBy(
        F.lit("1.0").alias("version"),
        F.col("shdtkp").cast("date").alias("activity_date"),
        F.coalesce(padded_id("p1nanp", "p1npre"), F.lit(" ")).alias("preparation_child"),
        F.coalesce(padded_id("clnanp", "clnpre"), F.lit(" ")).alias("preparation_mother"),
        F.col("clrcde").alias("sap_orderid"), "vas_cluster",
        brand_label("cabrdc").alias("brand"),
        F.coalesce("p1cprp", F.lit(" ")).alias("owner"),
        F.coalesce("p1cqal", F.lit(" ")).alias("grade"),
        *PREP_KEY, "vas_code",
    ).agg(
        F.sum("quantity").alias("quantity_pre"),
        F.sum(capped("requested", "quantity")).alias("quantity_fix"),
        F.max(latest_change("sh_changed", "line_changed", "vas_changed", floor=NO_CHANGE_TS))
        .alias("updated_ts"),
    )
    return change_window(grouped.select(*BILLING_COLUMNS), "updated_ts", window)


BILLING_VAS_SQL = """
WITH pl AS ({prepared}),
p AS (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre FROM pl),
c AS (SELECT DISTINCT kpcdep, kpcact, kpnacr, kpnpcr, kprodp, kpnaor, kpnpor FROM prep_splits),
m AS (SELECT DISTINCT kpcdep, kpcact, kprodp, kpnaor, kpnpor FROM prep_splits),
mo AS (
  SELECT p.*, c.kprodp AS ord, c.kpnaor AS my, c.kpnpor AS mn FROM p JOIN c
    ON c.kpcdep = p.p1cdpo AND c.kpcact = p.p1cact AND c.kpnacr = p.p1nanp AND c.kpnpcr = p.p1npre
  UNION ALL
  SELECT p.*, m.kprodp, m.kpnaor, m.kpnpor FROM p JOIN m
    ON m.kpcdep = p.p1cdpo AND m.kpcact = p.p1cact AND m.kpnaor = p.p1nanp AND m.kpnpor = p.p1npre
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.kpcdep = p.p1cdpo AND c.kpcact = p.p1cact AND c.kpnacr = p.p1nanp AND c.kpnpcr = p.p1npre)
),
it AS (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1cart FROM pl),
g AS ({lines}),
b AS (
  SELECT it.p1cdpo, it.p1cact, it.p1nanp, it.p1npre, it.p1cart, g.clrcde, g.clnanp, g.clnpre, g.requested, g.last_change, {gslots}
  FROM it JOIN mo USING (p1cdpo, p1cact, p1nanp, p1npre)
  JOIN g ON g.clcdpo = it.p1cdpo AND g.clcact = it.p1cact AND g.clcart = it.p1cart AND g.clrcde = mo.ord
        AND g.clnanp = mo.my AND g.clnpre = mo.mn
),
u AS (SELECT * EXCLUDE (pos, v), trim(substr(v, 1, 7)) AS code FROM b UNPIVOT (v FOR pos IN ({slots}))),
cat AS (SELECT trim(vtctva) AS code, max(replace(split_part(vtdvas, '#', 2), ')', '')) AS cl FROM service_catalog GROUP BY 1),
vs AS (
  SELECT p1cdpo, p1cact, p1nanp, p1npre, p1cart, clrcde, clnanp, clnpre, u.code AS vas_code,
         sum(requested) AS requested, max(cat.cl) AS vas_cluster,
         max(coalesce(last_change, TIMESTAMP '1900-01-01 00:00:01')) AS vas_changed
  FROM u LEFT JOIN cat ON cat.code = u.code WHERE u.code <> ''
  GROUP BY ALL
)
SELECT '1.0' AS version, sum(pl.quantity) AS quantity_pre,
  sum(CASE WHEN vs.requested IS NULL OR pl.quantity IS NULL THEN NULL WHEN vs.requested > pl.quantity THEN pl.quantity ELSE vs.requested END) AS quantity_fix,
  CAST(sh.shdtkp AS DATE) AS activity_date,
  coalesce(lpad(CAST(pl.p1nanp AS VARCHAR), 2, '0') || '/' || lpad(CAST(pl.p1npre AS VARCHAR), 9, '0'), ' ') AS preparation_child,
  coalesce(lpad(CAST(vs.clnanp AS VARCHAR), 2, '0') || '/' || lpad(CAST(vs.clnpre AS VARCHAR), 9, '0'), ' ') AS preparation_mother,
  vs.clrcde AS sap_orderid, vs.vas_cluster,
  CASE WHEN a.cabrdc = '12' THEN 'GG' WHEN a.cabrdc = '13' THEN 'BV' WHEN a.cabrdc = '14' THEN 'YSL'
       WHEN a.cabrdc = '15' THEN 'AMQ' WHEN a.cabrdc = '18' THEN 'BAL' ELSE a.cabrdc END AS brand,
  coalesce(pl.p1cprp, ' ') AS owner, coalesce(pl.p1cqal, ' ') AS grade,
  pl.p1cdpo, pl.p1cact, pl.p1nanp, pl.p1npre, vs.vas_code,
  max(greatest(coalesce(sh.hvr_change_time, TIMESTAMP '1900-01-01 00:00:01'),
               coalesce(pl.line_changed, TIMESTAMP '1900-01-01 00:00:01'),
               coalesce(vs.vas_changed, TIMESTAMP '1900-01-01 00:00:01'))) AS updated_ts
FROM pl
JOIN vs USING (p1cdpo, p1cact, p1nanp, p1npre, p1cart)
JOIN shipments sh ON sh.shcdep = pl.p1cdpo AND sh.shcact = pl.p1cact AND sh.shnann = pl.p1nanp AND sh.shnprp = pl.p1npre
JOIN preparations pe ON pe.pecdpo = pl.p1cdpo AND pe.pecact = pl.p1cact AND pe.penann = pl.p1nanp AND pe.penpre = pl.p1npre
LEFT JOIN articles a ON a.caskuc = pl.p1cart AND a.cacact = pl.p1cact
WHERE NOT (pe.pet1pp = 0 OR (pe.petsol = '1' AND pe.pet1pp > 0)) AND sh.shttkp = 1 AND sh.shthmk <> 1
GROUP BY ALL
""".format(prepared=PREPARED_LINES_SQL, lines=SERVICE_LINES_SQL, slots=", ".join(SLOT_COLUMNS),
           gslots=", ".join(f"g.{s}" for s in SLOT_COLUMNS))


def billing_key_violations(billing: DataFrame) -> DataFrame:
    """Billing key groups under the coarser merge key that hold several rows or a NULL part."""
    return key_violations(billing, BILLING_MERGE_KEY)


BILLING_KEY_VIOLATIONS_SQL = """
SELECT p1cdpo, p1cact, p1nanp, p1npre, vas_code, count(*) AS rows,
  bool_or(p1cdpo IS NULL OR p1cact IS NULL OR p1nanp IS NULL OR p1npre IS NULL OR vas_code IS NULL) AS null_key
FROM ({billing}) GROUP BY ALL
HAVING count(*) > 1 OR bool_or(p1cdpo IS NULL OR p1cact IS NULL OR p1nanp IS NULL OR p1npre IS NULL OR vas_code IS NULL)
""".format(billing=BILLING_VAS_SQL)


def vas_billing_monthly(billing: DataFrame) -> DataFrame:
    """Billable and prepared service quantity per month, brand and service cluster."""
    return billing.groupBy(F.trunc("activity_date", "month").alias("month"), "brand", "vas_cluster").agg(
        F.sum("quantity_fix").alias("billable"), F.sum("quantity_pre").alias("prepared"),
        F.count_distinct("vas_code").alias("codes"))


VAS_BILLING_MONTHLY_SQL = """
SELECT date_trunc('month', activity_date)::DATE AS month, brand, vas_cluster,
  sum(quantity_fix) AS billable, sum(quantity_pre) AS prepared, count(DISTINCT vas_code) AS codes
FROM ({billing}) GROUP BY ALL
""".format(billing=BILLING_VAS_SQL)


def service_fill_rate(billing: DataFrame, quantities: DataFrame) -> DataFrame:
    """Share of requested service quantity that became billable, per service code."""
    billed = billing.groupBy("vas_code").agg(F.sum("quantity_fix").alias("billable"),
                                              F.sum("quantity_pre").alias("prepared"))
    asked = quantities.groupBy("vas_code").agg(F.sum("requested").alias("requested"))
    j = asked.join(billed, "vas_code", "full")
    rate = F.when(F.col("requested") != 0, F.col("billable").cast("double") / F.col("requested"))
    return j.select("vas_code", "requested", "billable", "prepared", rate.alias("fill_rate"))


SERVICE_FILL_RATE_SQL = """
WITH b AS (SELECT vas_code, sum(quantity_fix) AS billable, sum(quantity_pre) AS prepared FROM ({billing}) GROUP BY 1),
q AS (SELECT vas_code, sum(requested) AS requested FROM ({quantities}) GROUP BY 1)
SELECT coalesce(q.vas_code, b.vas_code) AS vas_code, q.requested, b.billable, b.prepared,
  CASE WHEN q.requested <> 0 THEN b.billable::DOUBLE / q.requested END AS fill_rate
FROM q FULL JOIN b ON q.vas_code = b.vas_code
""".format(billing=BILLING_VAS_SQL, quantities=SERVICE_QUANTITIES_SQL)


def unbilled_packed_preparations(prep_lines: DataFrame, shipments: DataFrame, prep_splits: DataFrame,
                                 service_requests: DataFrame, service_catalog: DataFrame,
                                 preparations: DataFrame, billing: DataFrame) -> DataFrame:
    """Packed preparations with launched service requests that produced no billable row.

    The reason tells why: the header is cancelled, every shipment row is
    hallmarked, or something else (for example nothing prepared).
    """
    items = prep_lines.select(*PREP_KEY, "p1cart").distinct()
    quantities = service_quantities(service_requests, service_catalog).select(
        "clcdpo", "clcact", "clrcde", "clnanp", "clnpre", "clcart").distinct()
    on = ((F.col("clcdpo") == F.col("p1cdpo")) & (F.col("clcact") == F.col("p1cact"))
          & (F.col("clcart") == F.col("p1cart")) & (F.col("clrcde") == F.col("sap_orderid"))
          & (F.col("clnanp") == F.col("mother_year")) & (F.col("clnpre") == F.col("mother_number")))
    mothers = mother_of(items, prep_splits).filter(F.col("mother_number").isNotNull())
    requested = mothers.join(quantities, on, "left_semi").select(*PREP_KEY).distinct()
    ships = _ship_as_prep(shipments)
    packed = ships.filter(F.col("shttkp") == 1).select(*PREP_KEY).distinct()
    hallmark = ships.groupBy(*PREP_KEY).agg(
        F.min(F.coalesce(F.col("shthmk") == 1, F.lit(False))).alias("all_hallmarked"))
    billed = billing.filter(F.col("quantity_fix") > 0).select(*PREP_KEY).distinct()
    cancelled = cancelled_preparations(preparations).filter(F.col("cancelled")).select(
        *[F.col(h).alias(p) for h, p in zip(HEADER_KEY, PREP_KEY)], F.lit(True).alias("is_cancelled")).distinct()
    cand = (requested.join(packed, PREP_KEY, "left_semi").join(billed, PREP_KEY, "left_anti")
            .join(cancelled, PREP_KEY, "left").join(hallmark, PREP_KEY, "left"))
    reason = (F.when(F.col("is_cancelled"), "cancelled").when(F.col("all_hallmarked"), "hallmark")
              .otherwise("other"))
    return cand.select(*PREP_KEY, reason.alias("reason"))


def billing_vas_legacy(prep_lines: DataFrame, shipments: DataFrame, prep_splits: DataFrame,
                       service_requests: DataFrame, service_catalog: DataFrame, preparations: DataFrame,
                       articles: DataFrame, watermark: datetime | str | None = None,
                       lookback_days: int = 1) -> DataFrame:
    """Older billing variant, kept for comparison with the current one.

    Differences: soft-deleted rows of every input are dropped; only
    preparations packed since the day before ``watermark`` count (no watermark
    means the whole history); the cluster is everything after the first '#';
    items join on SKU alone; rows are not split by service code, depot or
    activity, but billable quantity is still capped per code and item.
    """
    alive = lambda df: df.filter(F.col("ggs_deleted").isNull())
    base = NO_WATERMARK if watermark is None else datetime.fromisoformat(str(watermark))
    since = (base - timedelta(days=lookback_days)).date()
    ships = _ship_as_prep(alive(shipments)).filter(F.col("shdtkp") >= F.lit(since).cast("timestamp_ntz"))
    lines = (alive(prep_lines).filter(F.col("p1qpre") > 0).join(ships.select(*PREP_KEY), PREP_KEY, "inner")
             .groupBy(*PREP_KEY, "p1cart", "p1cprp", "p1cqal").agg(F.sum("p1qpre").alias("quantity")))
    req = service_lines(alive(service_requests))
    on = ((F.col("clcdpo") == F.col("p1cdpo")) & (F.col("clcact") == F.col("p1cact"))
          & (F.col("clcart") == F.col("p1cart")) & (F.col("clrcde") == F.col("sap_orderid"))
          & (F.col("clnanp") == F.col("mother_year")) & (F.col("clnpre") == F.col("mother_number")))
    mothers = mother_of(lines.select(*PREP_KEY, "p1cart").distinct(), prep_splits)
    base_rows = mothers.filter(F.col("mother_number").isNotNull()).join(req, on)
    keep = PREP_KEY + ["p1cart", "clrcde", "clnanp", "clnpre", "requested"]
    clusters = (service_catalog.select(F.trim("vtctva").alias("vas_code"),
                                       service_cluster_legacy("vtdvas").alias("vas_cluster"))
                .groupBy("vas_code").agg(F.max("vas_cluster").alias("vas_cluster")))
    codes = slot_codes(base_rows, keep).join(clusters, "vas_code", "left")
    vs = codes.groupBy(*PREP_KEY, "p1cart", "clrcde", "clnanp", "clnpre", "vas_code", "vas_cluster").agg(
        F.sum("requested").alias("requested"))
    headers = alive(preparations).filter(~is_cancelled()).select(
        *[F.col(h).alias(p) for h, p in zip(HEADER_KEY, PREP_KEY)])
    # an item under two activities still bills once
    items = alive(articles).groupBy(F.col("caskuc").alias("p1cart")).agg(F.min("cabrdc").alias("cabrdc"))
    packed = ships.filter((F.col("shttkp") == 1) & (F.col("shthmk") != 1)).select(*PREP_KEY, "shdtkp")
    j = (lines.join(vs, PREP_KEY + ["p1cart"]).join(packed, PREP_KEY).join(headers, PREP_KEY, "left_semi")
         .join(items, "p1cart", "left"))
    return j.groupBy(
        F.lit("1.0").alias("version"),
        F.col("shdtkp").cast("date").alias("activity_date"),
        F.coalesce(padded_id("p1nanp", "p1npre"), F.lit(" ")).alias("preparation_child"),
        F.coalesce(padded_id("clnanp", "clnpre"), F.lit(" ")).alias("preparation_mother"),
        F.col("clrcde").alias("sap_orderid"), "vas_cluster",
        brand_label("cabrdc").alias("brand"),
        F.coalesce("p1cprp", F.lit(" ")).alias("owner"),
        F.coalesce("p1cqal", F.lit(" ")).alias("grade"),
    ).agg(F.sum("quantity").alias("quantity_pre"),
          F.sum(F.when(F.col("requested") > F.col("quantity"), F.col("quantity"))
                .otherwise(F.col("requested"))).alias("quantity_fix")
          ).select("version", "quantity_pre", "quantity_fix", "activity_date", "preparation_child",
                   "preparation_mother", "sap_orderid", "vas_cluster", "brand", "owner", "grade")


UNBILLED_PACKED_PREPARATIONS_SQL = """
WITH it AS (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre, p1cart FROM prep_lines),
mo AS ({resolve}),
q AS (SELECT DISTINCT clcdpo, clcact, clrcde, clnanp, clnpre, clcart FROM ({quantities})),
asked AS (
  SELECT DISTINCT mo.p1cdpo, mo.p1cact, mo.p1nanp, mo.p1npre FROM mo JOIN it USING (p1cdpo, p1cact, p1nanp, p1npre)
  JOIN q ON q.clcdpo = mo.p1cdpo AND q.clcact = mo.p1cact AND q.clrcde = mo.sap_orderid
        AND q.clnanp = mo.mother_year AND q.clnpre = mo.mother_number AND q.clcart = it.p1cart
),
b AS (SELECT DISTINCT p1cdpo, p1cact, p1nanp, p1npre FROM ({billing}) WHERE quantity_fix > 0)
SELECT a.p1cdpo, a.p1cact, a.p1nanp, a.p1npre,
  CASE WHEN EXISTS (SELECT 1 FROM preparations p WHERE p.pecdpo = a.p1cdpo AND p.pecact = a.p1cact AND p.penann = a.p1nanp
                    AND p.penpre = a.p1npre AND (p.pet1pp = 0 OR (p.petsol = '1' AND p.pet1pp > 0))) THEN 'cancelled'
       WHEN (SELECT bool_and(coalesce(s.shthmk = 1, false)) FROM shipments s WHERE s.shcdep = a.p1cdpo
             AND s.shcact = a.p1cact AND s.shnann = a.p1nanp AND s.shnprp = a.p1npre) THEN 'hallmark'
       ELSE 'other' END AS reason
FROM asked a
WHERE EXISTS (SELECT 1 FROM shipments s WHERE s.shcdep = a.p1cdpo AND s.shcact = a.p1cact AND s.shnann = a.p1nanp
              AND s.shnprp = a.p1npre AND s.shttkp = 1)
  AND NOT EXISTS (SELECT 1 FROM b WHERE b.p1cdpo = a.p1cdpo AND b.p1cact = a.p1cact AND b.p1nanp = a.p1nanp AND b.p1npre = a.p1npre)
""".format(resolve=RESOLVE_MOTHER_SQL, quantities=SERVICE_QUANTITIES_SQL, billing=BILLING_VAS_SQL)
