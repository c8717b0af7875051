"""Inbound: announced against received quantity per reference, notice, support and item,
with item attributes, the item's latest barcode and truck yard milestones.

Received quantities come from the receipt movements (type 100) of confirmed
receipts, announced ones from the suppliers' shipping notices.  Milestones come
from the truck yard history, an optional input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from depotflow.functions.codes import padded_id
from depotflow.functions.dates import timestamp_from_parts
from depotflow.plans.movements import movement_day, with_day

RECONCILE_KEY = ["inbound_reference", "asn", "depot", "activity", "support", "item"]

ANNOUNCED_SCHEMA = StructType([
    StructField("inbound_reference", StringType()), StructField("asn", StringType()),
    StructField("depot", StringType()), StructField("activity", StringType()),
    StructField("support", StringType()), StructField("item", StringType()),
    StructField("quantity", LongType()), StructField("hvr_change_time", TimestampNTZType()),
])

PUT_AWAY_TYPE = "010"

MILESTONES = ["gate_in", "bay_in", "bay_out", "gate_out"]

# Truck states of the yard history: gate arrival, at a bay, and gate departure;
# a bay state carries status 3 on arrival and 11 on departure.
GATE_IN_STATE, BAY_STATE, GATE_OUT_STATE = 20, 60, 99
BAY_IN_STATUS, BAY_OUT_STATUS = 3, 11


def put_away_days(stock_moves: DataFrame) -> DataFrame:
    """For each depot, support and day of a receipt, the day of the support's next put-away move.

    Both kinds of move are stacked and put in order once per support, which
    takes no range join.  Each day counts once, so a support has few rows.
    """
    moves = with_day(stock_moves).filter(F.col("vgctvg").isin("100", PUT_AWAY_TYPE) & F.col("vgnsup").isNotNull())
    days = moves.groupBy("vgcdpo", "vgnsup", "day").agg(F.max(F.col("vgctvg") == "100").alias("received"),
                                                       F.max(F.when(F.col("vgctvg") == PUT_AWAY_TYPE, F.col("day"))).alias("put_away"))
    onward = Window.partitionBy("vgcdpo", "vgnsup").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    return (days.withColumn("put_away", F.first("put_away", ignorenulls=True).over(onward)).filter("received and put_away is not null")
            .drop("received"))


def confirmed_receipts(stock_moves: DataFrame, receipts: DataFrame) -> DataFrame:
    """Received quantity per confirmed receipt's reference and notice, support, item and grade.

    Every receipt movement adds its quantity, whatever its sign.  ``put_away_at`` is
    the latest day on which a support was put away after a receipt, as movements
    carry no time of day.
    """
    headers = (receipts.filter(F.col("resval") != 0).groupBy("recdpo", "recact", "renann", "renrec")
               .agg(F.max("renblf").alias("inbound_reference"), F.max("rerrec").alias("asn"),
                    F.max(timestamp_from_parts("resval", "reaval", "remval", "rejval", "rehvar")).alias("received_at")))
    of_receipt = ((F.col("vgcdpo") == F.col("recdpo")) & (F.col("vgcact") == F.col("recact"))
                  & (F.col("vgnann") == F.col("renann")) & (F.col("vgnrec") == F.col("renrec")))
    arrivals = (stock_moves.filter(F.col("vgctvg") == "100").withColumn("day", movement_day())
                .join(put_away_days(stock_moves), ["vgcdpo", "vgnsup", "day"], "left"))
    return arrivals.join(headers, of_receipt).groupBy(
        "inbound_reference", "asn", F.col("vgcdpo").alias("depot"), F.col("vgcact").alias("activity"),
        F.col("vgnsup").alias("support"), F.col("vgcart").alias("item"), F.col("vgcqal").alias("grade"),
    ).agg(F.sum("vgqmvg").alias("confirmed"), F.max("hvr_change_time").alias("last_update"), F.max("received_at").alias("received_at"),
          F.max("put_away").cast("timestamp_ntz").alias("put_away_at"))


def announced_quantities(announced_receipts: DataFrame) -> DataFrame:
    """Announced receipt lines under the names of the reconciliation."""
    names = {"i22nrc": "inbound_reference", "i22rfrc": "asn", "i22whou": "depot", "i22cpny": "activity",
             "i22idpa": "support", "i22cite": "item", "i22qtex": "quantity"}
    return announced_receipts.select(*[F.col(k).alias(v) for k, v in names.items()], "hvr_change_time")


def expected_receipts(announced: DataFrame) -> DataFrame:
    """Announced quantity per reference, notice, support and item."""
    return announced.groupBy(*RECONCILE_KEY).agg(F.sum("quantity").alias("expected"),
                                                 F.max("hvr_change_time").alias("last_update"))


def reconcile_receipts(expected: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Stack both sides and sum them per key: a side with no row counts 0.

    Grades collapse to the greatest; NULL key parts group together.  Of the receiving
    and put-away times those that ``confirmed`` has are kept.
    """
    times = {time: name for time, name in (("received_at", "udm_receiving"), ("put_away_at", "udm_positioning")) if time in confirmed.columns}
    e = expected.select(*RECONCILE_KEY, F.lit(None).cast("string").alias("grade"),
                        F.col("expected").cast("bigint").alias("expected"),
                        F.lit(0).cast("bigint").alias("confirmed"), "last_update")
    c = confirmed.select(*RECONCILE_KEY, "grade", F.lit(0).cast("bigint").alias("expected"),
                         F.col("confirmed").cast("bigint").alias("confirmed"), "last_update", *times)
    return e.unionByName(c, allowMissingColumns=True).groupBy(*RECONCILE_KEY).agg(
        F.max("grade").alias("grade"), F.sum(F.coalesce("expected", F.lit(0))).alias("forecast_quantity"),
        F.sum(F.coalesce("confirmed", F.lit(0))).alias("actual_quantity"), F.max("last_update").alias("updated_date"),
        *[F.max(time).alias(name) for time, name in times.items()])


def yard_milestones(history: DataFrame, docks: DataFrame, site: str = "1", depot: str = "4") -> DataFrame:
    """Per dock appointment: gate arrival, bay arrival, bay departure and gate departure, one scan.

    Gate arrival is the earliest arrival time recorded in the gate-in state and
    gate departure the earliest departure time of the gate-out state; bay
    events take the earliest state-change time at a known dock.  The plate is
    the greatest seen at gate-in and the dock the smallest seen at bay-in.
    """
    h = history.filter((F.col("idsite") == site) & (F.col("iddepot") == depot))
    known = docks.select("iddock", "doname").distinct()
    h = h.join(known, "iddock", "left")
    at_dock = F.col("doname").isNotNull()
    gate_in = F.col("mostate") == GATE_IN_STATE
    bay_in = (F.col("mostate") == BAY_STATE) & (F.col("idstatus") == BAY_IN_STATUS) & at_dock
    bay_out = (F.col("mostate") == BAY_STATE) & (F.col("idstatus") == BAY_OUT_STATUS) & at_dock
    gate_out = F.col("mostate") == GATE_OUT_STATE
    return h.groupBy("moappointment").agg(
        F.min(F.when(gate_in, F.col("moarrivaldate"))).alias("gate_in"),
        F.min(F.when(bay_in, F.col("hytimestamp"))).alias("bay_in"),
        F.min(F.when(bay_out, F.col("hytimestamp"))).alias("bay_out"),
        F.min(F.when(gate_out, F.col("modeparturedate"))).alias("gate_out"),
        F.max(F.when(gate_in, F.col("molicenceplate1"))).alias("plate"),
        F.min(F.when(bay_in, F.col("doname"))).alias("dock"))


def slot_milestones(milestones: DataFrame, slots: DataFrame, slot_tasks: DataFrame) -> DataFrame:
    """Latest of each yard milestone over the slots booked for an appointment label.

    ``slots`` maps a slot id ``tslid`` to the appointment number ``tslnum`` of
    the yard history; ``slot_tasks`` books slots ``tdttslid`` for an
    appointment label ``tdtrefb``.
    """
    per_slot = milestones.join(slots.select("tslid", "tslnum").distinct(),
                               F.col("moappointment") == F.col("tslnum"), "inner")
    booked = slot_tasks.select("tdtrefb", "tdttslid").distinct()
    j = booked.join(per_slot, F.col("tdttslid") == F.col("tslid"), "left")
    return j.groupBy("tdtrefb").agg(*[F.max(m).alias(m) for m in MILESTONES])


def receipt_appointments(links: DataFrame, appointments: DataFrame) -> DataFrame:
    """One dock-appointment label per receipt; each attribute takes its own greatest value.

    ``links`` maps receipts (``upcdpo upcact upnann upnrec``) to appointments
    (``upnarv upnrdv``); ``appointments`` holds ``u6cdpo u6narv u6nrdv`` with
    the label ``u6lrdv`` and the appointment type ``u6ctmr``.
    """
    a = appointments.select(F.col("u6cdpo").alias("upcdpo"), F.col("u6narv").alias("upnarv"),
                            F.col("u6nrdv").alias("upnrdv"), "u6lrdv", "u6ctmr")
    j = links.join(a, ["upcdpo", "upnarv", "upnrdv"], "left")
    return j.groupBy("upcdpo", "upcact", "upnann", "upnrec").agg(
        F.max("u6lrdv").alias("appointment"), F.max("u6ctmr").alias("appointment_type"),
        F.max(padded_id("upnarv", "upnrdv")).alias("rdv"))


def newest_ean(barcodes: DataFrame, activity: str) -> DataFrame:
    """Per item the smallest EAN13 recorded under ``activity`` among its newest ones of all activities."""
    created = F.struct("viacre", "vimcre", "vijcre", "vihcre")
    eans = barcodes.filter(F.col("victyi") == "EAN13").dropna(subset=["viacre", "vimcre", "vijcre", "vihcre"])
    per_stamp = eans.groupBy("vicart", created.alias("created")).agg(
        F.min(F.when(F.col("vicact") == activity, F.col("vicivl"))).alias("ean"))
    return per_stamp.groupBy(F.col("vicart").alias("item")).agg(F.max_by("ean", "created").alias("ean"))


def inbound_reconciliation(announced_receipts: DataFrame, receipts: DataFrame, stock_moves: DataFrame, articles: DataFrame,
                           barcodes: DataFrame, milestones: DataFrame | None = None,
                           scope: tuple[str, str] = ("001", "100")) -> DataFrame:
    """Announced against received quantity of one (depot, activity), with item attributes and barcode.

    One row per inbound reference, shipping notice, support and item found on
    either side.  ``milestones`` (one row per inbound reference with the yard
    times) is joined when given; without it the truck times are NULL, as are
    the columns that no replicated table carries.
    """
    depot, activity = scope
    in_scope = (F.col("depot") == depot) & (F.col("activity") == activity)
    expected = expected_receipts(announced_quantities(announced_receipts).filter(in_scope))
    rec = reconcile_receipts(expected, confirmed_receipts(stock_moves, receipts).filter(in_scope))
    items = (articles.filter(F.col("cacact") == activity).groupBy(F.col("caskuc").alias("item"))
             .agg(F.max(F.struct("calmod", "capart", "cacolc", "casizc", "caprca")).alias("of")))
    j = rec.join(items, "item", "left").join(newest_ean(barcodes, activity), "item", "left")
    if milestones is not None:
        j = j.join(milestones, "inbound_reference", "left")
    na = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("NA"))
    pk = F.md5(F.concat(F.lit("B-"), na("depot"), F.lit("-"), na("activity"), F.lit("/"), na("item"), F.lit("-"),
                        na("grade"), F.lit("-"), na("support"), F.lit("-"), na("inbound_reference")))

    def yard(name: str, kind: str = "timestamp_ntz"):
        return F.col(name) if name in j.columns else F.lit(None).cast(kind)

    return j.select(
        pk.alias("pk_fact_inbound"), F.lit("Reflex WEB B").alias("environment"), F.col("grade").alias("quality"),
        F.col("support").alias("udm"), F.col("item").alias("sku"), "inbound_reference", "asn", "forecast_quantity",
        "actual_quantity", F.when(F.col("of").isNotNull(), F.col("ean")).alias("ean"), F.col("of.calmod").alias("model"),
        F.col("of.capart").alias("part"), F.col("of.cacolc").alias("colour"), F.col("of.casizc").alias("size"),
        F.lit(None).cast("string").alias("drop"), F.col("of.caprca").alias("product_category"),
        F.lit(None).cast("string").alias("product_subcategory"), yard("plate", "string").alias("truck_plate"),
        F.lit("B").alias("building"), yard("dock", "string").alias("dock"), yard("gate_in").alias("truck_gate_arrival"),
        yard("bay_in").alias("truck_bay_arrival"), yard("bay_out").alias("truck_bay_departure"),
        yard("gate_out").alias("truck_gate_departure"), "udm_receiving",
        "udm_positioning", F.lit(None).cast("timestamp_ntz").alias("appointment_date"),
        "updated_date", F.lit("0").alias("isdeleted"))


# The quantities, grade and barcode of each reconciled key.
INBOUND_QUANTITIES_SQL = """
WITH a AS (SELECT i22nrc AS ref, i22rfrc AS asn, i22idpa AS udm, i22cite AS sku, i22qtex AS f, 0 AS q, NULL AS grade
  FROM announced_receipts WHERE i22whou = '001' AND i22cpny = '100'),
r AS (SELECT renblf AS ref, rerrec AS asn, vgnsup AS udm, vgcart AS sku, 0 AS f, vgqmvg AS q, vgcqal AS grade
  FROM stock_moves JOIN (SELECT DISTINCT renann, renrec, renblf, rerrec FROM receipts
    WHERE recdpo = '001' AND recact = '100' AND resval <> 0) h ON renann = vgnann AND renrec = vgnrec
  WHERE vgctvg = '100' AND vgcdpo = '001' AND vgcact = '100'),
e AS (SELECT vicart, min(vicivl) FILTER (vicact = '100') AS ean FROM (
    SELECT *, rank() OVER (PARTITION BY vicart ORDER BY viacre DESC, vimcre DESC, vijcre DESC, vihcre DESC) AS place
    FROM barcodes WHERE victyi = 'EAN13' AND viacre + vimcre + vijcre + vihcre IS NOT NULL) WHERE place = 1 GROUP BY vicart)
SELECT ref AS inbound_reference, asn, udm, sku, max(grade) AS quality, CAST(coalesce(sum(f), 0) AS BIGINT) AS forecast_quantity,
  CAST(coalesce(sum(q), 0) AS BIGINT) AS actual_quantity,
  CASE WHEN EXISTS (SELECT 1 FROM articles WHERE cacact = '100' AND caskuc = sku) THEN any_value(ean) END AS ean
FROM (SELECT * FROM a UNION ALL SELECT * FROM r) LEFT JOIN e ON vicart = sku GROUP BY ref, asn, udm, sku
"""
