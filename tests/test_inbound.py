import datetime as dt

from pyspark.sql import functions as F

from depotflow.plans import inbound
from depotflow.sources import Sources


def test_reconcile_conserves_totals_and_collapses_grades(spark):
    # made-up notice: 10 announced; 7 received as 1ST and 2 as 2ND; a second support only announced
    exp = spark.createDataFrame([("R1", "A1", "001", "100", "S1", "8001", 10, None),
                                 ("R1", "A1", "001", "100", "S2", "8001", 4, None)], inbound.ANNOUNCED_SCHEMA)
    conf = spark.createDataFrame(
        [("R1", "A1", "001", "100", "S1", "8001", "1ST", 7, None, None), ("R1", "A1", "001", "100", "S1", "8001", "2ND", 2, None, None)],
        "inbound_reference string, asn string, depot string, activity string, support string, item string, "
        "grade string, confirmed long, last_update timestamp_ntz, received_at timestamp_ntz")
    rows = {r.support: r for r in inbound.reconcile_receipts(inbound.expected_receipts(exp), conf).collect()}
    assert (rows["S1"].forecast_quantity, rows["S1"].actual_quantity, rows["S1"].grade) == (10, 9, "2ND")
    assert (rows["S2"].forecast_quantity, rows["S2"].actual_quantity, rows["S2"].grade) == (4, 0, None)


def test_yard_milestones_one_scan(spark):
    t = lambda h: dt.datetime(2025, 8, 25, h)
    # made-up truck history of one appointment; the bay event at an unknown dock does not count
    hist = spark.createDataFrame([
        ("1", "4", 20, 0, None, "AP1", t(8), t(8), None, "AB123CD"), ("1", "4", 20, 0, None, "AP1", t(9), t(7), None, "ZZ999ZZ"),
        ("1", "4", 60, 3, 9, "AP1", t(8), None, None, None), ("1", "4", 60, 3, 5, "AP1", t(9), None, None, None),
        ("1", "4", 60, 11, 5, "AP1", t(10), None, None, None), ("1", "4", 99, 0, None, "AP1", t(12), None, t(11), None),
        ("2", "4", 20, 0, None, "AP1", t(1), t(1), None, "OTHER")],
        "idsite string, iddepot string, mostate int, idstatus int, iddock long, moappointment string, "
        "hytimestamp timestamp_ntz, moarrivaldate timestamp_ntz, modeparturedate timestamp_ntz, molicenceplate1 string")
    docks = spark.createDataFrame([(5, "DOCK05")], "iddock long, doname string")
    m = inbound.yard_milestones(hist, docks)
    r = m.collect()[0]
    assert (r.gate_in, r.bay_in, r.bay_out, r.gate_out) == (t(7), t(9), t(10), t(11))
    assert r.plate == "ZZ999ZZ" and r.dock == "DOCK05"
    # the appointment label books two slots; the second has no history
    slots = spark.createDataFrame([(1, "AP1"), (2, "AP2")], "tslid long, tslnum string")
    tasks = spark.createDataFrame([("RDV-1", 1), ("RDV-1", 2)], "tdtrefb string, tdttslid long")
    s = inbound.slot_milestones(m, slots, tasks).collect()[0]
    assert (s.tdtrefb, s.gate_in, s.gate_out) == ("RDV-1", t(7), t(11))


def test_receipt_appointments_one_row_per_receipt(spark):
    # made-up receipt linked to two appointments; each attribute takes its greatest value
    links = spark.createDataFrame([("001", "100", 25, 7, 25, 1), ("001", "100", 25, 7, 25, 2)],
                                  "upcdpo string, upcact string, upnann int, upnrec long, upnarv int, upnrdv long")
    appts = spark.createDataFrame([("001", 25, 1, "RDV-A", "IN"), ("001", 25, 2, "RDV-B", None)],
                                  "u6cdpo string, u6narv int, u6nrdv long, u6lrdv string, u6ctmr string")
    r = inbound.receipt_appointments(links, appts).collect()
    assert len(r) == 1 and (r[0].appointment, r[0].appointment_type, r[0].rdv) == ("RDV-B", "IN", "25/000000002")


def test_inbound_reconciliation_matches_sql(spark, sf_dir):
    from tests.compare import assert_same, duck
    s = Sources(spark, sf_dir)
    df = inbound.inbound_reconciliation(s.announced_receipts, s.receipts, s.stock_moves, s.articles, s.barcodes)
    columns = ["inbound_reference", "asn", "udm", "sku", "quality", "forecast_quantity", "actual_quantity", "ean"]
    assert_same(df.select(*columns), duck(sf_dir), inbound.INBOUND_QUANTITIES_SQL)
