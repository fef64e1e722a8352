"""Hand-built edge rows: each lands in silver, the quarantine, both or neither as the rules say,
and the dashboard over them comes out exactly."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from staylake.plans import gold, reconcile
from staylake.plans.silver import (
    clean_bookings,
    clean_hotels,
    clean_payments,
    clean_room_inventory,
    clean_room_types,
    reject_bookings,
    reject_hotels,
    reject_payments,
    reject_room_inventory,
    reject_room_types,
)
from staylake.schemas import BRONZE

d = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    # Hotels, bookings, payments and inventory below are made up for the test.
    hotels = [
        (" H1 ", "Alpha", " delhi ", 100),
        ("H1", "Alpha old", "Delhi", 80),
        ("H2", " ", "MUMBAI", 500),
        ("H3", "Gamma", "Chennai", 900),
        ("H3", "Gamma", "Chennai", 100),
        ("H4", "Delta", None, 50),
        ("H5", "Epsilon", " ", 50),
        (None, "Zeta", "Delhi", 50),
        ("H6", "Eta", "Pune", 50),
        ("H7", "Theta", "Delhi", None),
    ]
    room_types = [
        ("RT1", "H1", " deluxe", D("5000")),
        ("RT1", "H1", "Deluxe", D("900")),
        ("RT2", "H2", "SUITE", D("50000")),
        ("RT3", "H3", "Suite", D("4000")),
        ("RT4", "H1", "Penthouse", D("4000")),
        ("RT5", "H1", "Family", None),
    ]
    base = dict(
        booking_id="B0", hotel_id="H1", city="Delhi", room_type="Standard", booking_date=d(2025, 6, 1),
        checkin_date=d(2025, 7, 10), checkout_date=d(2025, 7, 12), nights=2, booking_channel="OTA",
        market_segment="Leisure", booking_status="Confirmed", room_price_per_night=D("1000"), total_amount=D("2000"),
    )
    changes = [
        ("B1", {}),
        ("B1", {"booking_date": d(2025, 5, 1), "total_amount": D("9999")}),
        ("B2", {"nights": None, "booking_channel": "online travel agents", "market_segment": "Crew", "total_amount": D("3000.01")}),
        ("B3", {"booking_status": " cancelled", "booking_channel": None}),
        ("B4", {"booking_status": "No-Show", "total_amount": D("1000")}),
        ("B5", {"nights": 0, "checkout_date": d(2025, 7, 10)}),
        ("B6", {"room_price_per_night": D("100001")}),
        ("B7", {"room_price_per_night": D("499")}),
        ("B8", {"checkin_date": d(2026, 1, 1), "checkout_date": d(2026, 1, 3)}),
        ("B9", {"hotel_id": "H3"}),
        ("B10", {"checkin_date": d(2025, 8, 31), "checkout_date": d(2025, 9, 2), "booking_status": "Cancelled"}),
        ("B11", {"checkin_date": d(2025, 12, 31), "checkout_date": d(2026, 1, 2), "booking_status": None, "total_amount": D("2000.01")}),
        ("B12", {"checkin_date": d(2025, 12, 1), "checkout_date": d(2025, 12, 3), "nights": 5, "city": "Mumbai"}),
        ("B13", {"checkout_date": d(2025, 7, 9)}),
        ("B14", {"total_amount": D("-1")}),
    ]
    cols = BRONZE["bookings_raw"].fieldNames()
    bookings = [tuple({**base, "booking_id": bid, **ch}[c] for c in cols) for bid, ch in changes]
    payments = [
        ("P1", "B1", "paid", D("2000"), d(2025, 7, 2)),
        ("P1", "B1", "Failed", D("2000"), d(2025, 7, 1)),
        ("P2", "B3", "REFUNDED", D("0"), None),
        ("P3", "B5", "Paid", D("10"), d(2025, 7, 2)),
        ("P4", "B1", "Pending", D("10"), d(2025, 7, 2)),
        ("P5", "B1", None, D("10"), d(2025, 7, 2)),
        ("P6", "B1", "Paid", D("-1"), d(2025, 7, 2)),
    ]
    inventory = [
        ("H1", d(2025, 7, 1), 100, 80),
        ("H1", d(2025, 7, 1), 100, 80),
        ("H2", d(2025, 7, 2), 100, 40),
        ("H1", d(2025, 8, 1), 10, 10),
        ("H1", d(2025, 9, 1), 10, 0),
        ("H1", d(2025, 7, 3), 1001, 5),
        ("H1", d(2025, 7, 4), 10, 11),
        ("H1", d(2025, 7, 5), 0, 0),
        ("H1", d(2025, 6, 30), 10, 5),
        ("H9", d(2025, 7, 1), 10, 5),
        ("H1", None, 10, 5),
    ]

    def frame(rows, table):
        return spark.createDataFrame(rows, BRONZE[table])

    return {
        "hotels": frame(hotels, "hotels_raw"),
        "room_types": frame(room_types, "room_types_raw"),
        "bookings": frame(bookings, "bookings_raw"),
        "payments": frame(payments, "payments_raw"),
        "room_inventory": frame(inventory, "room_inventory_raw"),
    }


@pytest.fixture(scope="module")
def silver(raw):
    hotels = clean_hotels(raw["hotels"]).cache()
    bookings = clean_bookings(raw["bookings"], hotels).cache()
    return {
        "hotels": hotels,
        "room_types": clean_room_types(raw["room_types"], hotels),
        "bookings": bookings,
        "payments": clean_payments(raw["payments"], bookings),
        "room_inventory": clean_room_inventory(raw["room_inventory"], hotels),
    }


def _ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def _rejected(df, key):
    return sorted(json.loads(r.row_data)[key] or "<null>" for r in df.collect())


def test_hotels(raw, silver):
    rows = {r.hotel_id: r for r in silver["hotels"].collect()}
    assert sorted(rows) == ["H1", "H2"]
    assert rows["H1"].city == "Delhi" and rows["H1"].total_rooms == 100 and rows["H1"].hotel_name == "Alpha"
    assert rows["H2"].hotel_name is None and rows["H2"].city == "Mumbai"
    rejected = reject_hotels(raw["hotels"], "r1")
    assert _rejected(rejected, "hotel_id") == ["<null>", "H3", "H5", "H6"]
    payload = json.loads(rejected.where("row_data like '%Epsilon%'").first().row_data)
    assert payload == {"hotel_id": "H5", "hotel_name": "Epsilon", "city": " ", "total_rooms": 50}


def test_room_types(raw, silver):
    rows = {r.room_type_id: r for r in silver["room_types"].collect()}
    assert sorted(rows) == ["RT1", "RT2"]
    assert rows["RT1"].room_type == "Deluxe" and rows["RT1"].base_rate == D("5000.00")
    rejected = reject_room_types(raw["room_types"], silver["hotels"], "r1")
    assert _rejected(rejected, "room_type_id") == ["RT1", "RT3", "RT4"]


def test_bookings(raw, silver):
    rows = {r.booking_id: r for r in silver["bookings"].collect()}
    assert sorted(rows) == sorted(["B1", "B2", "B3", "B4", "B10", "B11", "B12"])
    assert rows["B1"].total_amount == D("2000.00")
    assert (rows["B2"].nights, rows["B2"].booking_channel, rows["B2"].market_segment) == (2, "OTA", "Leisure")
    assert (rows["B3"].booking_status, rows["B3"].booking_channel) == ("Cancelled", "Other")
    assert rows["B4"].booking_status == "Confirmed"
    assert rows["B11"].booking_status == "Confirmed"
    rejected = reject_bookings(raw["bookings"], silver["hotels"], "r1")
    assert _rejected(rejected, "booking_id") == sorted(["B4", "B7", "B8", "B9", "B13", "B14"])


def test_payments(raw, silver):
    rows = {r.payment_id: r for r in silver["payments"].collect()}
    assert sorted(rows) == ["P1", "P2"]
    assert rows["P1"].payment_status == "Paid" and rows["P2"].payment_date is None
    rejected = reject_payments(raw["payments"], silver["bookings"], "r1")
    assert _rejected(rejected, "payment_id") == ["P3", "P4", "P6"]


def test_room_inventory(raw, silver):
    assert silver["room_inventory"].count() == 5
    rejected = reject_room_inventory(raw["room_inventory"], silver["hotels"], "r1")
    assert rejected.count() == 4


def test_dashboard_and_reconciliation(spark, silver):
    revenue = gold.monthly_revenue(silver["bookings"])
    occupancy = gold.monthly_occupancy(silver["room_inventory"])
    dash = {r.month: r for r in gold.monthly_dashboard(revenue, occupancy).collect()}
    assert sorted(dash) == [d(2025, 7, 1), d(2025, 8, 1), d(2025, 12, 1)]
    jul, aug, dec = dash[d(2025, 7, 1)], dash[d(2025, 8, 1)], dash[d(2025, 12, 1)]
    assert (jul.total_bookings, jul.confirmed_bookings, jul.cancelled_bookings) == (4, 3, 1)
    assert (jul.cancellation_rate, jul.total_revenue, jul.adr) == (D("0.2500"), D("6000.01"), D("2000.00"))
    assert (jul.occupancy_rate, jul.revpar) == (D("0.6667"), D("1333.40"))
    assert (aug.total_bookings, aug.cancellation_rate, aug.total_revenue, aug.adr) == (1, D("1.0000"), None, None)
    assert (aug.occupancy_rate, aug.revpar) == (D("1.0000"), None)
    assert (dec.total_revenue, dec.adr, dec.occupancy_rate, dec.revpar) == (D("4000.01"), D("2000.01"), None, None)
    occ = {r.month: r.occupancy_rate for r in occupancy.collect()}
    assert occ[d(2025, 9, 1)] == D("0.0000")
    checks = {r.check_name: r for r in reconcile.reconciliation_report(silver["bookings"], revenue).collect()}
    assert checks["revenue_check"].silver_value == D("10000.02") == checks["revenue_check"].gold_value
    assert checks["revenue_check"].diff == D("0.00")
    assert checks["booking_count_check"].silver_value == D("7") and checks["booking_count_check"].diff == 0


def test_tampered_gold_shows_a_difference(spark, silver):
    revenue = gold.monthly_revenue(silver["bookings"])
    from pyspark.sql import functions as F

    tampered = revenue.withColumn("total_revenue", F.col("total_revenue") + F.lit(1))
    checks = {r.check_name: r.diff for r in reconcile.reconciliation_report(silver["bookings"], tampered).collect()}
    assert checks["revenue_check"] != 0


def test_recorded_kpis_follow_from_their_inputs(spark):
    """The six recorded dashboard rows: given counts, revenue and occupancy, the rates follow."""
    from pyspark.sql import functions as F

    rows = [
        (d(2025, 7, 1), 10817, 1444, D("220997453"), D("0.7600"), D("0.1178"), D("20430.57"), D("15527.23")),
        (d(2025, 8, 1), 10791, 1430, D("224169383"), D("0.7602"), D("0.1170"), D("20773.74"), D("15792.20")),
        (d(2025, 9, 1), 10394, 1398, D("214742045"), D("0.7603"), D("0.1186"), D("20660.19"), D("15707.94")),
        (d(2025, 10, 1), 10862, 1480, D("222451256"), D("0.7598"), D("0.1199"), D("20479.77"), D("15560.53")),
        (d(2025, 11, 1), 10387, 1457, D("212635947"), D("0.7602"), D("0.1230"), D("20471.35"), D("15562.32")),
        (d(2025, 12, 1), 10505, 1485, D("215574395"), D("0.7596"), D("0.1239"), D("20521.12"), D("15587.84")),
    ]
    revenue = spark.createDataFrame(
        [(m, c, x, c + x, r) for m, c, x, r, *_ in rows],
        "month date, confirmed_bookings bigint, cancelled_bookings bigint, total_bookings bigint, total_revenue decimal(28,2)",
    ).withColumn("adr", F.round(F.try_divide("total_revenue", F.col("confirmed_bookings").cast("decimal(20,0)")), 2).cast("decimal(18,2)"))
    occupancy = spark.createDataFrame([(m, o) for m, _, _, _, o, *_ in rows], "month date, occupancy_rate decimal(9,4)")
    got = {r.month: r for r in gold.monthly_dashboard(revenue, occupancy).collect()}
    for m, _, _, _, _, cancel, adr, revpar in rows:
        assert (got[m].cancellation_rate, got[m].adr, got[m].revpar) == (cancel, adr, revpar)
