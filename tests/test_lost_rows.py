"""Which test rejects a raw row, and which ids reach neither silver nor the quarantine; rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from staylake import jobs
from staylake.schemas import BRONZE

d = dt.date


def _booking(booking_id, hotel_id="H1", city="Delhi", status="Confirmed", price=D("1000.00"), booked=d(2025, 6, 1), checkout=d(2025, 7, 12)):
    return (booking_id, hotel_id, city, "Suite", booked, d(2025, 7, 10), checkout, 2, "OTA", "Leisure", status, price, D("2000.00"))


ROWS = {
    "hotels_raw": [("H1", "Inn", "Delhi", 100), (" H1", "Inn", "Delhi", 90), ("H2", "Lodge", None, 50), ("H3", "Hut", "Pune", 5)],
    "room_types_raw": [("RT1", "H1", "Suite", D("5000.00")), ("RT2", "H1", "Suite", None), ("RT3", "H2", "Villa", D("5000.00"))],
    "bookings_raw": [
        _booking("B1"),
        # No price: the keep rules fail and no reject test is TRUE, on both rows.
        _booking("B2", price=None),
        _booking("B2 ", price=None, booked=None),
        # An older version is rejected, so the id is in the quarantine.
        _booking("B3", price=None),
        _booking("B3", city="Goa", status="Lost", booked=d(2025, 5, 1)),
        _booking("B4", hotel_id=None, checkout=d(2025, 7, 1)),
        _booking(None, price=None),
    ],
    "payments_raw": [("P1", "B1", "Paid", D("10.00"), None), ("P2", "B1", None, D("10.00"), None), ("P3", "B2", "Paid", D("-1.00"), None)],
    "room_inventory_raw": [
        ("H1", d(2025, 7, 1), 100, 80),
        ("H1", d(2025, 7, 1), None, 80),
        (" H1", d(2025, 7, 2), 100, None),
        ("H1", d(2025, 7, 3), 50, 60),
        (None, d(2025, 7, 3), None, 60),
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("lost")
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, BRONZE[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_reject_rule_breakdown(spark, source):
    assert {tuple(r) for r in jobs.reject_rule_breakdown(spark, source).collect()} == {
        ("hotels_raw", "city", 1, 0),
        ("hotels_raw", "total_rooms", 1, 0),
        ("room_types_raw", "hotel_id", 1, 0),
        ("room_types_raw", "room_type", 1, 0),
        ("bookings_raw", "booking_id", 1, 1),
        ("bookings_raw", "city", 1, 0),
        ("bookings_raw", "booking_status", 1, 0),
        ("bookings_raw", "hotel_id", 1, 0),
        ("bookings_raw", "checkout_date", 1, 0),
        ("payments_raw", "booking_id", 1, 0),
        ("payments_raw", "paid_amount", 1, 0),
        ("room_inventory_raw", "occupied_rooms", 1, 1),
        ("room_inventory_raw", "hotel_id", 1, 1),
    }


def test_silent_losses(spark, source):
    assert {tuple(r) for r in jobs.silent_losses(spark, source).collect()} == {
        ("hotels_raw", "H2", 1),
        ("room_types_raw", "RT2", 1),
        ("bookings_raw", "B2", 2),
        ("payments_raw", "P2", 1),
        ("room_inventory_raw", "H1", 2),
    }
