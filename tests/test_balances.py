"""Streamed payment balances against the report over the same rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from bags import spark_bag

from staylake.plans import reports, silver
from staylake.schemas import BRONZE
from staylake.sources.warehouse import Warehouse
from staylake.streaming.balances import PaymentBalances


def booking(i: int, day: int, status: str = "Confirmed", amount: int = 900) -> tuple:
    stay = dt.date(2025, 8, 1)
    return (f"B{i}", "H1", "Delhi", "Suite", dt.date(2025, 6, day), stay, stay + dt.timedelta(1), 1, "OTA", "Group", status, Decimal(900), Decimal(amount))


def payment(i: int, booking_id: str | None, day: int, status: str = "Paid", amount: int = 100) -> tuple:
    return (f"P{i}", booking_id, status, Decimal(amount), dt.date(2025, 6, day))


BATCHES = [
    ([booking(1, 1)], [payment(1, "B1", 2), payment(2, "B2", 2), payment(3, None, 2), payment(4, "", 2)]),  # B2's payment comes first
    ([booking(2, 1), booking(3, 1)], []),
    ([booking(1, 5, amount=-5)], [payment(1, "B3", 9, amount=70), payment(2, "B2", 9, "Unknown")]),  # B1 goes, P1 moves, P2 goes
    ([], [payment(5, "B1", 3, "Refunded"), payment(1, "B3", 9, amount=70)]),
    ([booking(1, 9, "Cancelled"), booking(2, 1)], [payment(6, "B1", 3, "Failed")]),  # B1 returns with its payments
]


def test_every_batch_equals_the_report(spark, tmp_path, monkeypatch):
    hotels = spark.createDataFrame([("H1",)], "hotel_id string")
    read: tuple[list, list] = ([], [])
    for i, batch in enumerate(BATCHES):
        frames = [spark.createDataFrame(rows, BRONZE[t]) for rows, t in zip(batch, ("bookings_raw", "payments_raw"))]
        stream = PaymentBalances(Warehouse(spark, str(tmp_path)), buckets=3)
        if i in (2, 4):  # the batch stops after its sums were written, and is run again
            with monkeypatch.context() as m:
                m.setattr(stream.balances, "update", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    stream.merge(*frames, hotels, i)
        stream.merge(*frames, hotels, i)
        stream.merge(*frames, hotels, i)  # committed already
        for seen, rows in zip(read, batch):
            seen.extend(rows)
        raw = [spark.createDataFrame(rows, BRONZE[t]) for rows, t in zip(read, ("bookings_raw", "payments_raw"))]
        bookings = silver.clean_bookings(raw[0], hotels)
        assert spark_bag(stream.table()) == spark_bag(reports.payment_balance(bookings, silver.clean_payments(raw[1], bookings))), i


def test_both_folders_are_read(spark, tmp_path):
    folders = [str(tmp_path / t) for t in ("bookings", "payments")]
    for bookings, payments in ((BATCHES[0][0], BATCHES[0][1]), (BATCHES[1][0], BATCHES[4][1])):
        for rows, table, folder in zip((bookings, payments), ("bookings_raw", "payments_raw"), folders):
            spark.createDataFrame(rows, BRONZE[table]).coalesce(1).write.mode("append").parquet(folder)
        stream = PaymentBalances(Warehouse(spark, str(tmp_path / "warehouse")), buckets=2)
        stream.start(*folders, spark.createDataFrame([("H1",)], "hotel_id string"), str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted((r.booking_id, r.payment_count, int(r.balance)) for r in stream.table().collect()) == [("B1", 2, 800), ("B2", 1, 800), ("B3", 0, 900)]


def test_stored_balances_are_moved_once(spark, tmp_path, monkeypatch):
    hotels = spark.createDataFrame([("H1",)], "hotel_id string")
    warehouse = Warehouse(spark, str(tmp_path))
    stream, replace, exchanges = PaymentBalances(warehouse, buckets=2), warehouse.replace, []

    def counted(df, layer, table, **kwargs):
        if layer == "gold":
            exchanges.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return replace(df, layer, table, **kwargs)

    monkeypatch.setattr(warehouse, "replace", counted)
    for i, batch in enumerate(BATCHES[:2]):
        stream.merge(*(spark.createDataFrame(rows, BRONZE[t]) for rows, t in zip(batch, ("bookings_raw", "payments_raw"))), hotels, i)
    assert exchanges == [1, 1]
