"""A delivery that was taken back leaves all tables as if it had never come."""

from __future__ import annotations

import datetime as dt

import pytest
from bags import spark_bag
from pyspark.sql import functions as F

from staylake.plans import gold, silver
from staylake.plans.deliveries import BookingDeliveries
from staylake.sources.audit_tables import RunLog
from staylake.sources.tables import RawTables
from staylake.sources.warehouse import Warehouse


def test_withdrawn_and_loaded_again(spark, sf0001, tmp_path, monkeypatch):
    raw = RawTables(spark, sf0001)
    hotels = silver.clean_hotels(raw.hotels())
    wh = Warehouse(spark, str(tmp_path))
    deliveries = BookingDeliveries(wh, hotels, buckets=4)

    def assert_built_from(rows) -> None:
        bookings = silver.clean_bookings(rows, hotels)
        assert spark_bag(deliveries.bookings.silver()) == spark_bag(bookings)
        assert spark_bag(deliveries.payments.silver()) == spark_bag(silver.clean_payments(raw.payments(), bookings))
        assert spark_bag(wh.read("gold", "monthly_revenue")) == spark_bag(gold.monthly_revenue(bookings))
        assert deliveries.bronze().count() == rows.count()

    deliveries.load(raw.bookings(), raw.payments())
    september = F.coalesce(F.trunc("booking_date", "month") == F.lit(dt.date(2025, 9, 1)), F.lit(False))
    with monkeypatch.context() as m:  # stops before the delivery leaves bronze
        m.setattr(wh, "declare", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            deliveries.withdraw(dt.date(2025, 9, 1), "r0")
    deliveries.withdraw(dt.date(2025, 9, 1), "r1")
    assert_built_from(raw.bookings().where(~september))
    version = deliveries.bookings.version()
    deliveries.withdraw(dt.date(2025, 9, 1), "r2")
    deliveries.withdraw(dt.date(1999, 1, 1), "r3")
    assert deliveries.bookings.version() == version and RunLog(wh).read().count() == 3
    deliveries.load(raw.bookings().where(september))
    assert_built_from(raw.bookings())
    deliveries.withdraw(None, "r4")
    assert_built_from(raw.bookings().where("booking_date IS NOT NULL"))


def test_several_tasks_write_a_bucket(spark, sf0001, tmp_path):
    raw = RawTables(spark, sf0001)
    hotels = silver.clean_hotels(raw.hotels())
    wh = Warehouse(spark, str(tmp_path))
    deliveries = BookingDeliveries(wh, hotels, buckets=1)
    some = raw.bookings().where("booking_date between '2025-08-15' and '2025-09-15'")

    def files() -> int:
        (folder,) = wh.bucket_folders("merged", "bookings").values()
        return len([name for name in wh._names(folder) if name.endswith(".parquet")])

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        deliveries.load(some)
        assert files() > 1
        deliveries.withdraw(dt.date(2025, 9, 1), "run-w")
        assert files() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rest = some.where("booking_date < '2025-09-01'")
    assert spark_bag(deliveries.bookings.silver()) == spark_bag(silver.clean_bookings(rest, hotels))
