"""Past states, differences, matches and price summaries against plain computations over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from bags import spark_bag
from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import gold, history, matching, silver
from staylake.schemas import BRONZE
from staylake.session import stored
from staylake.sources.tables import RawTables
from staylake.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return RawTables(spark, sf001)


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return jobs._silver(spark, sf001, "bookings", "payments")


def known(bookings_raw, day: dt.date):
    return bookings_raw.where(F.col("booking_date").isNull() | (F.col("booking_date") <= F.lit(day)))


def test_revenue_as_known_equals_a_rebuild_of_the_day(spark, sf001, raw, frames):
    out = defaultdict(list)
    for r in jobs.revenue_as_known(spark, sf001).collect():
        out[r.known_on].append(tuple(r)[1:])
    days = sorted(r[0] for r in raw.bookings().select("booking_date").where("booking_date IS NOT NULL").distinct().collect())
    assert set(out) <= set(days) and days[-1] in out
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-20], days[-1]):
        rebuilt = gold.monthly_revenue(silver.clean_bookings(known(raw.bookings(), day), frames.hotels))
        assert sorted(out.get(day, [])) == sorted(map(tuple, rebuilt.collect())), day


def test_cancellation_timing(spark, sf001, raw, frames):
    versions = defaultdict(list)
    for r in silver.normalize(raw.bookings(), silver.BOOKINGS).where("booking_date IS NOT NULL").collect():
        versions[r.booking_id].append((r.booking_date, r.booking_status))
    last = max(d for v in versions.values() for d, _ in v)
    ends = defaultdict(list)
    for b in frames.bookings.collect():
        if b.booking_id not in versions:
            continue
        booked = min(d for d, _ in versions[b.booking_id])
        gone = min((d for d, s in versions[b.booking_id] if s == "Cancelled"), default=None)
        if gone == booked or b.checkin_date < booked:
            continue
        end = min(d for d in (gone, b.checkin_date, last) if d)
        ends[b.booking_channel].append(((end - booked).days, end == gone))
    want = {}
    for channel, rows in ends.items():
        stands = 1.0
        for day in sorted({d for d, gone in rows if gone}):
            n, at_risk = sum(r == (day, True) for r in rows), sum(d >= day for d, _ in rows)
            stands *= 1 - n / at_risk
            want[channel, day] = (n, at_risk, pytest.approx(stands))
    assert {(r[0], r[1]): tuple(r)[2:] for r in jobs.cancellation_timing(spark, sf001).collect()} == want


def test_gold_difference(spark, sf001, raw, frames):
    day = dt.date(2025, 10, 1)
    old, new = (
        {r.booking_id: r for r in silver.clean_bookings(rows, frames.hotels).collect()}
        for rows in (known(raw.bookings(), day - dt.timedelta(1)), raw.bookings())
    )

    def counts(r):
        return (r.checkin_date.replace(day=1), r.total_amount if r.booking_status == "Confirmed" else Decimal(0)) if r else (None, None)

    want = set()
    for i in old.keys() | new.keys():
        a, b = old.get(i), new.get(i)
        if a != b:
            (am, ar), (bm, br) = counts(a), counts(b)
            want.add((i, "changed" if a and b else "removed" if a else "added", am, bm, ar, br))
    assert set(map(tuple, jobs.gold_difference(spark, sf001, day).collect())) == want


def test_only_differing_parts_are_compared(spark, tmp_path, frames):
    versions = history.BookingVersions(Warehouse(spark, str(tmp_path)), buckets=4)
    two = [r.booking_id for r in frames.bookings.where("booking_status = 'Confirmed'").orderBy("booking_id").limit(2).collect()]
    shift = F.when(F.col("booking_id") == two[0], 5).when(F.col("booking_id") == two[1], -5).otherwise(0)
    changed = frames.bookings.withColumn("total_amount", (F.col("total_amount") + shift).cast("decimal(18,2)"))
    a, b, c = versions.store(frames.bookings), versions.store(changed), versions.store(changed.repartition(3))
    assert versions.differing_parts(a, b).count() <= 2 and versions.differing_parts(b, c).isEmpty()
    assert sorted((r.booking_id, r.new_revenue - r.old_revenue) for r in versions.difference(a, b).collect()) == [(two[0], 5), (two[1], -5)]
    assert versions.difference(b, c).isEmpty()


def test_orphan_payment_matches(spark, sf001, raw, frames):
    ids = {(r[0] or "").strip(" ") for r in raw.bookings().select("booking_id").collect()}
    booked = {r.booking_id: r.booking_date for r in frames.bookings.collect()}
    owed = [(r.booking_id, r.balance, booked[r.booking_id]) for r in jobs.payment_balance(spark, sf001).where("balance > 0").collect()]
    rows = {}
    for r in silver.normalize(raw.payments(), silver.PAYMENTS).where("payment_id <> ''").collect():
        order = (r.payment_date is not None, r.payment_date or dt.date.min)
        key = (r.booking_id is None, r.booking_id or "", r.payment_status is None, r.payment_status or "", r.paid_amount is None, r.paid_amount or 0)
        if r.payment_id not in rows or order > rows[r.payment_id][0] or (order == rows[r.payment_id][0] and key < rows[r.payment_id][1]):
            rows[r.payment_id] = (order, key, r)
    paid = [r for *_, r in rows.values() if r.payment_status == "Paid" and r.payment_date and r.paid_amount is not None and r.paid_amount >= 0]
    paid = [r for r in paid if not r.booking_id or r.booking_id not in ids]
    pairs = [
        (abs(p.paid_amount - balance), abs((p.payment_date - day).days), p.payment_id, i, p.paid_amount, balance, p.paid_amount - balance, (p.payment_date - day).days)
        for p in paid for i, balance, day in owed
        if day and abs(p.paid_amount - balance) * 100 <= balance and abs((p.payment_date - day).days) <= 7
    ]
    by_payment, by_booking = {}, {}
    for pair in pairs:
        gap, days, p, b = pair[:4]
        by_payment[p] = min(by_payment.get(p, (gap, days, b)), (gap, days, b))
        by_booking[b] = min(by_booking.get(b, (gap, days, p)), (gap, days, p))
    want = {pair[2:] for pair in pairs if by_payment[pair[2]][2] == pair[3] and by_booking[pair[3]][2] == pair[2]}
    assert set(map(tuple, jobs.orphan_payment_matches(spark, sf001).collect())) == want and want


def test_many_possible_matches_are_not_paired(spark, monkeypatch):
    """Amounts and dates so close that every payment could belong to every booking."""
    n, day = 300, dt.date(2025, 8, 15)
    payments = [(f"P{i:03}", None, "Paid", Decimal(100_000 + 2 * i) / 100, day + dt.timedelta(i % 5)) for i in range(n)]
    owed = [(f"B{i:03}", Decimal(100_001 + 3 * i) / 100, day + dt.timedelta(i % 3)) for i in range(n)]
    bookings = spark.createDataFrame([(b, on) for b, _, on in owed], "booking_id string, booking_date date")
    balances = spark.createDataFrame([r[:2] for r in owed], "booking_id string, balance decimal(28,2)")
    rows = []
    monkeypatch.setattr(matching, "stored", lambda df, name: rows.append(df.count()) or stored(df, name))
    found = matching.orphan_payment_matches(spark.createDataFrame(payments, BRONZE["payments_raw"]), bookings, bookings, balances).collect()
    assert max(rows) <= n
    order = {(p, b): (abs(a - c), abs((on - made).days)) for p, _, _, a, on in payments for b, c, made in owed}
    by_payment = {p: min((order[p, b], b) for b, *_ in owed)[1] for p, *_ in payments}
    by_booking = {b: min((order[p, b], p) for p, *_ in payments)[1] for b, *_ in owed}
    assert {(r.payment_id, r.booking_id) for r in found} == {(p, b) for p, b in by_payment.items() if by_booking[b] == p}


def test_price_levels(spark, sf001, frames):
    rows = frames.bookings.select("checkin_date", "room_type", "hotel_id", "room_price_per_night").collect()
    out = {(r.end_date, r.room_type): r for r in jobs.stored_price_sketches(spark, sf001).collect()}
    seen = 0
    for i in range(184):
        end = dt.date(2025, 7, 1) + dt.timedelta(i)
        groups = defaultdict(list)
        for day, room_type, hotel, price in rows:
            if 0 <= (end - day).days <= 27:
                groups[room_type].append((float(price), hotel))
        for room_type, found in groups.items():
            r, prices = out[end, room_type], sorted(p for p, _ in found)
            seen += 1
            assert r.bookings == len(found) and r.approx_hotels == pytest.approx(len({h for _, h in found}), rel=0.05)
            for q, value in ((0.5, r.p50_price), (0.9, r.p90_price)):
                assert value == pytest.approx(prices[math.ceil(q * len(prices)) - 1], rel=0.021)
    assert seen == len(out)
