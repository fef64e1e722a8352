"""Reports match their reference statements; approximate reports stay inside their tolerances."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from staylake import jobs
from staylake.plans import reference_sql as R
from staylake.plans import reports
from staylake.schemas import BRONZE

from bags import assert_same_bag, duck, duck_bag, spark_bag

EXACT = {
    "hotel_monthly_revenue": (jobs.hotel_monthly_revenue, R.HOTEL_MONTHLY_REVENUE),
    "top_hotels_by_revenue": (jobs.top_hotels_by_revenue, R.TOP_HOTELS_BY_REVENUE),
    "city_monthly_dashboard": (jobs.city_monthly_dashboard, R.CITY_MONTHLY_DASHBOARD),
    "channel_segment_mix": (jobs.channel_segment_mix, R.CHANNEL_SEGMENT_MIX),
    "lead_time_cancellation": (jobs.lead_time_cancellation, R.LEAD_TIME_CANCELLATION),
    "length_of_stay_mix": (jobs.length_of_stay_mix, R.LENGTH_OF_STAY_MIX),
    "rate_vs_base_rate": (jobs.rate_vs_base_rate, R.RATE_VS_BASE_RATE),
    "payment_balance": (jobs.payment_balance, R.PAYMENT_BALANCE),
    "payment_status_monthly": (jobs.payment_status_monthly, R.PAYMENT_STATUS_MONTHLY),
    "hotel_daily_occupancy": (jobs.hotel_daily_occupancy, R.HOTEL_DAILY_OCCUPANCY),
    "revpar_by_hotel_month": (jobs.revpar_by_hotel_month, R.REVPAR_BY_HOTEL_MONTH),
    "city_mismatch_report": (jobs.city_mismatch_report, R.CITY_MISMATCH_REPORT),
    "inventory_repeat_days": (jobs.inventory_repeat_days, R.INVENTORY_REPEAT_DAYS),
    "room_nights_by_month": (jobs.room_nights_by_month, R.ROOM_NIGHTS_BY_MONTH),
    "amount_mismatch_report": (jobs.amount_mismatch_report, R.AMOUNT_MISMATCH_REPORT),
    "rolling_28d_bookings": (jobs.rolling_28d_bookings, R.ROLLING_28D_BOOKINGS),
    "hotel_catalog": (jobs.hotel_catalog, R.HOTEL_CATALOG),
    "amended_bookings": (jobs.amended_bookings, R.AMENDED_BOOKINGS),
    "orphan_report": (jobs.orphan_report, R.ORPHAN_REPORT),
    "duplicate_key_report": (jobs.duplicate_key_report, R.DUPLICATE_KEY_REPORT),
    "data_quality_scorecard": (jobs.data_quality_scorecard, R.DATA_QUALITY_SCORECARD),
    "parse_quarantined_bookings": (jobs.parse_quarantined_bookings, R.PARSE_QUARANTINED_BOOKINGS),
    "payment_coverage": (jobs.payment_coverage, R.PAYMENT_COVERAGE),
    "hotel_versions": (jobs.hotel_versions, R.HOTEL_VERSIONS),
    "booking_pace": (jobs.booking_pace, R.BOOKING_PACE),
    "booked_vs_reported_nights": (jobs.booked_vs_reported_nights, R.BOOKED_VS_REPORTED_NIGHTS),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_report_matches_reference(spark, sf001, name):
    job, sql = EXACT[name]
    df = job(spark, sf001)
    assert_same_bag(spark_bag(df), duck_bag(sf001, sql, df.columns))


def _exact_quantile(values: list[float], q: float) -> float:
    """Smallest v with at least q*n values at or below it."""
    values = sorted(values)
    n = len(values)
    return values[max(0, math.ceil(q * n) - 1)]


def _quantile_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    exact = _exact_quantile(values, q)
    if exact and abs(got - exact) <= 0.05 * abs(exact):
        return True
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= tol for r in ranks)


def test_price_quantiles_within_tolerance(spark, sf001):
    got = {(r.month, r.room_type): r for r in jobs.approx_price_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.sql(
        R.CLEAN_BOOKINGS.replace("SELECT * FROM clean_bookings", "SELECT CAST(date_trunc('month', checkin_date) AS DATE), room_type, CAST(room_price_per_night AS DOUBLE) FROM clean_bookings")
    ).fetchall()
    groups: dict = {}
    for m, rt, p in rows:
        groups.setdefault((m, rt), []).append(p)
    assert set(groups) == set(got)
    for k, vals in groups.items():
        r = got[k]
        assert r.bookings == len(vals)
        assert _quantile_ok(vals, 0.5, r.p50_price), k
        assert _quantile_ok(vals, 0.9, r.p90_price), k


def test_occupancy_quantiles_within_tolerance(spark, sf001):
    got = {(r.city, r.month): r for r in jobs.approx_occupancy_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    sql = R.CLEAN_ROOM_INVENTORY.replace(
        "SELECT * FROM clean_room_inventory",
        "SELECT h.city, CAST(date_trunc('month', i.date) AS DATE), i.occupied_rooms / i.available_rooms "
        "FROM clean_room_inventory i JOIN clean_hotels h USING (hotel_id)",
    )
    groups: dict = {}
    for city, m, ratio in con.sql(sql).fetchall():
        groups.setdefault((city, m), []).append(ratio)
    assert set(groups) == set(got)
    for k, vals in groups.items():
        r = got[k]
        assert r.days == len(vals)
        assert _quantile_ok(vals, 0.5, r.p50_occupancy), k
        assert _quantile_ok(vals, 0.9, r.p90_occupancy), k


def test_distinct_keys_within_five_percent(spark, sf001):
    got = {r.source_table: r for r in jobs.approx_distinct_raw_keys(spark, sf001).collect()}
    con = duck(sf001)
    keys = {"hotels_raw": "hotel_id", "room_types_raw": "room_type_id", "bookings_raw": "booking_id",
            "payments_raw": "payment_id", "room_inventory_raw": "hotel_id"}
    for table, key in keys.items():
        (n, d), = con.sql(
            f"SELECT count(*), count(DISTINCT CASE WHEN trim({key}, ' ') <> '' THEN trim({key}, ' ') END) FROM {table}"
        ).fetchall()
        assert got[table].raw_rows == n
        assert abs(got[table].approx_distinct - d) <= 0.05 * d


def test_heavy_hotels_thresholds(spark, sf001):
    got = {r.hotel_id: r.approx_rows for r in jobs.approx_heavy_hotels(spark, sf001).collect()}
    con = duck(sf001)
    total = con.sql("SELECT count(*) FROM bookings_raw").fetchall()[0][0]
    exact = dict(
        con.sql(
            "SELECT trim(hotel_id, ' '), count(*) FROM bookings_raw WHERE trim(hotel_id, ' ') <> '' GROUP BY 1"
        ).fetchall()
    )
    for h, n in exact.items():
        if n >= 0.01 * total:
            assert h in got
        if n < 0.005 * total:
            assert h not in got
    for h, approx in got.items():
        assert abs(approx - exact[h]) <= 0.001 * total


def test_booking_pace_keeps_every_week_of_lead_time(spark):
    """Two bookings made up for the test: 60 weeks ahead and on the day."""
    day = dt.date(2025, 8, 1)
    rows = spark.createDataFrame(
        [(day - dt.timedelta(weeks=60), day, "Confirmed"), (day, day, "Cancelled")], "booking_date date, checkin_date date, booking_status string"
    )
    got = sorted((r.weeks_out, r.bookings, r.bookings_on_books, r.confirmed_on_books) for r in reports.booking_pace(rows).collect())
    assert got == [(0, 1, 2, 1), (60, 1, 1, 1)]


def test_booking_history_by_hand(spark):
    """Versions made up for the test: an amendment, a repeat that differs in padding, and one without a date."""
    d = lambda day: dt.date(2025, 7, day)
    row = lambda i, booked, city: (i, "H1", city, "Suite", booked, d(20), d(22), 2, "OTA", "Group", "Confirmed", None, None)
    rows = [row("B1", d(1), "Delhi"), row(" B1", d(1), " delhi "), row("B1", d(3), "Delhi"), row("B1", None, "Goa"), row("B2", None, "Goa"), row("", d(1), "Goa")]
    out = reports.booking_history(spark.createDataFrame(rows, BRONZE["bookings_raw"])).collect()
    got = sorted(((r.booking_id, r.booking_date, r.valid_to, r.is_current) for r in out), key=str)
    expected = [("B1", d(1), d(3), False), ("B1", d(3), None, True), ("B1", None, d(1), False), ("B2", None, None, True)]
    assert got == sorted(expected, key=str)


def test_house_count_by_hand(spark):
    """Stays made up for the test: two nights twice, a day use, and a cancelled one."""
    d = lambda day: dt.date(2025, 7, day)
    stays = [("H1", d(1), d(3), "Confirmed")] * 2 + [("H1", d(3), d(3), "Confirmed"), ("H1", d(9), d(10), "Cancelled")]
    bookings = spark.createDataFrame(stays, "hotel_id string, checkin_date date, checkout_date date, booking_status string")
    hotels = spark.createDataFrame([("H1", 1)], "hotel_id string, total_rooms int")
    out = sorted(tuple(r)[1:] for r in reports.hotel_daily_house_count(bookings, hotels).collect())
    assert out == [(d(1), 2, 0, 2, 1, 1), (d(2), 0, 0, 2, 1, 1), (d(3), 1, 3, 0, 1, 0)]


def test_arrival_lag_by_hand(spark):
    """Files made up for the test: early, late, never announced, never landed."""
    at = lambda day, hour: dt.datetime(2025, 7, day, hour, tzinfo=dt.timezone.utc)
    lines = [("a/1", at(1, 1), 1, ""), ("a/1", at(2, 23), 2, ""), ("a/2", at(4, 0), 1, ""), ("b", at(4, 0), 1, "")]
    landing = spark.createDataFrame(lines, "file_name string, arrived_at timestamp, line_no int, line string")
    schedule = spark.createDataFrame([("a/1", dt.date(2025, 7, 3)), ("a/2", dt.date(2025, 7, 1)), ("a/3", dt.date(2025, 7, 1))], "file_name string, delivery_date date")
    out = {tuple(r) for r in reports.landing_arrival_lag(landing, schedule).collect()}
    assert out == {("a", "landed", -1, 1), ("a", "landed", 3, 1), ("a", "missing", None, 1), ("b", "unannounced", None, 1)}
