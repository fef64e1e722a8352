"""Properties over generated raw rows: unique keys, no orphans, zero reconciliation differences,
independence from row order and partitioning, and agreement with the reference statements."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staylake.plans import gold, reconcile
from staylake.plans import reference_sql as R
from staylake.plans.silver import clean_bookings, clean_hotels
from staylake.schemas import BRONZE

from bags import as_bag

# Generated values mix clean and dirty spellings, like the partner files.
HOTEL_IDS = st.sampled_from(["H1", " H1", "H2 ", "H2", "H3", "h3", "", " ", None])
CITIES = st.sampled_from(["Delhi", " delhi ", "MUMBAI", "Pune", "", None, "Chennai", "Delhi "])
ROOMS = st.one_of(st.none(), st.integers(min_value=-1, max_value=600))
BOOKING_IDS = st.sampled_from(["B1", " B1", "B2", "B3", "B3 ", "", None])
DATES = st.one_of(st.none(), st.dates(min_value=dt.date(2025, 6, 20), max_value=dt.date(2026, 1, 10)))
STATUS = st.sampled_from(["Confirmed", " cancelled", "No-Show", "", None, "CANCELLED"])
MONEY = st.one_of(st.none(), st.decimals(min_value=-10, max_value=120000, places=2, allow_nan=False))

hotel_rows = st.lists(st.tuples(HOTEL_IDS, st.sampled_from(["Inn", " ", None]), CITIES, ROOMS), min_size=1, max_size=12)
booking_rows = st.lists(
    st.tuples(
        BOOKING_IDS, HOTEL_IDS, CITIES, st.sampled_from(["Standard", "suite", "Penthouse", None]), DATES, DATES, DATES,
        st.one_of(st.none(), st.integers(min_value=-1, max_value=40)),
        st.sampled_from(["ota", "Direct", None, "Walk-in"]), st.sampled_from(["Group", "Crew", None]), STATUS, MONEY, MONEY,
    ),
    min_size=1,
    max_size=25,
)


def _duck_rows(table: str, rows: list[tuple]) -> pa.Table:
    schema = BRONZE[table]
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    types = {"string": pa.string(), "int": pa.int32(), "date": pa.date32(), "decimal(18,2)": pa.decimal128(18, 2)}
    arrays = [pa.array(list(c), type=types[f.dataType.simpleString()]) for c, f in zip(cols, schema.fields)]
    return pa.table(arrays, names=schema.fieldNames())


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(hotel_rows, booking_rows, st.integers(min_value=1, max_value=5))
def test_silver_properties(spark, hotels_in, bookings_in, parts):
    bookings_in = [tuple(Decimal(v).quantize(Decimal("0.01")) if isinstance(v, Decimal) else v for v in r) for r in bookings_in]
    hotels_raw = spark.createDataFrame(hotels_in, BRONZE["hotels_raw"])
    bookings_raw = spark.createDataFrame(bookings_in, BRONZE["bookings_raw"])
    hotels = clean_hotels(hotels_raw)
    bookings = clean_bookings(bookings_raw, hotels)
    h_rows, b_rows = hotels.collect(), bookings.collect()

    assert len({r.hotel_id for r in h_rows}) == len(h_rows)
    assert len({r.booking_id for r in b_rows}) == len(b_rows)
    assert {r.hotel_id for r in b_rows} <= {r.hotel_id for r in h_rows}

    # Row order and partitioning do not change the result.
    shuffled = bookings_raw.orderBy((bookings_raw["booking_id"].isNull()), bookings_raw["total_amount"].desc()).repartition(parts)
    assert as_bag(clean_bookings(shuffled, hotels).collect()) == as_bag(b_rows)

    # Gold reconciles to zero whenever a confirmed booking exists.
    revenue = gold.monthly_revenue(bookings)
    checks = {r.check_name: r for r in reconcile.reconciliation_report(bookings, revenue).collect()}
    assert checks["booking_count_check"].diff in (0, None)
    if any(r.booking_status == "Confirmed" for r in b_rows):
        assert checks["revenue_check"].diff == 0

    # The same rows give the same silver tables in the reference statements.
    con = duckdb.connect()
    con.register("hotels_raw", _duck_rows("hotels_raw", hotels_in))
    con.register("bookings_raw", _duck_rows("bookings_raw", bookings_in))
    assert as_bag(con.sql(R.CLEAN_HOTELS).fetchall()) == as_bag(h_rows)
    assert as_bag(con.sql(R.CLEAN_BOOKINGS).fetchall()) == as_bag(b_rows)
