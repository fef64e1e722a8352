"""Reports over the silver tables.

Design rule for every report that needs a hotel attribute (its city): aggregate the fact rows to
one row per hotel and group *first*, then join the small result to the hotels. A hotel that
carries a third of all bookings then reaches the join as a handful of partial rows, not as a
third of the fact table. Sums and counts are additive, so re-aggregating after the join is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import count_ratio, exact_ratio, month_start, widen_int
from staylake.operators.aggregates import filtered_count, filtered_sum
from staylake.operators.topk import top_n_per_group
from staylake.plans.entities import BOOKINGS, HOTELS
from staylake.plans.gold import (
    CANCELLED,
    CONFIRMED,
    dashboard_from,
    occupancy_kpis,
    revenue_kpis,
    revpar,
)
from staylake.plans.silver import normalize
from staylake.schemas import MONEY, MONEY_SUM, RATE


def _status(value: str) -> Column:
    return F.col("booking_status") == F.lit(value)


def _checkin_month() -> Column:
    return month_start("checkin_date").alias("month")


# Revenue partials: additive per-group figures that can be re-aggregated after a join ----------
def revenue_partials(bookings: DataFrame, group: list) -> DataFrame:
    return bookings.groupBy(*group).agg(
        filtered_count(_status(CONFIRMED)).cast("bigint").alias("confirmed_bookings"),
        filtered_count(_status(CANCELLED)).cast("bigint").alias("cancelled_bookings"),
        F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
        filtered_sum("total_amount", _status(CONFIRMED)).cast(MONEY_SUM).alias("total_revenue"),
    )


def _regroup_revenue(partials: DataFrame, group: list) -> DataFrame:
    return partials.groupBy(*group).agg(
        F.sum("confirmed_bookings").cast("bigint").alias("confirmed_bookings"),
        F.sum("cancelled_bookings").cast("bigint").alias("cancelled_bookings"),
        F.sum("total_bookings").cast("bigint").alias("total_bookings"),
        F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
    )


def _with_adr(df: DataFrame) -> DataFrame:
    return df.withColumn("adr", exact_ratio(F.col("total_revenue"), widen_int("confirmed_bookings"), 2, MONEY))


def _hotel_city(hotels: DataFrame) -> DataFrame:
    return hotels.select("hotel_id", "city")


# Per hotel ---------------------------------------------------------------------------------
def hotel_monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Revenue KPIs per hotel and check-in month, defined exactly as the monthly table."""
    return revenue_kpis(bookings, ["hotel_id", _checkin_month()]).select(
        "hotel_id", "month", "confirmed_bookings", "cancelled_bookings", "total_bookings", "total_revenue", "adr"
    )


def top_hotels_by_revenue(hotel_revenue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hotels with the highest confirmed revenue per month; ties broken by hotel id."""
    ranked = top_n_per_group(
        hotel_revenue.where(F.col("total_revenue").isNotNull()),
        ["month"],
        [F.col("total_revenue").desc(), F.col("hotel_id").asc()],
        n,
    )
    return ranked.select("month", F.col("rank").cast("int"), "hotel_id", "total_revenue", "confirmed_bookings")


def hotel_daily_occupancy(inventory: DataFrame) -> DataFrame:
    """Per hotel-day: rows, summed occupied and available rooms, and their ratio."""
    return (
        inventory.groupBy("hotel_id", "date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum("occupied_rooms").cast("bigint").alias("occupied_rooms"),
            F.sum("available_rooms").cast("bigint").alias("available_rooms"),
        )
        .withColumn("occupancy_rate", count_ratio("occupied_rooms", "available_rooms", 4, RATE))
    )


def revpar_by_hotel_month(bookings: DataFrame, inventory: DataFrame) -> DataFrame:
    """ADR, occupancy and RevPAR per hotel and month of bookings."""
    rev = revenue_kpis(bookings, ["hotel_id", _checkin_month()]).select("hotel_id", "month", "adr")
    occ = occupancy_kpis(inventory, ["hotel_id", month_start("date").alias("month")]).select(
        "hotel_id", "month", "occupancy_rate"
    )
    return rev.join(occ, ["hotel_id", "month"], "left").select(
        "hotel_id", "month", "adr", "occupancy_rate", revpar().alias("revpar")
    )


def rolling_28d_bookings(bookings: DataFrame, days: int = 28) -> DataFrame:
    """Bookings per hotel and check-in day, and over the trailing ``days`` calendar days.

    Bookings are first counted per hotel-day, so each hotel's window partition holds at most one
    row per calendar day, however many bookings the hotel has.
    """
    daily = bookings.groupBy("hotel_id", "checkin_date").agg(F.count(F.lit(1)).cast("bigint").alias("day_bookings"))
    day_no = F.datediff(F.col("checkin_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("hotel_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.withColumn("bookings_28d", F.sum("day_bookings").over(w).cast("bigint"))


# Per city ----------------------------------------------------------------------------------
def city_monthly_dashboard(bookings: DataFrame, inventory: DataFrame, hotels: DataFrame) -> DataFrame:
    """The monthly dashboard per hotel city (the hotel's city, not the booking's)."""
    cities = _hotel_city(hotels)
    rev_partials = revenue_partials(bookings, ["hotel_id", _checkin_month()])
    rev = _with_adr(_regroup_revenue(rev_partials.join(cities, "hotel_id"), ["city", "month"]))
    occ_partials = inventory.groupBy("hotel_id", month_start("date").alias("month")).agg(
        F.sum("occupied_rooms").alias("occupied_rooms"), F.sum("available_rooms").alias("available_rooms")
    )
    occ = (
        occ_partials.join(cities, "hotel_id")
        .groupBy("city", "month")
        .agg(F.sum("occupied_rooms").alias("occupied_rooms"), F.sum("available_rooms").alias("available_rooms"))
        .withColumn("occupancy_rate", count_ratio("occupied_rooms", "available_rooms", 4, RATE))
    )
    return dashboard_from(rev, occ, ("city", "month"))


def city_mismatch_report(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Silver bookings whose city differs from their hotel's city, counted per pair."""
    per_hotel = bookings.groupBy("hotel_id", F.col("city").alias("booking_city")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_hotel.join(hotels.select("hotel_id", F.col("city").alias("hotel_city")), "hotel_id")
    return (
        joined.where(~F.col("hotel_city").eqNullSafe(F.col("booking_city")))
        .groupBy("hotel_city", "booking_city")
        .agg(F.sum("n").cast("bigint").alias("bookings"))
    )


# Mix reports -------------------------------------------------------------------------------
def channel_segment_mix(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(_checkin_month(), "booking_channel", "market_segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
        filtered_count(_status(CANCELLED)).cast("bigint").alias("cancelled_bookings"),
        filtered_sum("total_amount", _status(CONFIRMED)).cast(MONEY_SUM).alias("total_revenue"),
    )


LEAD_BANDS = ((0, 6, "0-6"), (7, 29, "7-29"), (30, 89, "30-89"), (90, None, "90+"))


def lead_band(lead_days: Column) -> Column:
    """Lead-time band; 'unknown' when the booking date is missing or after check-in."""
    expr = F.when(lead_days.isNull() | (lead_days < 0), F.lit("unknown"))
    for lo, hi, label in LEAD_BANDS:
        test = lead_days >= lo if hi is None else lead_days.between(lo, hi)
        expr = expr.when(test, F.lit(label))
    return expr


def lead_time_cancellation(bookings: DataFrame) -> DataFrame:
    lead = F.datediff("checkin_date", "booking_date")
    return (
        bookings.groupBy(lead_band(lead).alias("lead_band"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
            filtered_count(_status(CANCELLED)).cast("bigint").alias("cancelled_bookings"),
        )
        .withColumn("cancellation_rate", count_ratio("cancelled_bookings", "total_bookings", 4, RATE))
    )


def length_of_stay_mix(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(_checkin_month(), "nights").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
        filtered_count(_status(CONFIRMED)).cast("bigint").alias("confirmed_bookings"),
        filtered_sum("total_amount", _status(CONFIRMED)).cast(MONEY_SUM).alias("total_revenue"),
    )


def rate_vs_base_rate(bookings: DataFrame, room_types: DataFrame) -> DataFrame:
    """Average booked nightly price against the listed base rate per hotel, room type and month."""
    base = room_types.groupBy("hotel_id", "room_type").agg(F.max("base_rate").alias("base_rate"))
    booked = bookings.groupBy("hotel_id", "room_type", _checkin_month()).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.sum("room_price_per_night").alias("price_sum"),
    )
    avg_price = exact_ratio(F.col("price_sum"), widen_int("bookings"), 2, MONEY)
    return (
        booked.join(base, ["hotel_id", "room_type"])
        .withColumn("avg_price", avg_price)
        .select(
            "hotel_id",
            "room_type",
            "month",
            "bookings",
            "avg_price",
            F.col("base_rate").cast(MONEY).alias("base_rate"),
            exact_ratio(F.col("avg_price"), F.col("base_rate"), 4, "decimal(12,4)").alias("price_to_base"),
        )
    )


def room_nights_by_month(bookings: DataFrame) -> DataFrame:
    """Confirmed stay-nights per calendar month, each stay split across the months it spans.

    A stay expands to one row per month it touches (a handful at most), never to one row per
    night; nights in a month are the overlap of [check-in, check-out) with that month.
    """
    return (
        confirmed_nights_by_month(bookings)
        .groupBy("month")
        .agg(F.sum("n").cast("bigint").alias("room_nights"), F.count(F.lit(1)).cast("bigint").alias("bookings"))
    )


def confirmed_nights_by_month(bookings: DataFrame) -> DataFrame:
    """``(hotel_id, month, n)``: the nights each confirmed stay spends in each month it touches."""
    stays = bookings.where(_status(CONFIRMED) & (F.col("checkout_date") > F.col("checkin_date")))
    months = F.sequence(
        month_start("checkin_date"), month_start(F.date_sub("checkout_date", 1)), F.expr("INTERVAL 1 MONTH")
    )
    per_month = stays.select("hotel_id", "checkin_date", "checkout_date", F.explode(months).alias("month"))
    nights = F.datediff(
        F.least(F.col("checkout_date"), F.add_months("month", 1)), F.greatest(F.col("checkin_date"), F.col("month"))
    )
    return per_month.select("hotel_id", "month", nights.alias("n")).where(F.col("n") > 0)


def amount_mismatch_report(bookings: DataFrame) -> DataFrame:
    """Bookings whose total differs from nights x nightly price, per check-in month."""
    expected = F.col("nights").cast("decimal(10,0)") * F.col("room_price_per_night")
    gap = F.col("total_amount") - expected
    mismatch = F.col("total_amount") != expected
    return bookings.groupBy(_checkin_month()).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        filtered_count(mismatch).cast("bigint").alias("mismatched"),
        F.coalesce(filtered_sum(gap, mismatch), F.lit(0)).cast(MONEY_SUM).alias("total_gap"),
    )


# Payments ----------------------------------------------------------------------------------
def payment_balance(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per silver booking: paid, refunded and outstanding amounts from silver payments."""
    return balances(bookings, payment_sums(payments))


def payment_sums(payments: DataFrame) -> DataFrame:
    """Per booking_id: payment_count, paid and refunded."""
    status = F.col("payment_status")
    return payments.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        filtered_sum("paid_amount", status == "Paid").alias("paid"),
        filtered_sum("paid_amount", status == "Refunded").alias("refunded"),
    )


def balances(bookings: DataFrame, sums: DataFrame) -> DataFrame:
    """The balance of each booking, given the sums of its payments."""
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast(MONEY_SUM)
    refunded = F.coalesce(F.col("refunded"), F.lit(0)).cast(MONEY_SUM)
    return (
        bookings.select("booking_id", "booking_status", "total_amount")
        .join(sums, "booking_id", "left")
        .select(
            "booking_id",
            "booking_status",
            "total_amount",
            F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
            paid.alias("paid_amount"),
            refunded.alias("refunded_amount"),
            (F.col("total_amount") - paid + refunded).cast(MONEY_SUM).alias("balance"),
        )
    )


def payment_status_monthly(payments: DataFrame) -> DataFrame:
    return payments.groupBy(month_start("payment_date").alias("month"), "payment_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("paid_amount").cast(MONEY_SUM).alias("amount"),
    )


# Hotels ------------------------------------------------------------------------------------
def hotel_catalog(hotels: DataFrame, room_types: DataFrame) -> DataFrame:
    """Each silver hotel with its silver room types summarised."""
    per_hotel = room_types.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("room_types"),
        F.min("base_rate").alias("min_base_rate"),
        F.max("base_rate").alias("max_base_rate"),
        # One entry per distinct room type: bounded by the room-type domain, not by data volume.
        F.array_join(F.array_sort(F.collect_set("room_type")), ", ").alias("room_type_list"),
    )
    return hotels.join(per_hotel, "hotel_id", "left").select(
        "hotel_id",
        "hotel_name",
        "city",
        "total_rooms",
        F.coalesce(F.col("room_types"), F.lit(0)).cast("bigint").alias("room_types"),
        F.col("min_base_rate").cast(MONEY).alias("min_base_rate"),
        F.col("max_base_rate").cast(MONEY).alias("max_base_rate"),
        F.coalesce(F.col("room_type_list"), F.lit("")).alias("room_type_list"),
    )


# Inventory ---------------------------------------------------------------------------------
def inventory_repeat_days(inventory: DataFrame) -> DataFrame:
    """Hotel-days held more than once, and whether the repeats disagree."""
    return (
        inventory.groupBy("hotel_id", "date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("available_rooms", "occupied_rooms").cast("bigint").alias("versions"),
            F.min("occupied_rooms").cast("int").alias("min_occupied"),
            F.max("occupied_rooms").cast("int").alias("max_occupied"),
        )
        .where(F.col("rows") >= 2)
    )


__all__ = [
    "amount_mismatch_report",
    "booked_vs_reported_nights",
    "booking_pace",
    "channel_segment_mix",
    "city_mismatch_report",
    "city_monthly_dashboard",
    "hotel_catalog",
    "hotel_daily_occupancy",
    "hotel_monthly_revenue",
    "hotel_versions",
    "inventory_repeat_days",
    "lead_time_cancellation",
    "length_of_stay_mix",
    "payment_balance",
    "payment_coverage",
    "payment_status_monthly",
    "rate_vs_base_rate",
    "revpar_by_hotel_month",
    "rolling_28d_bookings",
    "room_nights_by_month",
    "top_hotels_by_revenue",
]


def payment_coverage(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per check-in month: confirmed revenue against what its confirmed bookings have paid.

    Payments are summed per booking first (one row per booking), then joined to the confirmed
    bookings on their unique key and grouped by month. ``coverage_rate`` is net paid (Paid minus
    Refunded) over confirmed revenue, 4 places, NULL when there is no revenue.
    """
    status = F.col("payment_status")
    per_booking = payments.groupBy("booking_id").agg(
        F.coalesce(filtered_sum("paid_amount", status == "Paid"), F.lit(0)).alias("paid"),
        F.coalesce(filtered_sum("paid_amount", status == "Refunded"), F.lit(0)).alias("refunded"),
    )
    confirmed = bookings.where(_status(CONFIRMED)).select("booking_id", "checkin_date", "total_amount")
    joined = confirmed.join(per_booking, "booking_id", "left")
    agg = joined.groupBy(_checkin_month()).agg(
        F.count(F.lit(1)).cast("bigint").alias("confirmed_bookings"),
        F.sum("total_amount").cast(MONEY_SUM).alias("confirmed_revenue"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("paid_amount"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY_SUM).alias("refunded_amount"),
    )
    net = (F.col("paid_amount") - F.col("refunded_amount")).cast(MONEY_SUM)
    return agg.select(
        "month",
        "confirmed_bookings",
        "confirmed_revenue",
        "paid_amount",
        "refunded_amount",
        net.alias("net_paid"),
        exact_ratio(net, F.col("confirmed_revenue"), 4, RATE).alias("coverage_rate"),
    )


def hotel_versions(hotels_raw: DataFrame, hotels: DataFrame) -> DataFrame:
    """Every distinct normalised version of each hotel in the raw rows, with how many raw rows
    carry it and whether it is the version silver kept.

    Rows are normalised as silver normalises them; NULL and blank ids are left out. Versions are
    counted with a grouped aggregate (partial aggregation collapses repeats map-side) and matched
    to silver with a null-safe join on all four columns.
    """
    versions = (
        normalize(hotels_raw, HOTELS)
        .where(F.col("hotel_id").isNotNull() & (F.col("hotel_id") != ""))
        .groupBy("hotel_id", "hotel_name", "city", "total_rooms")
        .agg(F.count(F.lit(1)).cast("bigint").alias("raw_rows"))
    )
    kept = hotels.select(
        F.col("hotel_id").alias("k_id"),
        F.col("hotel_name").alias("k_name"),
        F.col("city").alias("k_city"),
        F.col("total_rooms").alias("k_rooms"),
        F.lit(True).alias("k"),
    )
    cond = (
        (F.col("hotel_id") == F.col("k_id"))
        & F.col("hotel_name").eqNullSafe(F.col("k_name"))
        & F.col("city").eqNullSafe(F.col("k_city"))
        & F.col("total_rooms").eqNullSafe(F.col("k_rooms"))
    )
    return versions.join(kept, cond, "left").select(
        "hotel_id", "hotel_name", "city", "total_rooms", "raw_rows", F.coalesce("k", F.lit(False)).alias("in_silver")
    )


def booking_pace(bookings: DataFrame, bucket_days: int = 7) -> DataFrame:
    """Booking pace (pickup) per check-in month: bookings made in each week of lead time and the
    running total on the books as arrival approaches, all statuses and confirmed only.

    ``weeks_out`` is the lead time in whole weeks, however long; bookings without a booking date,
    or booked after check-in, are left out. Bookings are aggregated per month and week first, so
    the running total is a window over one row per week.
    """
    lead = F.datediff("checkin_date", "booking_date")
    weeks = F.floor(lead / F.lit(bucket_days)).cast("int")
    per_bucket = (
        bookings.where(lead >= 0)
        .groupBy(_checkin_month(), weeks.alias("weeks_out"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("bookings"),
            filtered_count(_status(CONFIRMED)).cast("bigint").alias("confirmed_bookings"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.col("weeks_out").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return per_bucket.select(
        "month",
        "weeks_out",
        "bookings",
        "confirmed_bookings",
        F.sum("bookings").over(w).cast("bigint").alias("bookings_on_books"),
        F.sum("confirmed_bookings").over(w).cast("bigint").alias("confirmed_on_books"),
    )


def booked_vs_reported_nights(bookings: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per hotel and calendar month: confirmed room-nights sold (stays split across months)
    against occupied room-days the hotel reported, and their difference.

    Both sides are aggregated to one row per hotel and month before a full outer join, so the
    join is between two small frames however the bookings are distributed over hotels.
    ``booked_share`` is sold over reported, 4 places, NULL when nothing was reported.
    """
    sold = confirmed_nights_by_month(bookings).groupBy("hotel_id", "month").agg(
        F.sum("n").cast("bigint").alias("booked_room_nights")
    )
    reported = inventory.groupBy("hotel_id", month_start("date").alias("month")).agg(
        F.sum("occupied_rooms").cast("bigint").alias("reported_occupied")
    )
    joined = sold.join(reported, ["hotel_id", "month"], "full")
    booked = F.coalesce("booked_room_nights", F.lit(0)).cast("bigint")
    occupied = F.coalesce("reported_occupied", F.lit(0)).cast("bigint")
    return joined.select(
        "hotel_id",
        "month",
        booked.alias("booked_room_nights"),
        occupied.alias("reported_occupied"),
        (occupied - booked).cast("bigint").alias("unbooked_occupied"),
        count_ratio(booked, F.col("reported_occupied"), 4, "decimal(12,4)").alias("booked_share"),
    )


def booking_history(bookings_raw: DataFrame) -> DataFrame:
    """Every distinct version of every booking, with the day from which it no longer held.

    Rows are normalised as silver normalises them, so padding and case make no new version. A
    version holds from its booking_date until ``valid_to``, the booking's next later booking_date; one
    without a booking_date is the oldest. Versions of one date are all kept.
    """
    versions = normalize(bookings_raw, BOOKINGS).where("booking_id <> ''").distinct()
    day = F.datediff("booking_date", F.lit("1970-01-01").cast("date"))
    booking = Window.partitionBy("booking_id")
    later = booking.orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    valid_to = F.when(F.col("booking_date").isNull(), F.min("booking_date").over(booking)).otherwise(F.min("booking_date").over(later))
    return versions.withColumn("valid_to", valid_to).withColumn("is_current", F.col("valid_to").isNull())


def hotel_daily_house_count(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Per hotel and day: arrivals, departures, bookings in house overnight, and rooms oversold.

    Confirmed bookings only, one room each. Stays of equal dates are counted first, so a hotel with a large
    share of all bookings is spread out into days only once per pair of dates.
    """
    stays = bookings.where(_status(CONFIRMED)).groupBy("hotel_id", "checkin_date", "checkout_date").agg(F.count(F.lit(1)).alias("n"))

    def entry(date, arrivals, departures, in_house) -> Column:
        columns = {"date": date, "arrivals": arrivals, "departures": departures, "in_house": in_house}
        return F.struct(*((c if isinstance(c, Column) else F.lit(c).cast("bigint")).alias(k) for k, c in columns.items()))

    n, last_night = F.col("n"), F.date_sub("checkout_date", 1)
    nights = F.when(
        F.col("checkout_date") > F.col("checkin_date"),
        F.transform(F.sequence("checkin_date", last_night), lambda d: entry(d, 0, 0, n)),
    )
    turns = F.array(entry(F.col("checkin_date"), n, 0, 0), entry(F.col("checkout_date"), 0, n, 0))
    days = stays.select("hotel_id", F.explode(F.concat(turns, F.coalesce(nights, F.array()))).alias("e")).select("hotel_id", "e.*")
    counts = days.groupBy("hotel_id", "date").agg(*(F.sum(c).alias(c) for c in ("arrivals", "departures", "in_house")))
    over = F.greatest(F.col("in_house") - F.col("total_rooms"), F.lit(0)).cast("bigint")
    return counts.join(hotels.select("hotel_id", "total_rooms"), "hotel_id").select(
        "hotel_id", "date", "arrivals", "departures", "in_house", "total_rooms", over.alias("oversold")
    )


def landing_arrival_lag(landing: DataFrame, schedule: DataFrame) -> DataFrame:
    """Landed and announced files per entity by how many days after their delivery date they arrived.

    A file arrives with the latest of its lines, on that UTC date. ``missing`` files were announced and never
    came; ``unannounced`` ones came without a delivery date.
    """
    arrived = landing.groupBy("file_name").agg(F.max("arrived_at").alias("at"))
    date = F.to_date(F.to_utc_timestamp("at", F.current_timezone()))
    both = arrived.join(schedule, "file_name", "full")
    status = F.when(F.col("delivery_date").isNull(), "unannounced").when(F.col("at").isNull(), "missing").otherwise("landed")
    return (
        both.groupBy(
            F.substring_index("file_name", "/", 1).alias("entity"),
            status.alias("status"),
            F.datediff(date, "delivery_date").alias("delay_days"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("files"))
    )
