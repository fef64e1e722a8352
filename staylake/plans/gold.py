"""Gold layer: monthly revenue, occupancy and the wide dashboard.

* Revenue month is the month of check-in; a stay is never split.
* ``total_revenue`` sums ``total_amount`` over Confirmed bookings and is NULL when there is none.
* ``adr`` is revenue per confirmed *booking* (not per room-night), 2 places.
* ``occupancy_rate`` is a ratio of sums over all hotels, 4 places.
* ``revpar`` multiplies the *rounded* ADR by the *rounded* occupancy, 2 places.

All ratios are exact decimals rounded half away from zero. The grouped helpers take any grouping
columns, so the per-hotel and per-city reports use the same definitions as the monthly tables.
Each aggregate is one ``groupBy().agg()`` with map-side partial aggregation: a hotel or month
with a large share of rows contributes one partial row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import count_ratio, exact_ratio, month_start, widen_int
from staylake.operators.aggregates import filtered_count, filtered_sum
from staylake.schemas import MONEY, MONEY_SUM, RATE

CONFIRMED, CANCELLED = "Confirmed", "Cancelled"


def _status(value: str) -> Column:
    return F.col("booking_status") == F.lit(value)


def revenue_kpis(bookings: DataFrame, group: Sequence[Column | str]) -> DataFrame:
    """Booking counts by status, confirmed revenue and ADR per group."""
    agg = bookings.groupBy(*group).agg(
        filtered_count(_status(CONFIRMED)).cast("bigint").alias("confirmed_bookings"),
        filtered_count(_status(CANCELLED)).cast("bigint").alias("cancelled_bookings"),
        F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
        filtered_sum("total_amount", _status(CONFIRMED)).cast(MONEY_SUM).alias("total_revenue"),
    )
    return agg.withColumn(
        "adr", exact_ratio(F.col("total_revenue"), widen_int("confirmed_bookings"), 2, MONEY)
    )


def occupancy_kpis(inventory: DataFrame, group: Sequence[Column | str]) -> DataFrame:
    """Summed occupied and available room-days and their ratio per group."""
    agg = inventory.groupBy(*group).agg(
        F.sum("occupied_rooms").cast("bigint").alias("occupied_rooms"),
        F.sum("available_rooms").cast("bigint").alias("available_rooms"),
    )
    return agg.withColumn("occupancy_rate", count_ratio("occupied_rooms", "available_rooms", 4, RATE))


def cancellation_rate() -> Column:
    return count_ratio("cancelled_bookings", "total_bookings", 4, RATE)


def revpar() -> Column:
    """Rounded ADR times rounded occupancy, rounded to 2 places; NULL when either is NULL."""
    return F.round(F.col("adr") * F.col("occupancy_rate"), 2).cast(MONEY)


def monthly_revenue(bookings: DataFrame) -> DataFrame:
    """One row per check-in month of the silver bookings."""
    return revenue_kpis(bookings, [month_start("checkin_date").alias("month")]).select(
        "month", "confirmed_bookings", "cancelled_bookings", "total_bookings", "total_revenue", "adr"
    )


def monthly_occupancy(inventory: DataFrame) -> DataFrame:
    """One row per calendar month of the silver inventory; repeated hotel-days count each time."""
    return occupancy_kpis(inventory, [month_start("date").alias("month")]).select(
        "month", "occupied_rooms", "available_rooms", "occupancy_rate"
    )


def dashboard_from(revenue: DataFrame, occupancy: DataFrame, keys: Sequence[str] = ("month",)) -> DataFrame:
    """Revenue rows left-joined with occupancy on ``keys``; occupancy-only keys drop out."""
    occ = occupancy.select(*keys, "occupancy_rate")
    return (
        revenue.join(occ, list(keys), "left")
        .withColumn("cancellation_rate", cancellation_rate())
        .withColumn("revpar", revpar())
        .select(
            *keys,
            "total_bookings",
            "confirmed_bookings",
            "cancelled_bookings",
            "cancellation_rate",
            "total_revenue",
            "adr",
            "occupancy_rate",
            "revpar",
        )
    )


def monthly_dashboard(revenue: DataFrame, occupancy: DataFrame) -> DataFrame:
    """The wide monthly dashboard from the two monthly tables.

    Both inputs hold one row per month of the reporting period (silver dates are validated
    against it), so this join is between two frames of at most a few dozen rows; Spark
    broadcasts the occupancy side from its measured size.
    """
    return dashboard_from(revenue, occupancy, ("month",))


def sort_by_month(df: DataFrame) -> DataFrame:
    """Months ascending; stored tables promise no order, so readers and exports sort."""
    return df.orderBy("month")


def kpi_trends(dashboard: DataFrame) -> DataFrame:
    """The dashboard's bookings, revenue and ADR series in long form; NULL values are kept."""
    value_type = "decimal(38,2)"
    wide = dashboard.select(
        "month",
        F.col("total_bookings").cast(value_type).alias("total_bookings"),
        F.col("total_revenue").cast(value_type).alias("total_revenue"),
        F.col("adr").cast(value_type).alias("adr"),
    )
    long = wide.unpivot("month", ["total_bookings", "total_revenue", "adr"], "metric", "value")
    return long.select("metric", "month", "value")


def month_over_month_change(dashboard: DataFrame) -> DataFrame:
    """Each dashboard month against the immediately preceding calendar month.

    The dashboard has one row per month of a bounded period, so the self-join on
    ``month - 1 month`` is between two tiny frames.
    """
    prev = dashboard.select(
        F.add_months("month", 1).alias("month"),
        F.col("total_bookings").alias("prev_total_bookings"),
        F.col("total_revenue").alias("prev_total_revenue"),
    )
    return dashboard.select("month", "total_bookings", "total_revenue").join(prev, "month", "left").select(
        "month",
        "total_bookings",
        "prev_total_bookings",
        (F.col("total_bookings") - F.col("prev_total_bookings")).cast("bigint").alias("bookings_change"),
        "total_revenue",
        "prev_total_revenue",
        (F.col("total_revenue") - F.col("prev_total_revenue")).cast("decimal(29,2)").alias("revenue_change"),
    )
