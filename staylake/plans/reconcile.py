"""Reconciliation of gold against silver.

Each check is one global aggregate over the union of the two sides, tagged by side, so the
silver scan and the gold scan feed a single aggregation (no join, no scalar subquery computed
twice). Gold values must be read from the *stored* gold table, so a stale or tampered table
shows up as a non-zero ``diff``. A non-zero diff is reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.schemas import CHECK_VALUE


def _check(name: str, silver_values: DataFrame, gold_values: DataFrame) -> DataFrame:
    """``silver_values`` and ``gold_values`` each have one column ``v``; NULLs are ignored by ``sum``."""
    tagged = silver_values.select(F.lit(True).alias("is_silver"), F.col("v").cast(CHECK_VALUE).alias("v")).unionByName(
        gold_values.select(F.lit(False).alias("is_silver"), F.col("v").cast(CHECK_VALUE).alias("v"))
    )
    totals = tagged.agg(
        F.sum(F.when(F.col("is_silver"), F.col("v"))).alias("silver_value"),
        F.sum(F.when(~F.col("is_silver"), F.col("v"))).alias("gold_value"),
    )
    return totals.select(
        F.lit(name).alias("check_name"),
        F.col("silver_value").cast(CHECK_VALUE).alias("silver_value"),
        F.col("gold_value").cast(CHECK_VALUE).alias("gold_value"),
        (F.col("silver_value") - F.col("gold_value")).cast(CHECK_VALUE).alias("diff"),
    )


def reconcile_revenue(bookings: DataFrame, stored_revenue: DataFrame) -> DataFrame:
    """Confirmed revenue in silver against the sum of monthly revenue in gold."""
    silver = bookings.where(F.col("booking_status") == "Confirmed").select(F.col("total_amount").alias("v"))
    gold = stored_revenue.select(F.col("total_revenue").alias("v"))
    return _check("revenue_check", silver, gold)


def reconcile_booking_count(bookings: DataFrame, stored_revenue: DataFrame) -> DataFrame:
    """Silver booking rows against the sum of monthly booking totals in gold.

    The silver side is a count (0 on empty input); the gold side is a sum (NULL on empty input).
    """
    silver_count = bookings.agg(F.count(F.lit(1)).alias("v"))
    gold = stored_revenue.select(F.col("total_bookings").alias("v"))
    return _check("booking_count_check", silver_count, gold)


def reconciliation_report(bookings: DataFrame, stored_revenue: DataFrame) -> DataFrame:
    return reconcile_revenue(bookings, stored_revenue).unionByName(reconcile_booking_count(bookings, stored_revenue))
