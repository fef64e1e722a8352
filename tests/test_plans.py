"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from staylake import jobs
from staylake.plans import gold
from staylake.schemas import SILVER
from staylake.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.clean_bookings(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_in_sql_plans(spark, sf001):
    for job in (jobs.clean_payments, jobs.city_monthly_dashboard, jobs.csv_ingest, jobs.duplicate_key_report, jobs.booking_anomaly_scores):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_gold_reads_only_the_columns_it_needs(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="staylake-plan-"))
    wh.replace(jobs.clean_bookings(spark, sf001), "silver", "bookings")
    plan = _plan(gold.monthly_revenue(wh.read("silver", "bookings", SILVER["bookings"])))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "checkin_date" in schema and "total_amount" in schema and "booking_status" in schema
    assert "hotel_id" not in schema and "room_type" not in schema


def test_month_rebuild_pushes_its_date_filter_into_the_scan(spark, sf001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="staylake-plan-"))
    wh.replace(jobs.clean_bookings(spark, sf001), "silver", "bookings")
    first, last = dt.date(2025, 7, 1), dt.date(2025, 7, 31)
    df = wh.read("silver", "bookings", SILVER["bookings"]).where(F.col("checkin_date").between(F.lit(first), F.lit(last)))
    plan = _plan(gold.monthly_revenue(df))
    pushed = plan[plan.index("PushedFilters: ") :].split("\n")[0]
    assert "checkin_date" in pushed
