"""Each query with a reference statement returns the same multiset as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from staylake import jobs
from staylake.plans import reference_sql as R

from bags import assert_same_bag, duck_bag, spark_bag

EXACT = {
    "clean_hotels": (jobs.clean_hotels, R.CLEAN_HOTELS),
    "clean_room_types": (jobs.clean_room_types, R.CLEAN_ROOM_TYPES),
    "clean_bookings": (jobs.clean_bookings, R.CLEAN_BOOKINGS),
    "clean_payments": (jobs.clean_payments, R.CLEAN_PAYMENTS),
    "clean_room_inventory": (jobs.clean_room_inventory, R.CLEAN_ROOM_INVENTORY),
    "monthly_revenue": (jobs.monthly_revenue, R.MONTHLY_REVENUE),
    "monthly_occupancy": (jobs.monthly_occupancy, R.MONTHLY_OCCUPANCY),
    "monthly_dashboard": (jobs.monthly_dashboard, R.MONTHLY_DASHBOARD),
    "kpi_trends": (jobs.kpi_trends, R.KPI_TRENDS),
    "month_over_month_change": (jobs.month_over_month_change, R.MONTH_OVER_MONTH_CHANGE),
    "reconcile_revenue": (jobs.reconcile_revenue, R.RECONCILE_REVENUE),
    "reconcile_booking_count": (jobs.reconcile_booking_count, R.RECONCILE_BOOKING_COUNT),
    "reconciliation_report": (jobs.reconciliation_report, R.RECONCILIATION_REPORT),
    "rejected_by_reason": (jobs.rejected_by_reason, R.REJECTED_BY_REASON),
    "run_history": (jobs.run_history, R.RUN_HISTORY_ALL),
    "file_checksum": (jobs.file_checksum, R.FILE_CHECKSUM),
}

QUARANTINE_FIXED = ["layer", "source_table", "target_table", "reason", "row_data"]
REJECTS = {
    "reject_hotels": (jobs.reject_hotels, R.REJECT_HOTELS),
    "reject_room_types": (jobs.reject_room_types, R.REJECT_ROOM_TYPES),
    "reject_bookings": (jobs.reject_bookings, R.REJECT_BOOKINGS),
    "reject_payments": (jobs.reject_payments, R.REJECT_PAYMENTS),
    "reject_room_inventory": (jobs.reject_room_inventory, R.REJECT_ROOM_INVENTORY),
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference(spark, sf001, name):
    job, sql = EXACT[name]
    df = job(spark, sf001)
    assert_same_bag(spark_bag(df), duck_bag(sf001, sql, df.columns))


@pytest.mark.parametrize("name", sorted(REJECTS))
def test_reject_matches_reference(spark, sf001, name):
    """Fixed quarantine columns match; payloads are compared as parsed JSON values."""
    import json

    job, sql = REJECTS[name]
    df = job(spark, sf001, run_id="run_test")
    got = spark_bag(df, QUARANTINE_FIXED)
    want = duck_bag(sf001, sql, QUARANTINE_FIXED)

    def parsed(bag):
        out = []
        for *fixed, payload in bag:
            values = {k: (None if v is None else str(v)) for k, v in json.loads(payload).items()}
            # Decimal text differs between engines (1500.0 against 1500.00): compare numerically.
            norm = {}
            for k, v in values.items():
                try:
                    norm[k] = None if v is None else float(v)
                except ValueError:
                    norm[k] = v
            out.append((*fixed, tuple(sorted(norm.items(), key=lambda kv: kv[0]))))
        return sorted(out, key=repr)

    assert_same_bag(parsed(got), parsed(want))
    ids = [r.rejected_id for r in df.select("rejected_id").collect()]
    assert len(ids) == len(set(ids))
    assert df.where("run_id <> 'run_test'").count() == 0
