"""Runnable jobs: each takes a session and the folder holding the raw tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that must store a table (gold,
quarantine, reports) write it under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return the table as read back, so the returned rows are exactly
what was stored. Pure reporting jobs return a lazy plan over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.config import DEFAULT_RULES
from staylake.functions import run_id_now
from staylake.plans import audit, expansion, gold, history, matching, models, quality, reconcile, reports, silver, sketches
from staylake.plans.daily import DailyRuns
from staylake.plans.deliveries import BookingDeliveries
from staylake.plans.entities import ENTITIES
from staylake.plans.pipeline import Pipeline, StageFailed, run_concurrently
from staylake.schemas import BRONZE, GOLD
from staylake.session import scratch_path, tune_session
from staylake.sources import checksum, landing
from staylake.sources.audit_tables import Quarantine
from staylake.sources.tables import RawTables
from staylake.sources.warehouse import Warehouse


def _silver(spark: SparkSession, source_dir: str, *keep: str) -> silver.SilverFrames:
    """Silver frames with hotels stored, and the tables named in ``keep``: those that a job reads more than once."""
    tune_session(spark)
    return silver.SilverFrames(RawTables(spark, source_dir), DEFAULT_RULES, ("hotels", *keep))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    tune_session(spark)
    return Warehouse(spark, scratch_path(spark, name))


# Silver ------------------------------------------------------------------------------------
def clean_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver hotels: one validated row per trimmed hotel id, the largest room count winning."""
    return _silver(spark, source_dir).hotels


def clean_room_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver room types: the highest-rate row per id, validated, whose hotel is in silver."""
    return _silver(spark, source_dir).room_types


def clean_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver bookings: the latest version per booking, categories mapped, nights repaired, validated."""
    return _silver(spark, source_dir).bookings


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments: the latest row per payment id with a known status and a silver booking."""
    return _silver(spark, source_dir, "bookings").payments


def clean_room_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver inventory: raw hotel-day rows passing parent, period and capacity checks; repeats kept."""
    return _silver(spark, source_dir).room_inventory


# Quarantine --------------------------------------------------------------------------------
def _reject_job(spark: SparkSession, source_dir: str, entity: str, run_id: str | None) -> DataFrame:
    run_id = run_id or run_id_now()
    s = _silver(spark, source_dir, "bookings")
    q = Quarantine(_warehouse(spark, f"reject_{entity}"))
    q.append(s.rejects(entity, run_id), run_id, ENTITIES[entity].raw)
    return q.read_run(run_id)


def reject_hotels(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine the raw hotel rows failing a hotel rule; returns this run's stored rows."""
    return _reject_job(spark, source_dir, "hotels", run_id)


def reject_room_types(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine the raw room-type rows failing a rule or pointing to no silver hotel."""
    return _reject_job(spark, source_dir, "room_types", run_id)


def reject_bookings(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine the raw booking rows failing a booking rule or pointing to no silver hotel."""
    return _reject_job(spark, source_dir, "bookings", run_id)


def reject_payments(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine the raw payment rows failing a rule or pointing to no silver booking."""
    return _reject_job(spark, source_dir, "payments", run_id)


def reject_room_inventory(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine the raw inventory rows outside the period, impossible, or of unknown hotels."""
    return _reject_job(spark, source_dir, "room_inventory", run_id)


# Gold --------------------------------------------------------------------------------------
def _stored_gold(spark: SparkSession, source_dir: str, name: str) -> tuple[Warehouse, silver.SilverFrames]:
    """Write the monthly gold tables to a fresh warehouse; returns it and the silver frames."""
    wh = _warehouse(spark, name)
    s = _silver(spark, source_dir)
    writes = [lambda: wh.replace(gold.monthly_revenue(s.bookings), "gold", "monthly_revenue")]
    if name in ("monthly_dashboard", "kpi_trends", "month_over_month_change"):
        writes.append(lambda: wh.replace(gold.monthly_occupancy(s.room_inventory), "gold", "monthly_occupancy"))
    run_concurrently(writes)
    if len(writes) > 1:
        dash = gold.monthly_dashboard(
            wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"]),
            wh.read("gold", "monthly_occupancy", GOLD["monthly_occupancy"]),
        )
        wh.replace(dash, "gold", "monthly_dashboard")
    return wh, s


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return gold monthly revenue: counts by status, confirmed revenue and ADR."""
    wh, _ = _stored_gold(spark, source_dir, "monthly_revenue")
    return wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"])


def monthly_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return gold monthly occupancy: summed room-days and their ratio."""
    wh = _warehouse(spark, "monthly_occupancy")
    wh.replace(gold.monthly_occupancy(_silver(spark, source_dir).room_inventory), "gold", "monthly_occupancy")
    return wh.read("gold", "monthly_occupancy", GOLD["monthly_occupancy"])


def monthly_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the monthly gold tables and return the stored wide dashboard."""
    wh, _ = _stored_gold(spark, source_dir, "monthly_dashboard")
    return wh.read("gold", "monthly_dashboard", GOLD["monthly_dashboard"])


def kpi_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's bookings, revenue and ADR series in long form."""
    wh, _ = _stored_gold(spark, source_dir, "kpi_trends")
    return gold.kpi_trends(wh.read("gold", "monthly_dashboard", GOLD["monthly_dashboard"]))


def month_over_month_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and revenue of each dashboard month against the previous calendar month."""
    wh, _ = _stored_gold(spark, source_dir, "month_over_month_change")
    return gold.month_over_month_change(wh.read("gold", "monthly_dashboard", GOLD["monthly_dashboard"]))


# Reconciliation ----------------------------------------------------------------------------
def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed silver revenue against the stored gold monthly revenue."""
    wh, s = _stored_gold(spark, source_dir, "reconcile_revenue")
    return reconcile.reconcile_revenue(s.bookings, wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"]))


def reconcile_booking_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver booking rows against the stored gold monthly booking totals."""
    wh, s = _stored_gold(spark, source_dir, "reconcile_booking_count")
    return reconcile.reconcile_booking_count(s.bookings, wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"]))


def reconciliation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both reconciliation checks, saved as a report table and read back."""
    wh, s = _stored_gold(spark, source_dir, "reconciliation_report")
    report = reconcile.reconciliation_report(s.bookings, wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"]))
    wh.replace(report, "gold", "reconciliation_report")
    return wh.read("gold", "reconciliation_report")


# Audit summaries ---------------------------------------------------------------------------
def rejected_by_reason(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantine one run of all five entities; rows per rejection reason."""
    run_id = run_id or run_id_now()
    s = _silver(spark, source_dir)
    q = Quarantine(_warehouse(spark, "rejected_by_reason"))
    for name, entity in ENTITIES.items():
        q.append(s.rejects(name, run_id), run_id, entity.raw)
    return audit.rejected_by_reason(q.read_run(run_id))


def run_history(spark: SparkSession, source_dir: str, step: str | None = None) -> DataFrame:
    """Run-log rows newest first, optionally for one step, with a checksum prefix."""
    return audit.run_history(RawTables(spark, source_dir).run_log(), step)


# Reports -----------------------------------------------------------------------------------
def _raw_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    raw = RawTables(spark, source_dir)
    return {e.raw: raw.table(e.raw) for e in ENTITIES.values()}


def _silver_frames(s: silver.SilverFrames) -> dict[str, DataFrame]:
    return {name: getattr(s, name) for name in ENTITIES}


def hotel_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue KPIs per hotel and check-in month."""
    return reports.hotel_monthly_revenue(_silver(spark, source_dir).bookings)


def top_hotels_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten hotels with the highest confirmed revenue in each check-in month."""
    return reports.top_hotels_by_revenue(reports.hotel_monthly_revenue(_silver(spark, source_dir).bookings))


def city_monthly_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly dashboard per hotel city, with occupancy and RevPAR per city."""
    s = _silver(spark, source_dir)
    return reports.city_monthly_dashboard(s.bookings, s.room_inventory, s.hotels)


def channel_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, cancellations and revenue per month, channel and segment."""
    return reports.channel_segment_mix(_silver(spark, source_dir).bookings)


def lead_time_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellation rate per booking lead-time band."""
    return reports.lead_time_cancellation(_silver(spark, source_dir).bookings)


def length_of_stay_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and confirmed revenue per month and length of stay."""
    return reports.length_of_stay_mix(_silver(spark, source_dir).bookings)


def rate_vs_base_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average booked nightly price against the listed base rate per hotel, room type and month."""
    s = _silver(spark, source_dir)
    return reports.rate_vs_base_rate(s.bookings, s.room_types)


def payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid, refunded and outstanding amounts per silver booking."""
    s = _silver(spark, source_dir, "bookings")
    return reports.payment_balance(s.bookings, s.payments)


def payment_status_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver payments counted and summed per payment month and status."""
    return reports.payment_status_monthly(_silver(spark, source_dir, "bookings").payments)


def hotel_daily_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy per hotel and day, repeated hotel-days added up."""
    return reports.hotel_daily_occupancy(_silver(spark, source_dir).room_inventory)


def revpar_by_hotel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """ADR, occupancy and RevPAR per hotel and month."""
    s = _silver(spark, source_dir)
    return reports.revpar_by_hotel_month(s.bookings, s.room_inventory)


def city_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver bookings whose city differs from their hotel's, per pair of cities."""
    s = _silver(spark, source_dir)
    return reports.city_mismatch_report(s.bookings, s.hotels)


def inventory_repeat_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel-days held more than once in silver inventory, and whether repeats disagree."""
    return reports.inventory_repeat_days(_silver(spark, source_dir).room_inventory)


def room_nights_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed room-nights per calendar month, stays split across months."""
    return reports.room_nights_by_month(_silver(spark, source_dir).bookings)


def amount_mismatch_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose total differs from nights times price, per check-in month."""
    return reports.amount_mismatch_report(_silver(spark, source_dir).bookings)


def rolling_28d_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per hotel and check-in day, and over the trailing 28 days."""
    return reports.rolling_28d_bookings(_silver(spark, source_dir).bookings)


def hotel_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver hotel with its silver room types summarised."""
    s = _silver(spark, source_dir)
    return reports.hotel_catalog(s.hotels, s.room_types)


def amended_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver bookings that arrived in several raw versions, per check-in month."""
    s = _silver(spark, source_dir)
    return quality.amended_bookings(s.bookings, s.raw.bookings())


def orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child rows whose parent key is missing from the silver parent, per relationship."""
    s = _silver(spark, source_dir, "bookings")
    return quality.orphan_report(_raw_frames(spark, source_dir), _silver_frames(s))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ids on two or more rows, with their row and distinct-row counts."""
    return quality.duplicate_key_report(_raw_frames(spark, source_dir))


def data_quality_scorecard(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Per raw table: rows in, kept in silver, quarantined and without a key."""
    run_id = run_id or run_id_now()
    s = _silver(spark, source_dir, "bookings")
    rejects = {name: s.rejects(name, run_id) for name in ENTITIES}
    return quality.data_quality_scorecard(_raw_frames(spark, source_dir), _silver_frames(s), rejects)


def reject_rule_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which column's test sends raw rows to the quarantine, and how many rows fail on it alone."""
    s = _silver(spark, source_dir, "bookings")
    return quality.reject_rule_breakdown({name: s.judged(name) for name in ENTITIES})


def silent_losses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ids that reach neither silver nor the quarantine."""
    s = _silver(spark, source_dir, "bookings")
    return quality.silent_losses({name: s.judged(name) for name in ENTITIES}, _silver_frames(s))


def parse_quarantined_bookings(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Quarantined booking payloads parsed back into typed raw rows."""
    return quality.parse_quarantined_bookings(reject_bookings(spark, source_dir, run_id))


def approx_distinct_raw_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct trimmed ids per raw table."""
    return quality.approx_distinct_raw_keys(_raw_frames(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile nightly price per month and room type."""
    return quality.approx_price_quantiles(_silver(spark, source_dir).bookings)


def approx_occupancy_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile daily occupancy per city and month."""
    s = _silver(spark, source_dir)
    return quality.approx_occupancy_quantiles(s.room_inventory, s.hotels)


def approx_heavy_hotels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels carrying at least 1% of raw booking rows, the keys that skew joins."""
    return quality.approx_heavy_hotels(RawTables(spark, source_dir).bookings())


# Landed files and the pipeline -------------------------------------------------------------
def _pipeline(spark: SparkSession, name: str) -> Pipeline:
    return Pipeline(_warehouse(spark, name), DEFAULT_RULES)


def csv_ingest(spark: SparkSession, source_dir: str, entity: str = "bookings_raw") -> DataFrame:
    """Typed bronze rows of one entity's landed CSV files; failing files give no rows."""
    tune_session(spark)
    return landing.csv_ingest(RawTables(spark, source_dir).landing(), entity)


def landing_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: records, short and long records, column checks, bad values, status."""
    tune_session(spark)
    return landing.file_validation(RawTables(spark, source_dir).landing())


def file_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 and size of every landed file."""
    return checksum.landed_file_checksums(RawTables(spark, source_dir).landing())


def load_bronze(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Load all landed files into the five bronze tables; one result row per file."""
    run_id = run_id or run_id_now()
    return _pipeline(spark, "load_bronze").load_bronze(RawTables(spark, source_dir).landing(), run_id)


def idempotent_reload(spark: SparkSession, source_dir: str, entity: str = "hotels_raw") -> DataFrame:
    """Load one bronze table from its landed files twice; the table after the second load."""
    p = _pipeline(spark, "idempotent_reload")
    landed = RawTables(spark, source_dir).landing()
    for attempt in ("first", "second"):
        run_id = f"{run_id_now()}-{attempt}"
        if not p.load_entity(landed, entity, run_id):
            raise StageFailed(f"load of {entity} failed")
    return p.warehouse.read("bronze", entity, BRONZE[entity])


def layer_row_counts(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Build silver from the raw tables as bronze; the six counts logged for the run."""
    run_id = run_id or run_id_now()
    return _pipeline(spark, "layer_row_counts").build_silver(run_id, _raw_frames(spark, source_dir))


def build_silver(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Build the five silver tables and this run's quarantine from the raw tables; the logged counts."""
    run_id = run_id or run_id_now()
    return _pipeline(spark, "build_silver").build_silver(run_id, _raw_frames(spark, source_dir))


def build_gold(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Build silver, then the three gold tables and the reconciliation report; the report."""
    run_id = run_id or run_id_now()
    p = _pipeline(spark, "build_gold")
    p.build_silver(run_id, _raw_frames(spark, source_dir))
    return p.build_gold(run_id)


def incremental_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run for each day on which files landed, over that day's files only; the dashboard as each run left it."""
    return DailyRuns(_warehouse(spark, "incremental_all_layers"), buckets=8).run_all(RawTables(spark, source_dir).landing())


def run_all_layers(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Landed files to bronze, silver, quarantine and gold under one run id; the dashboard."""
    run_id = run_id or run_id_now()
    return _pipeline(spark, "run_all_layers").run_all(RawTables(spark, source_dir).landing(), run_id)


def remove_old_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole pipeline twice, then free what the first run's tables hold; rows and bytes per table."""
    p = _pipeline(spark, "remove_old_versions")
    landed = RawTables(spark, source_dir).landing()
    for attempt in ("first", "second"):
        p.run_all(landed, f"{run_id_now()}-{attempt}")
    return p.remove_old_versions()


def run_log(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the whole pipeline once; the run-log rows it appended."""
    run_id = run_id or run_id_now()
    p = _pipeline(spark, "run_log")
    p.run_all(RawTables(spark, source_dir).landing(), run_id)
    return p.run_log.read().where(F.col("run_id") == run_id)


def export_dashboard(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Build gold and export the dashboard as one sorted CSV file; the rows read back."""
    run_id = run_id or run_id_now()
    p = _pipeline(spark, "export_dashboard")
    p.build_silver(run_id, _raw_frames(spark, source_dir))
    p.build_gold(run_id)
    return p.export_dashboard(f"{p.warehouse.root}/exports/dashboard_monthly_summary")


def rebuild_gold_month(spark: SparkSession, source_dir: str, month: dt.date = DEFAULT_RULES.period_start) -> DataFrame:
    """Build gold, then recompute one month from silver; the month's dashboard row."""
    run_id = run_id_now()
    p = _pipeline(spark, "rebuild_gold_month")
    p.build_silver(run_id, _raw_frames(spark, source_dir))
    p.build_gold(run_id)
    return p.rebuild_gold_month(month)


def append_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine two runs ('run_a', then 'run_b') into one table; rows per run and reason."""
    s = _silver(spark, source_dir, "bookings")
    q = Quarantine(_warehouse(spark, "append_quarantine"))
    for run_id in ("run_a", "run_b"):
        for name, entity in ENTITIES.items():
            q.append(s.rejects(name, run_id), run_id, entity.raw)
    return q.read().groupBy("run_id", "reason").agg(F.count(F.lit(1)).cast("bigint").alias("rejected_count"))


# Learned and scored reports ----------------------------------------------------------------
def cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each silver booking is cancelled, from a model trained on non-held-out bookings."""
    s = _silver(spark, source_dir, "bookings")
    return models.cancellation_model(s.bookings, s.hotels)


def occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """December daily occupied rooms per city, forecast from July to November."""
    s = _silver(spark, source_dir)
    return models.occupancy_forecast(s.room_inventory, s.hotels)


def booking_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly scores for every raw booking row, with the components that fired."""
    return models.booking_anomaly_scores(RawTables(spark, source_dir).bookings())


def hotel_kpi_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel segments by mean monthly ADR, occupancy and cancellation rate."""
    s = _silver(spark, source_dir, "bookings")
    return models.hotel_kpi_clustering(models.hotel_month_profile(s.bookings, s.room_inventory))


def payment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed revenue per check-in month against what those bookings paid, net of refunds."""
    s = _silver(spark, source_dir, "bookings")
    return reports.payment_coverage(s.bookings, s.payments)


def hotel_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct normalised version of each raw hotel, and whether silver kept it."""
    s = _silver(spark, source_dir)
    return reports.hotel_versions(s.raw.hotels(), s.hotels)


def booking_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per check-in month and week of lead time, with the running total on the books."""
    return reports.booking_pace(_silver(spark, source_dir).bookings)


def booked_vs_reported_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed room-nights sold against occupied room-days reported, per hotel and month."""
    s = _silver(spark, source_dir)
    return reports.booked_vs_reported_nights(s.bookings, s.room_inventory)


def booking_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every booking with the days between which it held."""
    return reports.booking_history(RawTables(spark, source_dir).bookings())


def hotel_daily_house_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals, departures, bookings in house and rooms oversold per hotel and day."""
    s = _silver(spark, source_dir)
    return reports.hotel_daily_house_count(s.bookings, s.hotels)


def landing_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files by delay after their delivery date, with those that never came."""
    raw = RawTables(spark, source_dir)
    return reports.landing_arrival_lag(raw.landing(), raw.table("delivery_schedule"))


# Past states and matches -------------------------------------------------------------------
def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue as it stood on every past day."""
    s = _silver(spark, source_dir)
    return history.revenue_as_known(s.raw.bookings(), s.hotels)


def cancellation_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel the share of bookings still standing after each day with a cancellation."""
    s = _silver(spark, source_dir)
    return history.cancellation_timing(s.bookings, s.raw.bookings())


def gold_difference(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """The bookings by which monthly revenue as of a date differs from today's, both versions stored."""
    s = _silver(spark, source_dir)
    warehouse, raw = _warehouse(spark, "gold_difference"), s.raw.bookings()
    versions, numbers = history.BookingVersions(warehouse), []
    for rows in (raw.where(F.col("booking_date").isNull() | (F.col("booking_date") < F.lit(as_of))), raw):
        numbers.append(versions.store(silver.clean_bookings(rows, s.hotels)))
        warehouse.replace(gold.monthly_revenue(versions.read(numbers[-1])), "gold", "monthly_revenue")
    return versions.difference(*numbers)


def orphan_payment_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open booking that each payment with an unknown booking id probably belongs to."""
    s = _silver(spark, source_dir, "bookings")
    balances = reports.payment_balance(s.bookings, s.payments)
    return matching.orphan_payment_matches(s.raw.payments(), s.raw.bookings(), s.bookings, balances)


def stored_price_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price levels over the 28 days up to every date of the reporting period, from stored daily summaries."""
    warehouse = _warehouse(spark, "stored_price_sketches")
    warehouse.replace(sketches.daily_price_sketches(_silver(spark, source_dir, "bookings").bookings), "gold", "daily_price_sketches")
    daily = warehouse.read("gold", "daily_price_sketches")
    return sketches.price_levels(daily, sketches.trailing(daily, DEFAULT_RULES.period_start, DEFAULT_RULES.period_end))


def replay_quarantine(spark: SparkSession, source_dir: str, new_cities: tuple[str, ...] = ("Goa", "Kochi", "Pune")) -> DataFrame:
    """Per raw table, the silver and rejected rows before and after new cities are served."""
    warehouse, raw, run_id = _warehouse(spark, "replay_quarantine"), RawTables(spark, source_dir), run_id_now()
    return expansion.replay_quarantine(warehouse, {t: raw.table(t) for t in BRONZE}, new_cities, (run_id, f"{run_id}-new-cities"))


def withdraw_booking_delivery(spark: SparkSession, source_dir: str, delivery: dt.date | None = dt.date(2025, 9, 1)) -> DataFrame:
    """Silver bookings after all deliveries were loaded and one was taken back."""
    s = _silver(spark, source_dir)
    deliveries = BookingDeliveries(_warehouse(spark, "withdraw_booking_delivery"), s.hotels, buckets=8)
    deliveries.load(s.raw.bookings(), s.raw.payments())
    deliveries.withdraw(delivery, run_id_now())
    return deliveries.bookings.silver()
