"""Pipeline properties: reruns reproduce every layer, failures keep old tables and stop later
stages, the audit tables only grow, and exports round-trip."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staylake.plans.pipeline import Pipeline, StageFailed
from staylake.schemas import BRONZE, GOLD, LANDING, SILVER
from staylake.sources.tables import RawTables
from staylake.sources.warehouse import Warehouse

from bags import as_bag, assert_same_bag


def _pipeline(spark) -> Pipeline:
    return Pipeline(Warehouse(spark, tempfile.mkdtemp(prefix="staylake-wh-")))


def _bag(df):
    return as_bag(df.collect())


@pytest.fixture(scope="module")
def ran_twice(spark, sf001):
    p = _pipeline(spark)
    landing = RawTables(spark, sf001).landing()
    first = _bag(p.run_all(landing, "run-1"))
    layers1 = {n: _bag(p.warehouse.read("silver", n, SILVER[n])) for n in SILVER}
    gold1 = {n: _bag(p.warehouse.read("gold", n, GOLD[n])) for n in GOLD}
    second = _bag(p.run_all(landing, "run-2"))
    return p, first, second, layers1, gold1


def test_second_run_reproduces_layers(ran_twice):
    p, first, second, layers1, gold1 = ran_twice
    assert first == second and len(first) > 0
    for n in SILVER:
        assert _bag(p.warehouse.read("silver", n, SILVER[n])) == layers1[n]
    for n in GOLD:
        assert _bag(p.warehouse.read("gold", n, GOLD[n])) == gold1[n]


def test_audit_tables_grow(ran_twice):
    p, *_ = ran_twice
    q = p.quarantine.read()
    per_run = {r.run_id: r["count"] for r in q.groupBy("run_id").count().collect()}
    assert set(per_run) == {"run-1", "run-2"} and per_run["run-1"] == per_run["run-2"]
    ids = q.select("rejected_id")
    assert ids.distinct().count() == ids.count()
    log = p.run_log.read()
    for run in ("run-1", "run-2"):
        rows = log.where(F.col("run_id") == run).collect()
        stages = [(r.step, r.dataset) for r in rows if r.row_count is None]
        assert sorted(stages) == sorted(
            [("load_bronze", "all_bronze_tables"), ("build_silver", "silver_layer"), ("build_gold", "gold_layer")]
        )
        files = [r for r in rows if r.step == "load_bronze" and r.dataset != "all_bronze_tables"]
        assert len(files) == 5 and all(r.status == "success" and len(r.checksum) == 64 for r in files)
        assert all(r.started_at <= r.ended_at and r.message is not None and len(r.message) <= 1000 for r in rows)
        silver_row = [r for r in rows if r.step == "build_silver"][0]
        assert "rejected_rows_this_run=" in silver_row.message and "hotels=" in silver_row.message


def test_failed_load_keeps_previous_bronze_and_stops(spark):
    p = _pipeline(spark)
    header = "hotel_id,hotel_name,city,total_rooms"
    good = [("hotels_raw/a.csv", dt.datetime(2025, 11, 1), i + 1, line) for i, line in enumerate([header, "H1,Inn,Delhi,100"])]
    landing = spark.createDataFrame(good, LANDING)
    assert p.load_entity(landing, "hotels_raw", "run-ok")
    before = _bag(p.warehouse.read("bronze", "hotels_raw", BRONZE["hotels_raw"]))
    # A second delivery made up for the test whose only file has an uncastable room count.
    bad = [("hotels_raw/b.csv", dt.datetime(2025, 11, 2), i + 1, line) for i, line in enumerate([header, "H2,Inn,Delhi,many"])]
    with pytest.raises(StageFailed):
        p.run_all(spark.createDataFrame(bad, LANDING), "run-bad")
    assert _bag(p.warehouse.read("bronze", "hotels_raw", BRONZE["hotels_raw"])) == before
    log = p.run_log.read().where(F.col("run_id") == "run-bad").collect()
    assert {(r.step, r.dataset, r.status) for r in log} == {
        ("load_bronze", "hotels_raw", "failed"),
        ("load_bronze", "all_bronze_tables", "failed"),
    }
    assert not p.warehouse.has("silver", "hotels")


def test_export_is_one_sorted_csv_with_header(spark, sf001):
    p = _pipeline(spark)
    raw = RawTables(spark, sf001)
    p.build_silver("run-x", {t: raw.table(t) for t in BRONZE})
    p.build_gold("run-x")
    out = os.path.join(p.warehouse.root, "export")
    back = p.export_dashboard(out)
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(GOLD["monthly_dashboard"].fieldNames())
    months = [ln.split(",")[0] for ln in lines[1:]]
    assert months == sorted(months)
    assert_same_bag(_bag(back), _bag(p.dashboard()))


def test_rebuild_one_month_leaves_others(spark, sf001):
    p = _pipeline(spark)
    raw = RawTables(spark, sf001)
    p.build_silver("run-y", {t: raw.table(t) for t in BRONZE})
    p.build_gold("run-y")
    before = {r.month: r for r in p.dashboard().collect()}
    july = dt.date(2025, 7, 1)
    # Tamper with one stored month of gold, then rebuild it from silver.
    wh = p.warehouse
    rev = wh.read("gold", "monthly_revenue", GOLD["monthly_revenue"])
    wh.replace(rev.withColumn("total_bookings", F.col("total_bookings") + 1), "gold", "monthly_revenue")
    row = p.rebuild_gold_month(july).collect()
    assert len(row) == 1 and row[0] == before[july]
    rev_after = {r.month: r.total_bookings for r in wh.read("gold", "monthly_revenue").collect()}
    for m, r in before.items():
        expected = r.total_bookings if m == july else r.total_bookings + 1
        assert rev_after[m] == expected
