"""Stored tables under failure: failed writes stay invisible, reloads replace, retried loads do
not duplicate, and a delivery missing an entity stops after logging it."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from staylake.plans.pipeline import Pipeline
from staylake.schemas import BRONZE, LANDING
from staylake.sources.audit_tables import Quarantine
from staylake.sources.warehouse import Warehouse


def _wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="staylake-wh-"))


def test_failed_write_keeps_previous_version(spark):
    wh = _wh(spark)
    wh.replace(spark.range(5).toDF("n"), "silver", "t")
    failing = spark.range(100).toDF("n").select(
        F.when(F.col("n") == 97, F.raise_error(F.lit("disk gone"))).otherwise(F.col("n")).alias("n")
    )
    with pytest.raises(Exception):
        wh.replace(failing, "silver", "t")
    assert sorted(r.n for r in wh.read("silver", "t").collect()) == [0, 1, 2, 3, 4]
    wh.replace(spark.range(3).toDF("n"), "silver", "t")
    assert wh.read("silver", "t").count() == 3


def test_declare_resets_or_keeps(spark):
    wh = _wh(spark)
    schema = BRONZE["hotels_raw"]
    wh.declare("bronze", "hotels_raw", schema)
    assert wh.read("bronze", "hotels_raw").count() == 0
    wh.replace(spark.createDataFrame([("H1", "Inn", "Delhi", 10)], schema), "bronze", "hotels_raw")
    wh.declare("bronze", "hotels_raw", schema, reset=False)
    assert wh.read("bronze", "hotels_raw").count() == 1
    wh.declare("bronze", "hotels_raw", schema)
    assert wh.read("bronze", "hotels_raw").count() == 0


def test_retried_quarantine_load_replaces_itself(spark):
    q = Quarantine(_wh(spark))
    rows = spark.createDataFrame(
        [("silver", "bronze.hotels_raw", "silver.hotels", "INVALID_HOTEL_FIELDS", '{"hotel_id":null}')] * 3,
        "layer string, source_table string, target_table string, reason string, row_data string",
    )
    assert q.append(rows, "r1", "hotels_raw") == 3
    assert q.append(rows, "r1", "hotels_raw") == 3
    assert q.append(rows, "r2", "hotels_raw") == 3
    stored = q.read()
    assert {r.run_id: r["count"] for r in stored.groupBy("run_id").count().collect()} == {"r1": 3, "r2": 3}
    ids = [r.rejected_id for r in stored.collect()]
    assert len(ids) == len(set(ids))


def test_missing_entity_stops_the_load(spark):
    p = Pipeline(_wh(spark))
    header = "hotel_id,hotel_name,city,total_rooms"
    # A delivery made up for the test that holds hotels only.
    landing = spark.createDataFrame(
        [("hotels_raw/a.csv", dt.datetime(2025, 11, 1), 1, header), ("hotels_raw/a.csv", dt.datetime(2025, 11, 1), 2, "H1,Inn,Delhi,100")],
        LANDING,
    )
    assert [(r.dataset, r.status, r.row_count) for r in p.load_bronze(landing, "run-m").collect()] == [("hotels_raw", "success", 1)]
    assert p.warehouse.read("bronze", "hotels_raw").count() == 1
    assert not p.warehouse.has("bronze", "room_types_raw")
    log = {(r.dataset, r.status) for r in p.run_log.read().where(F.col("run_id") == "run-m").collect()}
    assert log == {("hotels_raw", "success"), ("room_types_raw", "failed"), ("all_bronze_tables", "failed")}


def test_failing_file_is_returned_and_stops_later_entities(spark):
    p = Pipeline(_wh(spark))
    # Deliveries made up for the test: the room types have a rate that is no number.
    files = {
        "hotels_raw/a.csv": ["hotel_id,hotel_name,city,total_rooms", "H1,Inn,Delhi,100"],
        "room_types_raw/a.csv": ["room_type_id,hotel_id,room_type,base_rate", "RT1,H1,Suite,cheap"],
        "bookings_raw/a.csv": ["booking_id,hotel_id", "B1,H1"],
    }
    rows = [(name, dt.datetime(2025, 11, 1), i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    found = {r.file_name: r for r in p.load_bronze(spark.createDataFrame(rows, LANDING), "run-f").collect()}
    assert set(found) == {"hotels_raw/a.csv", "room_types_raw/a.csv"}
    bad = found["room_types_raw/a.csv"]
    assert (bad.status, bad.row_count) == ("failed", None)
    assert bad.checksum == hashlib.sha256("".join(f"{x}\n" for x in files["room_types_raw/a.csv"]).encode()).hexdigest()
    assert not p.warehouse.has("bronze", "bookings_raw")


def test_rerun_without_rejects_leaves_none_of_the_earlier_attempt(spark):
    q = Quarantine(_wh(spark))
    schema = "layer string, source_table string, target_table string, reason string, row_data string"
    rows = spark.createDataFrame([("silver", "bronze.hotels_raw", "silver.hotels", "INVALID_HOTEL_FIELDS", "{}")] * 2, schema)
    q.append(rows, "r1", "hotels_raw")
    q.append(rows, "r2", "hotels_raw")
    assert q.append(rows.limit(0), "r1", "hotels_raw") == 0
    assert [r.run_id for r in q.read().collect()] == ["r2", "r2"]
    # A stop after the ids were reserved: the next load must not get them again.
    q._allocate("r3", "hotels_raw", q._next_id(), q._next_id() + 10, None)
    q.append(rows, "r4", "hotels_raw")
    ids = [r.rejected_id for r in q.read().collect()]
    assert len(ids) == len(set(ids)) == 4


def test_load_csv_folder_logs_every_file_and_stops_at_an_empty_one(spark, tmp_path):
    # Files made up for the test: payments have only a header, and the inventory file is empty.
    files = {
        "hotels_raw/a.csv": 'hotel_id,hotel_name,city,total_rooms\nH1,"Inn\n""by"" the sea",Delhi,100\nH2,Lodge,Mumbai,20',
        "room_types_raw/a.csv": "room_type_id,hotel_id,room_type,base_rate\r\nRT1,H1,Suite,5000\r\n",
        "bookings_raw/a.csv": "booking_id,hotel_id\nB1,H1\nB2,H1\n",
        "payments_raw/a.csv": "payment_id,booking_id\n",
        "room_inventory_raw/a.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    p = Pipeline(_wh(spark))
    found = {r.file_name: r for r in p.load_csv_folder(str(tmp_path), "run-c").collect()}
    assert {n: (r.status, r.row_count) for n, r in found.items()} == {
        "hotels_raw/a.csv": ("success", 2),
        "room_types_raw/a.csv": ("success", 1),
        "bookings_raw/a.csv": ("success", 2),
        "payments_raw/a.csv": ("success", 0),
        "room_inventory_raw/a.csv": ("failed", None),
    }
    for name, text in files.items():
        assert (found[name].checksum, found[name].size_bytes) == (hashlib.sha256(text.encode()).hexdigest(), len(text))
    hotels = {r.hotel_id: r.hotel_name for r in p.warehouse.read("bronze", "hotels_raw").collect()}
    assert hotels == {"H1": 'Inn\n"by" the sea', "H2": "Lodge"}
    assert not p.warehouse.has("bronze", "room_inventory_raw")
    assert p.run_log.read().where("dataset <> 'all_bronze_tables'").count() == len(files)


def test_removing_old_versions_keeps_the_current_one_and_those_of_others(spark):
    wh = _wh(spark)
    other = Warehouse(spark, wh.root)
    other.replace(spark.range(7).toDF("n"), "silver", "t")
    for n in (50, 3):
        wh.replace(spark.range(n).toDF("n"), "silver", "t")
    with pytest.raises(Exception):
        wh.replace(spark.range(9).select(F.raise_error(F.lit("disk gone")).cast("long").alias("n")), "silver", "t")
    before = wh.stored_bytes("silver", "t")
    wh.remove_old_versions("silver", "t")
    after = wh.stored_bytes("silver", "t")
    assert after < before and wh.read("silver", "t").count() == 3
    assert wh._versions("silver", "t") == [1, 3]
    wh.remove_old_versions("silver", "t")
    assert wh.stored_bytes("silver", "t") == after
