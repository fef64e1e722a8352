"""Streaming jobs over deliveries written by the test: after a stop and a restart from the
checkpoint, each job's table equals its batch definition over everything delivered."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

from staylake.plans import reports
from staylake.plans.silver import clean_bookings, clean_hotels, reject_bookings
from staylake.schemas import BRONZE, SILVER
from staylake.sources.audit_tables import Quarantine, RunLog
from staylake.sources.warehouse import Warehouse
from staylake.streaming import bronze as bronze_stream
from staylake.streaming import gold as gold_stream
from staylake.streaming import silver as silver_stream

from bags import as_bag

d = dt.date

# Deliveries made up for the test: an original, an amendment arriving later (new check-in month,
# then cancelled), an exact repeat, a row that fails validation and a blank id.
HOTELS = [("H1", "Inn", "Delhi", 100), ("H2", "Lodge", "Mumbai", 50), ("H3", "Gone", "Pune", 10)]
_BASE = ["H1", "Delhi", "Standard", d(2025, 6, 1), d(2025, 7, 10), d(2025, 7, 12), 2, "OTA", "Leisure", "Confirmed", D("1000.00"), D("2000.00")]
PHASE_1 = [
    ["B1", *_BASE],
    ["B2", "H2", "Mumbai", "Suite", d(2025, 6, 2), d(2025, 8, 1), d(2025, 8, 3), 2, "Direct", "Group", "Confirmed", D("3000.00"), D("6000.00")],
    ["B3", *_BASE],
    [" ", *_BASE],
]
PHASE_2 = [
    ["B1", "H1", "Delhi", "Standard", d(2025, 6, 20), d(2025, 9, 5), d(2025, 9, 6), 1, "OTA", "Leisure", "Cancelled", D("1000.00"), D("1000.00")],
    ["B2", "H2", "Mumbai", "Suite", d(2025, 6, 2), d(2025, 8, 1), d(2025, 8, 3), 2, "Direct", "Group", "Confirmed", D("3000.00"), D("6000.00")],
    ["B3", "H3", "Pune", "Standard", d(2025, 6, 30), d(2025, 7, 10), d(2025, 7, 12), 2, "OTA", "Leisure", "Confirmed", D("1000.00"), D("2000.00")],
    ["B4", "H1", "Delhi", "Deluxe", None, d(2025, 12, 31), d(2026, 1, 2), None, None, None, None, D("4000.00"), D("8000.00")],
]
INVENTORY_1 = [("H1", d(2025, 7, 1), 100, 80), ("H2", d(2025, 7, 1), 50, 20), ("H9", d(2025, 7, 1), 10, 5)]
INVENTORY_2 = [("H1", d(2025, 7, 1), 100, 70), ("H1", d(2025, 7, 2), 100, 90), ("H2", d(2025, 7, 1), 50, 60)]


def _setup(spark):
    root = tempfile.mkdtemp(prefix="staylake-stream-")
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    hotels = clean_hotels(spark.createDataFrame(HOTELS, BRONZE["hotels_raw"]))
    wh.replace(hotels, "silver", "hotels")
    keys = wh.read("silver", "hotels", SILVER["hotels"]).select("hotel_id")
    return root, wh, hotels, keys


def _two_phases(spark, root, table, phases, start):
    source = os.path.join(root, "incoming")
    for rows in phases:
        spark.createDataFrame([tuple(r) for r in rows], BRONZE[table]).write.mode("append").parquet(source)
        start(source, os.path.join(root, "checkpoint")).awaitTermination()


def _all_bookings(spark):
    return spark.createDataFrame([tuple(r) for r in PHASE_1 + PHASE_2], BRONZE["bookings_raw"])


def test_stream_quarantine_once_per_row(spark):
    root, wh, hotels, keys = _setup(spark)
    _two_phases(
        spark, root, "bookings_raw", [PHASE_1, PHASE_2],
        lambda src, ck: silver_stream.stream_quarantine_bookings(spark, src, wh, keys, ck, "run-s"),
    )
    got = Quarantine(wh).read_run("run-s")
    want = reject_bookings(_all_bookings(spark), hotels, "run-s")
    cols = ["reason", "row_data"]

    def parsed(rows):
        return sorted((r[0], json.dumps(json.loads(r[1]), sort_keys=True)) for r in rows)

    assert parsed(got.select(cols).collect()) == parsed(want.select(cols).collect())
    ids = [r[0] for r in got.select("rejected_id").collect()]
    assert len(ids) == len(set(ids))


def test_stream_daily_occupancy_adds_resent_days(spark):
    root, wh, hotels, keys = _setup(spark)
    _two_phases(
        spark, root, "room_inventory_raw", [INVENTORY_1, INVENTORY_2],
        lambda src, ck: gold_stream.stream_hotel_daily_occupancy(spark, src, wh, keys, ck),
    )
    from staylake.plans.silver import clean_room_inventory

    everything = spark.createDataFrame(INVENTORY_1 + INVENTORY_2, BRONZE["room_inventory_raw"])
    expected = reports.hotel_daily_occupancy(clean_room_inventory(everything, hotels))
    got = gold_stream.hotel_daily_occupancy_table(wh)
    assert as_bag(got.collect()) == as_bag(expected.select(*got.columns).collect())
    h1 = {r.date: r for r in got.where("hotel_id = 'H1'").collect()}
    assert (h1[d(2025, 7, 1)].rows, h1[d(2025, 7, 1)].occupied_rooms) == (2, 150)


def test_stream_bronze_files_once(spark):
    root = tempfile.mkdtemp(prefix="staylake-landing-")
    landing = os.path.join(root, "landing", "bookings_raw")
    os.makedirs(landing)
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    header = ",".join(BRONZE["bookings_raw"].fieldNames())
    # Landed files made up for the test; the third has an uncastable amount and loads nothing.
    files = {
        "b-1.csv": [header, "B1,H1,Delhi,Standard,2025-06-01,2025-07-10,2025-07-12,2,OTA,Leisure,Confirmed,1000,2000"],
        "b-2.csv": [header, 'B2,H1,"Delhi, North",Suite,NA,2025-07-11,2025-07-12,1.0,ota,Group,Cancelled,1500.00,1500\r'],
        "b-3.csv": [header, "B3,H1,Delhi,Suite,2025-06-01,2025-07-11,2025-07-12,1,ota,Group,Confirmed,1500,lots"],
    }
    for i, (name, lines) in enumerate(files.items()):
        with open(os.path.join(landing, name), "w", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        q = bronze_stream.stream_bronze_bookings(spark, os.path.join(root, "landing"), wh, os.path.join(root, "ck"), "run-b")
        q.awaitTermination()
    rows = sorted(bronze_stream.bronze_stream_table(wh).collect(), key=lambda r: r.booking_id)
    assert [(r.file_name, r.booking_id, r.city, r.nights) for r in rows] == [
        ("bookings_raw/b-1.csv", "B1", "Delhi", 2),
        ("bookings_raw/b-2.csv", "B2", "Delhi, North", 1),
    ]
    # A stop before the last batch was marked as done: the restart runs it again, under another run id.
    os.remove(os.path.join(root, "ck", "commits", "2"))
    os.remove(os.path.join(root, "ck", "commits", ".2.crc"))
    bronze_stream.stream_bronze_bookings(spark, os.path.join(root, "landing"), wh, os.path.join(root, "ck"), "run-c").awaitTermination()
    assert bronze_stream.bronze_stream_table(wh).count() == 2
    assert sorted((r.run_id, r.status, r.row_count) for r in RunLog(wh).read().collect() if r.row_count) == [("run-b", "success", 1)] * 2
    assert RunLog(wh).read().count() == 3


def test_stream_bronze_takes_many_small_files_at_once(spark):
    root = tempfile.mkdtemp(prefix="staylake-landing-")
    os.makedirs(os.path.join(root, "landing", "bookings_raw"))
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    header = ",".join(BRONZE["bookings_raw"].fieldNames())
    for i in range(5):  # made up for the test
        with open(os.path.join(root, "landing", "bookings_raw", f"b-{i}.csv"), "w") as fh:
            fh.write(f"{header}\nB{i},H1,Delhi,Standard,2025-06-01,2025-07-10,2025-07-12,2,OTA,Leisure,Confirmed,1000,2000\n")
    bronze_stream.stream_bronze_bookings(spark, os.path.join(root, "landing"), wh, os.path.join(root, "ck"), "run-m").awaitTermination()
    assert sorted(r.file_name for r in bronze_stream.bronze_stream_table(wh).collect()) == [f"bookings_raw/b-{i}.csv" for i in range(5)]
    assert RunLog(wh).read().count() == 5
    assert [name for name in os.listdir(os.path.join(root, "ck", "commits")) if name.isdigit()] == ["0"]
