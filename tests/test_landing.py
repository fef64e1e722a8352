"""Landed CSV parsing against a brute-force parser built on Python's csv module, checksums
against hashlib, and per-file failure rules."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import random
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staylake import jobs
from staylake.schemas import BRONZE, LANDING
from staylake.sources import landing as L

from bags import as_bag, assert_same_bag

NULLS = set(L.NULL_TOKENS)


def _files(source_dir):
    t = pq.read_table(f"{source_dir}/landing_csv.parquet").to_pylist()
    files: dict = {}
    for r in t:
        files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    return {k: [line for _, line in sorted(v)] for k, v in files.items()}


def _cast(text, dtype):
    if text is None:
        return None, False
    name = dtype.simpleString()
    try:
        if name == "string":
            return text, False
        if name == "int":
            v = Decimal(text.strip())
            if v != v.to_integral_value():
                return None, True
            return int(v), False
        if name.startswith("decimal"):
            return Decimal(text.strip()).quantize(Decimal("0.01")), False
        if name == "date":
            return dt.date.fromisoformat(text.strip()), False
    except (InvalidOperation, ValueError):
        return None, True
    raise AssertionError(name)


def brute_force_ingest(source_dir, entity):
    schema = BRONZE[entity]
    out = []
    for name, lines in _files(source_dir).items():
        if not name.startswith(entity + "/"):
            continue
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        header = next(csv.reader([lines[0]]))
        if any(h not in schema.fieldNames() for h in header):
            continue
        rows, failed = [], False
        for ln in lines[1:]:
            if ln == "":
                continue
            fields = next(csv.reader([ln]))
            if len(fields) > len(header):
                failed = True
                break
            record = dict(zip(header, fields))
            row = []
            for f in schema.fields:
                text = record.get(f.name)
                text = None if text is None or text in NULLS else text
                value, bad = _cast(text, f.dataType)
                failed |= bad
                row.append(value)
            rows.append(tuple(row))
        if not failed:
            out.extend(rows)
    return out


@pytest.mark.parametrize("entity", sorted(BRONZE))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_ingest_matches_brute_force(spark, scale, entity):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = as_bag(jobs.csv_ingest(spark, source, entity).collect())
    assert_same_bag(got, as_bag(brute_force_ingest(source, entity)))


def test_checksums_match_hashlib(spark, sf001):
    got = {r.file_name: (r.checksum, r.size_bytes) for r in jobs.file_checksum(spark, sf001).collect()}
    for name, lines in _files(sf001).items():
        data = "".join(line + "\n" for line in lines).encode("utf-8")
        assert got[name] == (hashlib.sha256(data).hexdigest(), len(data))


def _landing(spark, files):
    """Landed files made up for the test: {name: [lines]}."""
    rows = [
        (name, dt.datetime(2025, 11, 1), i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LANDING)


def test_file_rules(spark):
    header = "hotel_id,hotel_name,city,total_rooms"
    landed = _landing(
        spark,
        {
            "hotels_raw/a.csv": [header, 'H1,"Inn, ""Old""",Delhi,3.0\r', "", "H2,NA,Mumbai"],
            "hotels_raw/b.csv": ["city,hotel_id", "Delhi,H3"],
            "hotels_raw/c.csv": [header, "H4,x,Delhi,12,extra"],
            "hotels_raw/d.csv": [header, "H5,x,Delhi,twelve"],
            "hotels_raw/e.csv": [header + ",stars", "H6,x,Delhi,12,5"],
        },
    )
    rows = sorted(L.csv_ingest(landed, "hotels_raw").collect(), key=lambda r: r.hotel_id)
    assert [tuple(r) for r in rows] == [
        ("H1", 'Inn, "Old"', "Delhi", 3),
        ("H2", None, "Mumbai", None),
        ("H3", None, "Delhi", None),
    ]
    v = {r.file_name: r for r in L.file_validation(landed, "hotels_raw").collect()}
    assert (v["hotels_raw/a.csv"].records, v["hotels_raw/a.csv"].short_records, v["hotels_raw/a.csv"].status) == (2, 1, "pass")
    assert (v["hotels_raw/b.csv"].missing_columns, v["hotels_raw/b.csv"].status) == (2, "pass")
    assert (v["hotels_raw/c.csv"].long_records, v["hotels_raw/c.csv"].status) == (1, "fail")
    assert (v["hotels_raw/d.csv"].bad_values, v["hotels_raw/d.csv"].status) == (1, "fail")
    assert (v["hotels_raw/e.csv"].unknown_columns, v["hotels_raw/e.csv"].status) == (1, "fail")


def test_files_in_unknown_folders_fail(spark):
    landed = _landing(spark, {"guests_raw/a.csv": ["hotel_id,name", "H1,x", "H2"], "hotels_raw/a.csv": ["hotel_id", "H1"]})
    found = {r.file_name: r for r in L.file_validation(landed).collect()}
    assert tuple(found["guests_raw/a.csv"]) == ("guests_raw/a.csv", "guests_raw", 2, 1, 0, 2, 0, 0, "fail")
    assert found["hotels_raw/a.csv"].status == "pass"


def brute_force_validation(source_dir):
    out = {}
    for name, lines in _files(source_dir).items():
        entity = name.split("/")[0]
        if entity not in BRONZE:
            continue
        schema = BRONZE[entity]
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        header = next(csv.reader([lines[0]]))
        known = schema.fieldNames()
        records = short = long_ = bad = 0
        for ln in lines[1:]:
            if ln == "":
                continue
            fields = next(csv.reader([ln]))
            records += 1
            short += len(fields) < len(header)
            long_ += len(fields) > len(header)
            record = dict(zip(header, fields))
            for f in schema.fields:
                text = record.get(f.name)
                text = None if text is None or text in NULLS else text
                bad += _cast(text, f.dataType)[1]
        unknown = sum(h not in known for h in header)
        missing = sum(c not in header for c in known)
        status = "pass" if long_ == 0 and unknown == 0 and bad == 0 else "fail"
        out[name] = (name, entity, records, short, long_, unknown, missing, bad, status)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_validation_matches_brute_force(spark, scale):
    import os

    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.file_name: tuple(r) for r in jobs.landing_file_validation(spark, source).collect()}
    assert got == brute_force_validation(source)


def test_records_of_real_files_keep_line_breaks_in_quotes(spark, tmp_path):
    """Made-up files, read in splits of a few bytes so that records and files cross tasks."""
    long_text = "\n".join(f'line {i}, ""quoted""' for i in range(2000))
    files = {
        "a.csv": f'\nid,name\n1,"{long_text}"\n\n2,"x\r\ny"\r\n3,5" nail\n4,""\n5,last',
        "b.csv": 'id,name\n1,"never closed\n2,b\n',
        "c.csv": "\n\r\n",
    }
    (tmp_path / "hotels_raw").mkdir()
    for name, text in files.items():
        (tmp_path / "hotels_raw" / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = L.file_records(L.file_lines(spark.read, f"{tmp_path}/hotels_raw")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.file_name[-5:], r.line_no): r.line for r in rows}
    assert got == {
        ("a.csv", 1): "id,name",
        ("a.csv", 2): f'1,"{long_text}"',
        ("a.csv", 3): '2,"x\r\ny"\r',
        ("a.csv", 4): '3,5" nail',
        ("a.csv", 5): '4,""',
        ("a.csv", 6): "5,last",
        ("b.csv", 1): "id,name",
        ("b.csv", 2): '1,"never closed\n2,b',
    }


def _records_in_one_go(text):
    """The records of a whole file, character by character; a newline at its end belongs to none."""
    text = text.removesuffix("\n")
    records, record, quoted, field_start = [], "", False, True
    i = 0
    while i < len(text):
        c = text[i]
        if quoted and c == '"' and text[i + 1 : i + 2] == '"':
            record, i = record + '""', i + 2
            continue
        if c == '"' and (quoted or field_start):
            quoted = not quoted
        if c == "\n" and not quoted:
            records, record, field_start = [*records, record], "", True
        else:
            record, field_start = record + c, c == "," and not quoted
        i += 1
    return [r for r in [*records, record] if r not in ("", "\r")]


def test_one_file_is_split_into_records_by_several_tasks(spark, tmp_path):
    """Made-up files of random quotes, commas and line breaks, cut anywhere, also inside quotes."""
    pick = random.Random(5)
    words = ["a", "bc,", '"x\ny"', '"', '""', ",", "\n", "\n", "\r\n", ',"', '",', '5" nail', "é\n"]
    files = {f"hotels_raw/{i}.csv": "".join(pick.choices(words, k=400)) for i in range(6)}
    (tmp_path / "hotels_raw").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    small = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        lines = L.file_lines(spark.read, f"{tmp_path}/hotels_raw")
        assert lines.where("file_name = 'hotels_raw/0.csv'").select(F.spark_partition_id()).distinct().count() > 2
        records = L.file_records(lines)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = {}
    for r in sorted(records.collect(), key=lambda r: (r.file_name, r.line_no)):
        got.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, text in files.items():
        assert got.get(name, []) == list(enumerate(_records_in_one_go(text), 1)), text


def test_long_fields_double_returns_and_loose_dates(spark):
    """Made-up lines: a quoted field of a million characters, two carriage returns, and dates that aren't ISO."""
    long_text = 'a,""b""' * 150_000
    text = spark.createDataFrame([(f'1,"{long_text}",x',)], "line string").select(L.fields_of(F.col("line")).alias("f"))
    fields = text.first().f
    assert fields == ["1", long_text.replace('""', '"'), "x"]
    lines = [("hotels_raw/a.csv", dt.datetime(2025, 1, 1), 2, "x\r\r")]
    assert L.landed_lines(spark.createDataFrame(lines, LANDING)).first().text == "x\r"
    head = "hotel_id,date,available_rooms,occupied_rooms"
    for value, loads in (("2025-07-01", 1), ("2025", 0), ("2025-7-1", 0), ("2025-07-01T10:00", 0)):
        rows = [("room_inventory_raw/a.csv", dt.datetime(2025, 1, 1), i + 1, x) for i, x in enumerate([head, f"H1,{value},5,1"])]
        assert L.csv_ingest(spark.createDataFrame(rows, LANDING), "room_inventory_raw").count() == loads
