"""Scans of the raw tables a deployment hands to the jobs.

A source folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of files). Scans use the declared schema, so a drifted file type fails at read time
instead of deep inside a job, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.schemas import BRONZE, LANDING, RUN_LOG

DECLARED = {**BRONZE, "landing_csv": LANDING, "etl_run_log": RUN_LOG}


def table_scan(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read ``<source_dir>/<table>.parquet`` with its declared schema when it has one."""
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    reader = spark.read
    if table in DECLARED:
        reader = reader.schema(DECLARED[table])
    return reader.parquet(path)


class RawTables:
    """The five bronze tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return table_scan(self.spark, self.source_dir, name)

    def hotels(self) -> DataFrame:
        return self.table("hotels_raw")

    def room_types(self) -> DataFrame:
        return self.table("room_types_raw")

    def bookings(self) -> DataFrame:
        return self.table("bookings_raw")

    def payments(self) -> DataFrame:
        return self.table("payments_raw")

    def room_inventory(self) -> DataFrame:
        return self.table("room_inventory_raw")

    def landing(self) -> DataFrame:
        return self.table("landing_csv")

    def run_log(self) -> DataFrame:
        return self.table("etl_run_log")
