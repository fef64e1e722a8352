"""Append-only audit tables: the quarantine of rejected rows and the run log.

Quarantine layout: ``audit/rejected_rows/run_id=<id>/load_id=<load>/``. A load is one entity of
one run (or one micro-batch of a stream). Writing a load again replaces only that load's
partition, so a retried write never duplicates rows, while every other run and load stays as it
was. ``rejected_id`` is unique across the whole quarantine: each load reserves a fresh id range
above all others *before* it writes, in the small ``audit/rejected_rows_ids`` table, so a stop
between the two never hands out an id twice. Readers see only rows of a load's latest range: what an
earlier attempt of the same run left behind is not part of the quarantine any more.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.functions.audit import MESSAGE_LIMIT
from staylake.schemas import REJECTED_ROWS, RUN_LOG
from staylake.sources.warehouse import Warehouse

QUARANTINE_STORED = T.StructType(REJECTED_ROWS.fields + [T.StructField("load_id", T.StringType(), True)])
ID_ALLOCATIONS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("first_id", T.LongType()),
        T.StructField("last_id", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# The load name of a write that carries all loads of its run.
ALL_LOADS = "*"
# Ids reserved for a load until it is done: enough for 250,000 tasks.
RESERVED_IDS = 1 << 51


class Quarantine:
    LAYER, TABLE, IDS = "audit", "rejected_rows", "rejected_rows_ids"

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark

    def _next_id(self) -> int:
        # A finished load has a second row that gives back what it didn't use of its range.
        ids = self.wh.read_appended(self.LAYER, self.IDS, ID_ALLOCATIONS)
        top = ids.groupBy("first_id").agg(F.min("last_id").alias("last_id")).agg(F.max("last_id")).first()[0]
        return 0 if top is None else int(top) + 1

    def append(self, rejects: DataFrame, run_id: str, load_id: str | Column) -> int:
        """Add quarantine rows of ``run_id`` (columns: layer, source_table, target_table, reason,
        row_data; a run_id column, if present, is replaced). ``load_id`` names the load, as a
        string or as a column when one write carries several loads. Fills ``rejected_id`` and
        ``rejected_at``. Returns the number of rows written, observed during the write itself."""
        first = self._next_id()
        load_name = load_id if isinstance(load_id, str) else ALL_LOADS
        self._allocate(run_id, load_name, first, first + RESERVED_IDS - 1, None)
        load = F.lit(load_id) if isinstance(load_id, str) else load_id
        obs = Observation(f"quarantine_{uuid.uuid4().hex[:8]}")
        rows = rejects.select(
            (F.lit(first) + F.monotonically_increasing_id()).alias("rejected_id"),
            F.lit(run_id).alias("run_id"),
            "layer",
            "source_table",
            "target_table",
            "reason",
            F.current_timestamp().alias("rejected_at"),
            "row_data",
            load.alias("load_id"),
        )
        observed = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max("rejected_id").alias("last_id"))
        self.wh.write_partitions(observed, self.LAYER, self.TABLE, ["run_id", "load_id"])
        stats = obs.get
        n = int(stats.get("rows") or 0)
        self._allocate(run_id, load_name, first, int(stats["last_id"]) if n else first, n)
        return n

    def _allocate(self, run_id: str, load_id: str, first: int, last: int, rows: int | None) -> None:
        row = self.spark.createDataFrame([(run_id, load_id, first, last, rows, utc_now())], ID_ALLOCATIONS)
        self.wh.append(row, self.LAYER, self.IDS)

    def read(self) -> DataFrame:
        """Every quarantine row of each load's latest attempt, with the declared columns."""
        rows = self.wh.read_appended(self.LAYER, self.TABLE, QUARANTINE_STORED)
        latest = (
            self.wh.read_appended(self.LAYER, self.IDS, ID_ALLOCATIONS)
            .groupBy("run_id", "load_id")
            .agg(F.max("first_id").alias("since"))
        )
        of_run = latest.where(F.col("load_id") == ALL_LOADS).select("run_id", F.col("since").alias("run_since"))
        current = rows.join(latest, ["run_id", "load_id"], "left").join(of_run, "run_id", "left")
        since = F.greatest(F.coalesce("since", F.lit(0)), F.coalesce("run_since", F.lit(0)))
        return current.where(F.col("rejected_id") >= since).select(*REJECTED_ROWS.fieldNames())

    def read_run(self, run_id: str) -> DataFrame:
        """The rows of one run; the partition filter prunes every other run's folders."""
        return self.read().where(F.col("run_id") == F.lit(run_id))


class RunLog:
    """One row per stage or per loaded file; created on first use."""

    LAYER, TABLE = "audit", "etl_run_log"

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark

    def log(
        self,
        run_id: str,
        step: str,
        dataset: str,
        status: str,
        started_at: dt.datetime,
        ended_at: dt.datetime | None = None,
        row_count: int | None = None,
        checksum: str | None = None,
        message: str | None = "",
    ) -> None:
        self.log_many([(run_id, step, dataset, started_at, ended_at, status, row_count, checksum, message)])

    def log_many(self, rows: list[tuple]) -> None:
        """Append several log rows in one write."""
        clean = []
        for run_id, step, dataset, started_at, ended_at, status, row_count, checksum, message in rows:
            ended_at = ended_at or utc_now()
            clean.append(
                (
                    run_id,
                    step,
                    dataset,
                    _as_utc(started_at),
                    _as_utc(ended_at),
                    status,
                    None if row_count is None else int(row_count),
                    checksum,
                    (message or "")[:MESSAGE_LIMIT],
                )
            )
        self.wh.append(self.spark.createDataFrame(clean, RUN_LOG), self.LAYER, self.TABLE)

    def append_frame(self, df: DataFrame) -> None:
        """Append log rows computed on the cluster (columns of the run log)."""
        self.wh.append(df.select(*RUN_LOG.fieldNames()), self.LAYER, self.TABLE)

    def read(self) -> DataFrame:
        return self.wh.read_appended(self.LAYER, self.TABLE, RUN_LOG)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _as_utc(t: dt.datetime) -> dt.datetime:
    """An instant with an explicit UTC zone, so Spark stores it exactly whatever the local zone."""
    if t.tzinfo is None:
        return t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)
