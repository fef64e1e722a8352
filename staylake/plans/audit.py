"""Summaries over the audit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.aggregates import labelled_counts

CHECKSUM_PREFIX = 12


def rejected_by_reason(quarantine_rows: DataFrame) -> DataFrame:
    """Quarantine rows per reason; reasons without rows are absent."""
    return quarantine_rows.groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("rejected_count"))


def run_history(run_log: DataFrame, step: str | None = None) -> DataFrame:
    """Run-log rows, newest first, optionally for one step (exact, case-sensitive match).

    The sort is a range-partitioned global sort, so it needs no single task to hold the log.
    """
    df = run_log if step is None else run_log.where(F.col("step") == F.lit(step))
    return df.select(
        "run_id",
        "step",
        "dataset",
        "status",
        "row_count",
        F.substring("checksum", 1, CHECKSUM_PREFIX).alias("checksum_prefix"),
        "started_at",
        "ended_at",
        "message",
    ).orderBy(F.col("started_at").desc())


def layer_row_counts(silver_tables: dict[str, DataFrame], quarantine_this_run: DataFrame) -> DataFrame:
    """Six labelled counts: the five silver tables and this run's quarantine rows."""
    frames = [(name, silver_tables[name]) for name in ("hotels", "room_types", "bookings", "payments", "room_inventory")]
    frames.append(("rejected_rows_this_run", quarantine_this_run))
    return labelled_counts(frames, "t", "c")
