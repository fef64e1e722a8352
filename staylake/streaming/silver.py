"""Streaming maintenance of silver bookings and the booking quarantine.

Raw booking rows arrive as Parquet files in a folder (any order, any split). Spark's file source
records each micro-batch's files in the checkpoint, so after a restart a batch is either
re-run with exactly the same files or not at all. Both sinks are idempotent per batch:

* silver bookings: :class:`~staylake.plans.incremental.SilverMerge` (re-merging a batch changes
  nothing), so a late row, even months after check-in, still takes part in ranking;
* quarantine: the batch's rows replace the partition ``load_id=bookings_raw-b<batch id>``, so a
  re-run batch never duplicates a quarantine row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staylake.config import DEFAULT_RULES, Rules
from staylake.plans.entities import BOOKINGS
from staylake.plans.incremental import SilverMerge
from staylake.plans.silver import reject
from staylake.schemas import BRONZE
from staylake.sources.audit_tables import Quarantine
from staylake.sources.warehouse import Warehouse


def raw_booking_stream(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    """Raw booking rows from Parquet files landing under ``source``."""
    return (
        spark.readStream.schema(BRONZE["bookings_raw"])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_silver_bookings(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    hotel_keys: DataFrame,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the merged silver bookings (``SilverMerge.silver``) equal to a rebuild over every raw row read so far.

    ``hotel_keys`` is the static ``hotel_id`` column of silver hotels.
    """
    merge = SilverMerge(warehouse, "bookings", rules, deferred=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge.merge(batch, hotel_keys)

    return _start(raw_booking_stream(spark, source, max_files), on_batch, checkpoint, available_now)


def stream_quarantine_bookings(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    hotel_keys: DataFrame,
    checkpoint: str,
    run_id: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Test every arriving raw booking row once and append the failures to the quarantine."""
    quarantine = Quarantine(warehouse)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = reject(batch, BOOKINGS, run_id, hotel_keys, rules)
        quarantine.append(rows, run_id, f"{BOOKINGS.raw}-b{batch_id:08d}")

    return _start(raw_booking_stream(spark, source, max_files), on_batch, checkpoint, available_now)
