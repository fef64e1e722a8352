"""Continuous ingest of landed booking CSV files into bronze.

Source: a landing folder that partners drop CSV files into (``<landing>/<entity>/<file>.csv``).
Spark's file source lists new files per micro-batch (oldest modification time first, so late
files are taken when they arrive, whatever their name) and records the files of each batch in
the checkpoint, so a restart never re-reads or skips a file. All lines of a file come in one batch and
are parsed by the same rules as in the batch loader (:mod:`staylake.sources.landing`); a file that fails
validation contributes no rows.

Sink: ``foreachBatch`` writes the batch's rows into the partition ``ingest_batch=<batch id>`` of
the bronze stream table, replacing that partition if the batch is ever re-run after a failure;
a file is therefore visible with all of its records or not at all, and never twice. A replayed batch
logs only the files that the run log doesn't hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylake.schemas import BRONZE
from staylake.sources.audit_tables import RunLog, utc_now
from staylake.sources.checksum import line_checksums
from staylake.sources.landing import file_lines, file_records, file_validation, parsed_records
from staylake.sources.warehouse import Warehouse

STREAM_TABLE = "bookings_raw_stream"


def stream_bronze_bookings(
    spark: SparkSession,
    landing_root: str,
    warehouse: Warehouse,
    checkpoint: str,
    run_id: str,
    max_bytes: int = 512 * 1024**2,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; returns the running query (``awaitTermination`` for a backfill).

    A batch takes the oldest waiting files up to ``max_bytes`` in all, at least one.
    """
    entity = "bookings_raw"
    log = RunLog(warehouse)
    cols = BRONZE[entity].fieldNames()

    def write_batch(files: DataFrame, batch_id: int) -> None:
        started = utc_now()
        lines = file_records(files)
        status = line_checksums(files).join(file_validation(lines, entity), "file_name", "left").fillna("fail", ["status"])
        good = status.where(F.col("status") == "pass").select("file_name")
        rows = parsed_records(lines, entity).join(good, "file_name", "left_semi")
        out = rows.select("file_name", *cols, F.lit(batch_id).cast("long").alias("ingest_batch"))
        warehouse.write_partitions(out, "bronze", STREAM_TABLE, ["ingest_batch"])
        ended = utc_now()
        logged = log.read().where(F.col("step") == "stream_bronze").select("message")
        entries = status.select(
            F.lit(run_id).alias("run_id"),
            F.lit("stream_bronze").alias("step"),
            F.lit(entity).alias("dataset"),
            F.lit(started).cast("timestamp").alias("started_at"),
            F.lit(ended).cast("timestamp").alias("ended_at"),
            F.when(F.col("status") == "pass", "success").otherwise("failed").alias("status"),
            F.when(F.col("status") == "pass", F.col("records")).cast("bigint").alias("row_count"),
            "checksum",
            F.format_string("batch %d: %s", F.lit(batch_id), F.col("file_name")).alias("message"),
        )
        log.append_frame(entries.join(logged, "message", "left_anti"))

    writer = (
        file_lines(spark.readStream.option("maxBytesPerTrigger", max_bytes), f"{landing_root.rstrip('/')}/{entity}/")
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def bronze_stream_table(warehouse: Warehouse) -> DataFrame:
    """The streamed bronze bookings with their file names."""
    schema = T.StructType(
        [T.StructField("file_name", T.StringType())] + BRONZE["bookings_raw"].fields + [T.StructField("ingest_batch", T.LongType())]
    )
    return warehouse.read_appended("bronze", STREAM_TABLE, schema).select("file_name", *BRONZE["bookings_raw"].fieldNames())
