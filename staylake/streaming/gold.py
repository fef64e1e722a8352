"""Streaming maintenance of gold tables.

``stream_monthly_revenue`` merges each batch into silver bookings and moves the touched bookings
between months by their difference (old silver rows out, new silver rows in). To stay exact
across restarts, each batch is recorded in a small commit table with the silver and gold
versions it produced; a re-run batch starts again from the versions of the last committed
batch, and a batch already committed is skipped. Months are never closed: a row arriving late
still counts.

``stream_hotel_daily_occupancy`` is additive, so it uses Spark's own stateful aggregation: valid
rows are summed per hotel-day in the state store (checkpointed, exactly once), and each batch's
updated hotel-days replace their rows in the stored table. No watermark is set, on purpose: a
re-sent hotel-day must add to its total however late it comes. State holds one entry per
hotel-day, which grows with hotels and calendar days, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions import all_true, count_ratio
from staylake.plans.entities import ROOM_INVENTORY
from staylake.plans.incremental import MonthlyRevenueMerge, SilverMerge
from staylake.plans.silver import normalize
from staylake.schemas import BRONZE, GOLD, RATE
from staylake.sources.buckets import BucketedTable
from staylake.sources.warehouse import Warehouse
from staylake.streaming.silver import _start, raw_booking_stream

COMMITS = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("silver_version", T.LongType()),
        T.StructField("revenue_version", T.LongType()),
    ]
)

DAILY = T.StructType(
    [
        T.StructField("hotel_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("occupied_rooms", T.LongType()),
        T.StructField("available_rooms", T.LongType()),
        T.StructField("occupancy_rate", RATE),
    ]
)


def stream_monthly_revenue(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    hotel_keys: DataFrame,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``gold.monthly_revenue`` equal to the monthly revenue of all raw rows read so far."""
    merge = SilverMerge(warehouse, "bookings", rules, deferred=True)
    revenue = MonthlyRevenueMerge(warehouse)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        commits = warehouse.read_appended("state", "monthly_revenue_commits", COMMITS).orderBy(F.col("batch_id").desc())
        last = commits.first()
        if last is not None and last.batch_id >= batch_id:
            return
        silver_v = None if last is None else last.silver_version
        revenue_v = None if last is None else last.revenue_version
        # Start from the state of the last committed batch, whatever a failed attempt left.
        base_revenue = warehouse.read_version("gold", "monthly_revenue", revenue_v, GOLD["monthly_revenue"])
        before, after = merge.merge_changes(batch, hotel_keys, silver_v or 0)
        revenue.apply(before, after, base_revenue)
        warehouse.append(
            spark.createDataFrame(
                [(batch_id, warehouse.current_version("merged", "bookings"), warehouse.current_version("gold", "monthly_revenue"))],
                COMMITS,
            ),
            "state",
            "monthly_revenue_commits",
        )

    return _start(raw_booking_stream(spark, source, max_files), on_batch, checkpoint, available_now)


def raw_inventory_stream(spark: SparkSession, source: str, max_files: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(BRONZE["room_inventory_raw"])
        .option("maxFilesPerTrigger", max_files)
        .parquet(source)
    )


def stream_hotel_daily_occupancy(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    hotel_keys: DataFrame,
    checkpoint: str,
    rules: Rules = DEFAULT_RULES,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``gold.hotel_daily_occupancy`` current as inventory rows stream in."""
    rows = normalize(raw_inventory_stream(spark, source, max_files), ROOM_INVENTORY, rules)
    valid = rows.where(all_true(ROOM_INVENTORY.keep(rules))).join(hotel_keys, "hotel_id", "left_semi")
    daily = valid.groupBy("hotel_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("occupied_rooms").cast("bigint").alias("occupied_rooms"),
        F.sum("available_rooms").cast("bigint").alias("available_rooms"),
    )

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        fresh = updates.select(
            "hotel_id",
            "date",
            "rows",
            "occupied_rooms",
            "available_rooms",
            count_ratio("occupied_rooms", "available_rooms", 4, RATE).alias("occupancy_rate"),
        )
        # The state is updated whenever the batch is computed, so compute it once.
        fresh = fresh.persist()
        try:
            _daily(warehouse).update(fresh, lambda old, new: old.join(new, ["hotel_id", "date"], "left_anti").unionByName(new))
        finally:
            fresh.unpersist()

    writer = daily.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def hotel_daily_occupancy_table(warehouse: Warehouse) -> DataFrame:
    return _daily(warehouse).read()


def _daily(warehouse: Warehouse) -> BucketedTable:
    return BucketedTable(warehouse, "gold", "hotel_daily_occupancy", DAILY, ["hotel_id", "date"])
