"""Data-quality reports over the raw tables and their silver results.

Raw ids are compared after trimming spaces; NULL and blank ids are never keys. Every report is
a grouped aggregate with partial aggregation, so a key holding a large share of the rows (for
example a NULL id) costs one partial row per input partition, never one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions import all_true, any_true, missing_key, month_start, require_key, trim_spaces
from staylake.operators.aggregates import filtered_count
from staylake.operators.joins import find_orphans
from staylake.plans.entities import ENTITIES
from staylake.schemas import BRONZE

# The id column of each raw table, as used by the key reports.
RAW_KEYS = {
    "hotels_raw": "hotel_id",
    "room_types_raw": "room_type_id",
    "bookings_raw": "booking_id",
    "payments_raw": "payment_id",
    "room_inventory_raw": "hotel_id",
}

# Child table, its parent key column and the silver parent whose keys it must match.
RELATIONSHIPS = (
    ("room_types_raw", "hotel_id", "hotels"),
    ("bookings_raw", "hotel_id", "hotels"),
    ("payments_raw", "booking_id", "bookings"),
    ("room_inventory_raw", "hotel_id", "hotels"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_report(raw: dict[str, DataFrame], silver: dict[str, DataFrame]) -> DataFrame:
    """Raw child rows whose trimmed parent key is NULL or absent from the silver parent."""
    rows = []
    for child, fk, parent in RELATIONSHIPS:
        df = raw[child]
        orphans = find_orphans(df, silver[parent], trim_spaces(df[fk]), ENTITIES[parent].key)
        rows.append(
            orphans.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
                F.lit(child).alias("source_table"), F.lit(parent).alias("parent_table"), "orphan_rows"
            )
        )
    return _union(rows)


def duplicate_key_report(raw: dict[str, DataFrame], tables=("hotels_raw", "room_types_raw", "bookings_raw", "payments_raw")) -> DataFrame:
    """Ids on two or more raw rows, with their row count and count of distinct raw rows.

    Two aggregations: first per (id, full raw row), which collapses exact repeats map-side,
    then per id. Distinct rows compare every column untrimmed, NULLs equal.
    """
    out = []
    for table in tables:
        key = RAW_KEYS[table]
        cols = BRONZE[table].fieldNames()
        df = raw[table].where(require_key(key))
        versions = df.groupBy(trim_spaces(key).alias("key_value"), *cols).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy("key_value").agg(
            F.sum("n").cast("bigint").alias("raw_rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
        )
        out.append(per_key.where(F.col("raw_rows") >= 2).select(F.lit(table).alias("source_table"), "*"))
    return _union(out)


def data_quality_scorecard(raw: dict[str, DataFrame], silver: dict[str, DataFrame], rejects: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows in, silver rows, quarantined rows of one run and rows without a key."""
    out = []
    for name, entity in ENTITIES.items():
        table = entity.raw
        key = RAW_KEYS[table]
        raw_counts = raw[table].agg(
            F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
            filtered_count(missing_key(key)).cast("bigint").alias("null_key_rows"),
        )
        silver_rows = silver[name].agg(F.count(F.lit(1)).cast("bigint").alias("silver_rows"))
        rejected_rows = rejects[name].agg(F.count(F.lit(1)).cast("bigint").alias("rejected_rows"))
        out.append(
            raw_counts.select(
                F.lit(table).alias("source_table"),
                "raw_rows",
                silver_rows.scalar().alias("silver_rows"),
                rejected_rows.scalar().alias("rejected_rows"),
                "null_key_rows",
            )
        )
    return _union(out)


def amended_bookings(bookings: DataFrame, bookings_raw: DataFrame) -> DataFrame:
    """Per check-in month: silver bookings, those that arrived in 2+ distinct raw versions, and
    how many of those ended cancelled."""
    cols = BRONZE["bookings_raw"].fieldNames()
    raw = bookings_raw.where(require_key("booking_id"))
    versions = raw.groupBy(trim_spaces("booking_id").alias("booking_id"), *[F.col(c).alias(f"_{c}") for c in cols]).agg(
        F.count(F.lit(1)).alias("n")
    )
    amended = versions.groupBy("booking_id").agg(F.count(F.lit(1)).alias("versions")).where(F.col("versions") >= 2)
    flagged = bookings.join(amended.select("booking_id", F.lit(True).alias("amended")), "booking_id", "left")
    is_amended = F.col("amended").isNotNull()
    return flagged.groupBy(month_start("checkin_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        filtered_count(is_amended).cast("bigint").alias("amended"),
        filtered_count(is_amended & (F.col("booking_status") == "Cancelled")).cast("bigint").alias("amended_cancelled"),
    )


def parse_quarantined_bookings(quarantine_rows: DataFrame) -> DataFrame:
    """Booking quarantine payloads parsed back into typed raw booking rows, values untouched."""
    schema = BRONZE["bookings_raw"]
    parsed = quarantine_rows.where(F.col("source_table") == "bronze.bookings_raw").select(
        F.from_json("row_data", schema).alias("r")
    )
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in schema.fieldNames()])


# Approximate statistics --------------------------------------------------------------------
def approx_distinct_raw_keys(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per raw table: exact rows and a HyperLogLog++ estimate of distinct trimmed ids.

    With ``rsd`` = 1% the estimate's standard error is 1%, well inside a 5% tolerance; the sketch
    is a few kilobytes per partition regardless of table size.
    """
    out = []
    for table, key in RAW_KEYS.items():
        df = raw[table]
        kv = F.when(require_key(key), trim_spaces(key))
        out.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
                F.approx_count_distinct(kv, rsd).cast("double").alias("approx_distinct"),
            ).select(F.lit(table).alias("source_table"), "raw_rows", "approx_distinct")
        )
    return _union(out)


def approx_price_quantiles(bookings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile nightly price per check-in month and room type.

    ``percentile_approx`` keeps a mergeable quantile summary per group and partition; with
    ``accuracy`` = 10,000 the rank error is at most n/10,000.
    """
    q = F.percentile_approx(F.col("room_price_per_night").cast("double"), [0.5, 0.9], accuracy)
    return (
        bookings.groupBy(month_start("checkin_date").alias("month"), "room_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bookings"), q.alias("q"))
        .select("month", "room_type", "bookings", F.col("q")[0].alias("p50_price"), F.col("q")[1].alias("p90_price"))
    )


def approx_occupancy_quantiles(inventory: DataFrame, hotels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of daily occupancy ratios per hotel city and month."""
    ratio = F.col("occupied_rooms").cast("double") / F.col("available_rooms").cast("double")
    rows = inventory.join(hotels.select("hotel_id", "city"), "hotel_id").select(
        "city", month_start("date").alias("month"), ratio.alias("ratio")
    )
    q = F.percentile_approx("ratio", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("city", "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("days"), q.alias("q"))
        .select("city", "month", "days", F.col("q")[0].alias("p50_occupancy"), F.col("q")[1].alias("p90_occupancy"))
    )


def approx_heavy_hotels(bookings_raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hotels carrying at least ``min_share`` of all raw booking rows.

    Counts per hotel are exact (a grouped count with map-side partial aggregation); the total is
    an uncorrelated scalar subquery, evaluated once, not a join.
    """
    total = bookings_raw.agg(F.count(F.lit(1)).alias("n")).scalar()
    key = F.when(require_key("hotel_id"), trim_spaces("hotel_id"))
    counts = (
        bookings_raw.select(key.alias("hotel_id"))
        .where(F.col("hotel_id").isNotNull())
        .groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.where(F.col("rows") >= F.lit(min_share) * total).select(
        "hotel_id", F.col("rows").cast("double").alias("approx_rows")
    )


def reject_rule_breakdown(judged: dict[str, tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """Per raw table and column: rows that a reject test of the column catches, and those that no other does.

    ``judged`` has, by entity, raw rows and their tests by column. Each row yields the list of its failed
    columns, so a table is read once.
    """
    tables = []
    for name, (rows, tests) in judged.items():
        failed = F.array_compact(F.array(*(F.when(test, F.lit(column)) for column, test in tests.items())))
        tables.append(rows.select(F.lit(ENTITIES[name].raw).alias("source_table"), failed.alias("failed")))
    columns = _union(tables).select("source_table", F.explode("failed").alias("failed_column"), (F.size("failed") == 1).alias("alone"))
    return columns.groupBy("source_table", "failed_column").agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.count_if("alone").alias("only_this_column")
    )


def silent_losses(judged: dict[str, tuple[DataFrame, dict[str, Column]]], silver: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw ids that reach neither silver nor the quarantine, with their raw rows.

    An id is lost when silver has no row for it and no raw row of it is rejected. Inventory has no id of its
    own, so its rows are judged one by one and the lost ones counted per hotel. Rows are counted per id before
    silver is looked up.
    """
    tables = []
    for name, (rows, tests) in judged.items():
        entity = ENTITIES[name]
        key = entity.key or entity.fk
        usable = rows.where(require_key(key))
        caught = F.coalesce(any_true(tests.values()), F.lit(False))
        if entity.key is None:
            # Its parent was found, or the row would have been caught, so only the keep rules are left to fail.
            kept = F.coalesce(all_true(entity.keep(rules)), F.lit(False))
            lost = usable.where(~caught & ~kept).groupBy(trim_spaces(key).alias("key_value")).agg(F.count(F.lit(1)).alias("raw_rows"))
        else:
            counts = usable.groupBy(trim_spaces(key).alias("key_value")).agg(F.count(F.lit(1)).alias("raw_rows"), F.max(caught).alias("caught"))
            stored = silver[name].select(F.col(key).alias("key_value"))
            lost = counts.where(~F.col("caught")).join(stored, "key_value", "left_anti")
        tables.append(lost.select(F.lit(entity.raw).alias("source_table"), "key_value", "raw_rows"))
    return _union(tables)
