"""How bookings and revenue came to be what they are: past states, changes between versions, and cancellations over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions import all_true, exact_ratio, month_start, require_key, widen_int
from staylake.operators.joins import enforce_foreign_key
from staylake.plans.entities import BOOKINGS
from staylake.plans.gold import CANCELLED, CONFIRMED
from staylake.plans.silver import normalize
from staylake.schemas import MONEY, MONEY_SUM, SILVER
from staylake.sources.warehouse import BUCKET, Warehouse


def revenue_as_known(bookings_raw: DataFrame, hotels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly revenue as it stood on every day on which a booking was made or amended.

    A version of a booking adds its amounts on its booking_date and takes them back on that of the next version, so
    running sums over days replace a rebuild for each. A version without a date was always known. Columns:
    known_on and those of monthly revenue, one row per day and month with a booking.
    """
    days = bookings_raw.agg(F.min("booking_date").alias("first_day"), F.max("booking_date").alias("last_day"))
    rows = normalize(bookings_raw, BOOKINGS, rules).where(require_key("booking_id"))
    # Of the versions of one day, that which silver would choose; ties are broken as it breaks them.
    others = [F.col(c).asc_nulls_last() for c in BOOKINGS.columns if c not in ("booking_id", "booking_date")]
    of_day = Window.partitionBy("booking_id", "booking_date").orderBy(*others)
    in_order = Window.partitionBy("booking_id").orderBy(F.col("booking_date").asc_nulls_first())
    versions = rows.withColumn("n", F.row_number().over(of_day)).where("n = 1").withColumn("until", F.lead("booking_date").over(in_order))
    valid = enforce_foreign_key(versions.where(all_true(BOOKINGS.keep(rules))), hotels, "hotel_id")

    def moved(day: Column | str, sign: int) -> DataFrame:
        confirmed, cancelled = (F.when(F.col("booking_status") == s, sign).otherwise(0) for s in (CONFIRMED, CANCELLED))
        return valid.groupBy(F.col(day).alias("day"), month_start("checkin_date").alias("month")).agg(
            F.sum(confirmed).alias("confirmed_bookings"), F.sum(cancelled).alias("cancelled_bookings"),
            (F.count("*") * sign).alias("total_bookings"), F.sum(confirmed * F.col("total_amount")).cast(MONEY_SUM).alias("total_revenue"),
        )

    sums = ["confirmed_bookings", "cancelled_bookings", "total_bookings", "total_revenue"]
    # From here on there is at most one row for each day and month. One row of first and last day goes with them.
    moves = moved("booking_date", 1).unionByName(moved("until", -1).where("day IS NOT NULL")).join(F.broadcast(days))
    moves = moves.groupBy(F.coalesce("day", "first_day").alias("day"), "month", "last_day").agg(*(F.sum(c).alias(c) for c in sums))
    month = Window.partitionBy("month").orderBy("day")
    stood = moves.select(
        "month", "day", F.coalesce(F.date_sub(F.lead("day").over(month), 1), "last_day").alias("to"), *(F.sum(c).over(month).alias(c) for c in sums)
    )
    known = bookings_raw.select(F.col("booking_date").alias("known_on")).where("known_on IS NOT NULL").distinct()
    daily = stood.where("total_bookings > 0").withColumn("known_on", F.explode(F.sequence("day", "to"))).join(known, "known_on", "left_semi")
    revenue = F.when(F.col("confirmed_bookings") > 0, F.col("total_revenue")).cast(MONEY_SUM)
    return daily.withColumn("total_revenue", revenue).select(
        "known_on", "month", *sums, exact_ratio(F.col("total_revenue"), widen_int("confirmed_bookings"), 2, MONEY).alias("adr")
    )


def cancellation_timing(bookings: DataFrame, bookings_raw: DataFrame) -> DataFrame:
    """Per booking channel, the share of bookings still standing so many days after they were made.

    A booking that isn't cancelled by its check-in, or by the last day known, counts as open until then, not as kept for
    good: it leaves the bookings at risk without counting as cancelled. One row per channel and day with a cancellation:
    booking_channel, day, cancelled, at_risk, still_booked.
    """
    versions = normalize(bookings_raw, BOOKINGS).where(require_key("booking_id") & F.col("booking_date").isNotNull())
    dated = versions.groupBy("booking_id").agg(
        F.min("booking_date").alias("booked_on"), F.min(F.when(F.col("booking_status") == CANCELLED, F.col("booking_date"))).alias("cancelled_on")
    )
    last = bookings_raw.agg(F.max("booking_date").alias("last_day"))
    end = F.least("cancelled_on", "checkin_date", "last_day")
    followed = (
        bookings.select("booking_id", "booking_channel", "checkin_date")
        .join(dated, "booking_id")
        .join(F.broadcast(last))  # one row
        .where("checkin_date >= booked_on AND (cancelled_on IS NULL OR cancelled_on > booked_on)")
        .select("booking_channel", F.datediff(end, "booked_on").alias("day"), F.coalesce(end == F.col("cancelled_on"), F.lit(False)).alias("gone"))
    )
    by_day = followed.groupBy("booking_channel", "day").agg(F.count_if("gone").alias("cancelled"), F.count("*").alias("ended"))
    channel = Window.partitionBy("booking_channel")
    at_risk = by_day.withColumn("at_risk", F.sum("ended").over(channel.orderBy(F.desc("day")))).where("cancelled > 0")
    stands = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(channel.orderBy("day"))
    return at_risk.select("booking_channel", "day", "cancelled", "at_risk", stands.alias("still_booked"))


# Differences between stored versions ------------------------------------------------------------
class BookingVersions:
    """Stored versions of silver bookings that are compared by hashes first.

    Rows lie in buckets by booking, and every version has a small table with one hash for each bucket, and one
    for each of its parts. Only parts whose hashes differ are read and compared row by row.
    """

    LAYER, TABLE, HASHES = "versions", "bookings", "booking_hashes"
    PARTS = 64

    def __init__(self, warehouse: Warehouse, buckets: int = 32):
        self.wh, self.buckets = warehouse, buckets

    def _place(self) -> list[Column]:
        """The bucket and the part in it."""
        place = F.pmod(F.xxhash64("booking_id"), F.lit(self.buckets * self.PARTS))
        return [F.floor(place / self.PARTS).cast("int").alias(BUCKET), (place % self.PARTS).cast("int").alias("part")]

    def store(self, bookings: DataFrame) -> int:
        """Store a version; returns its number."""
        placed = bookings.select("*", *self._place())
        self.wh.replace(placed.repartition(BUCKET, "part").sortWithinPartitions(BUCKET, "part"), self.LAYER, self.TABLE, [BUCKET])
        version = self.wh.current_version(self.LAYER, self.TABLE)
        # A sum of hashes doesn't depend on the order of rows; two seeds make 128 bits.
        sums = [F.sum(F.xxhash64(F.lit(seed), *SILVER["bookings"].names).cast("decimal(38,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
        self.wh.replace(self.read(version).groupBy(BUCKET, "part").agg(*sums), self.LAYER, f"{self.HASHES}_{version}")
        return version

    def read(self, version: int) -> DataFrame:
        placed = T.StructType([*SILVER["bookings"], T.StructField("part", T.IntegerType()), T.StructField(BUCKET, T.IntegerType())])
        return self.wh.read_version(self.LAYER, self.TABLE, version, placed)

    def differing_parts(self, old: int, new: int) -> DataFrame:
        """The buckets and parts in which two versions differ."""
        sides = [self.wh.read(self.LAYER, f"{self.HASHES}_{v}").select(BUCKET, "part", F.struct("hash_1", "hash_2").alias(s)) for v, s in ((old, "a"), (new, "b"))]
        return sides[0].join(sides[1], [BUCKET, "part"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(BUCKET, "part")

    def difference(self, old: int, new: int) -> DataFrame:
        """The bookings that two versions don't have alike, with what each counts for in monthly revenue.

        Columns: booking_id, change (added, removed or changed), old_month, new_month, old_revenue, new_revenue.
        """
        parts = self.differing_parts(old, new)
        buckets = [b for (b,) in parts.select(BUCKET).distinct().collect()]  # at most ``buckets``

        def side(version: int, name: str) -> DataFrame:
            rows = self.read(version).where(F.col(BUCKET).isin(buckets)).join(parts, [BUCKET, "part"], "left_semi")
            revenue = F.when(F.col("booking_status") == CONFIRMED, F.col("total_amount")).otherwise(F.lit(0)).cast(MONEY)
            whole = F.struct(*SILVER["bookings"].names)
            return rows.select("booking_id", whole.alias(name), month_start("checkin_date").alias(f"{name}_month"), revenue.alias(f"{name}_revenue"))

        both = side(old, "old").join(side(new, "new"), "booking_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        return both.select("booking_id", change.alias("change"), "old_month", "new_month", "old_revenue", "new_revenue")
