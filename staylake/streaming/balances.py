"""Payment balances kept current while bookings and payments both stream in, in any order.

Both sources feed one query, so one checkpoint says how far each was read. Nothing waits in a stream-stream join, which
would need a time limit: what arrived is stored, and either side finds the other there, however late it comes.

* Bookings and payments are merged into their silver tables, payments without a look at their booking.
* The sums of payments per booking move by the difference that a batch makes, whether the booking has come or not.
  They are kept in the table of balances, which therefore also has a row for each booking that only payments name.
* Balances are rewritten for the buckets of bookings that either side touched. Bookings have the same buckets, so
  these are read and nothing else.

A batch ends with a commit of the versions it left. If it stops before that, it is run again from the versions of the last commit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from staylake.config import DEFAULT_RULES, Rules
from staylake.plans.incremental import VALID, SilverMerge
from staylake.plans.reports import payment_sums
from staylake.schemas import BRONZE, MONEY, MONEY_SUM
from staylake.session import stored
from staylake.sources.buckets import BucketedTable
from staylake.sources.warehouse import BUCKET, Warehouse
from staylake.streaming.silver import _start

COMMITS = T.StructType([T.StructField(c, T.LongType()) for c in ("batch_id", "bookings", "payments", "balances")])
COMMIT_TABLE = "payment_balance_versions"
SUMS = {"payment_count": "payment_count", "paid": "paid_amount", "refunded": "refunded_amount"}
BALANCES = T.StructType(
    [T.StructField("booking_id", T.StringType()), T.StructField("booking_status", T.StringType()), T.StructField("total_amount", MONEY)]
    + [T.StructField("payment_count", T.LongType())]
    + [T.StructField(c, MONEY_SUM) for c in ("paid_amount", "refunded_amount", "balance")]
    + [T.StructField(VALID, T.BooleanType())]
)


def _typed(value: Column, column: str) -> Column:
    return value.cast(BALANCES[column].dataType).alias(column)


class PaymentBalances:
    def __init__(self, warehouse: Warehouse, rules: Rules = DEFAULT_RULES, buckets: int = 32):
        self.wh = warehouse
        self.bookings = SilverMerge(warehouse, "bookings", rules, buckets)
        self.payments = SilverMerge(warehouse, "payments", rules, buckets, check_parent=False)
        # Bookings that are not valid (any more) or haven't come yet have a row too. It holds the sums of their payments.
        self.balances = BucketedTable(warehouse, "gold", "payment_balance", BALANCES, ["booking_id"], buckets)

    def table(self) -> DataFrame:
        """The balance of every booking over the rows read so far."""
        return self.balances.read().where(VALID).drop(VALID)

    def merge(self, bookings_raw: DataFrame, payments_raw: DataFrame, hotel_keys: DataFrame, batch_id: int) -> None:
        """Bring the balances up to date with one batch; a batch that was committed before changes nothing."""
        commits = self.wh.read_appended("state", COMMIT_TABLE, COMMITS)
        last = commits.orderBy(F.desc("batch_id")).first() or Row(*COMMITS.names)(-1, 0, 0, 0)
        if last.batch_id >= batch_id:
            return
        self.bookings.merge(bookings_raw, hotel_keys)
        self.payments.merge(payments_raw)

        changed = self.bookings.candidates.read(self.bookings.candidates.changed_since(last.bookings))
        # Of a booking's rows, the one with the highest "source" says what it is now: 2 just merged, 1 stored, 0 payments only.
        booking = ["booking_status", "total_amount", VALID]
        bookings = changed.select("booking_id", F.lit(2).alias("source"), *booking, *(_typed(F.lit(0), c) for c in SUMS.values()))
        unknown = (F.lit(None).cast(BALANCES[c].dataType).alias(c) for c in booking)
        payments = self._moved_sums(last.payments).select("booking_id", F.lit(0).alias("source"), *unknown, *SUMS.values())

        def combine(old: DataFrame, new: DataFrame) -> DataFrame:
            stored_rows = old.select("booking_id", F.lit(1).alias("source"), *booking, *SUMS.values())
            rows = self.balances.placed(stored_rows.unionByName(new)).groupBy(BUCKET, "booking_id").agg(
                F.max(F.struct("source", *booking)).alias("now"), *(_typed(F.sum(c), c) for c in SUMS.values())
            )
            balance = F.col("now.total_amount") - F.col("paid_amount") + F.col("refunded_amount")
            return rows.select(
                BUCKET, "booking_id", "now.booking_status", "now.total_amount", *SUMS.values(), _typed(balance, "balance"),
                F.coalesce(f"now.{VALID}", F.lit(False)).alias(VALID),
            )

        self.balances.update(bookings.unionByName(payments), combine, last.balances)
        done = (batch_id, self.bookings.version(), self.payments.version(), self.balances.version())
        self.wh.append(self.wh.spark.createDataFrame([done], COMMITS), "state", COMMIT_TABLE)

    def _moved_sums(self, version: int) -> DataFrame:
        """What to add to the sums of each booking whose payments changed since a version."""
        touched = self.payments.candidates.changed_since(version)
        then, now = (
            payment_sums(self.payments.silver(touched, v).where("booking_id <> ''")).select(
                "booking_id", *(_typed(F.coalesce(c, F.lit(0)) * sign, name) for c, name in SUMS.items())
            )
            for v, sign in ((version, -1), (None, 1))
        )
        moved = then.unionByName(now).groupBy("booking_id").agg(*(_typed(F.sum(c), c) for c in SUMS.values()))
        return stored(moved.where(" or ".join(f"{c} <> 0" for c in SUMS.values())), "moved-payment-sums")

    def start(
        self, bookings: str, payments: str, hotel_keys: DataFrame, checkpoint: str, max_files: int = 1, available_now: bool = True
    ) -> StreamingQuery:
        """Read both folders of raw Parquet files as they fill. ``hotel_keys``: the hotel_id column of silver hotels."""
        spark: SparkSession = self.wh.spark
        tables = {"bookings_raw": bookings, "payments_raw": payments}

        def arriving(table: str) -> DataFrame:
            rows = spark.readStream.schema(BRONZE[table]).option("maxFilesPerTrigger", max_files).parquet(tables[table])
            return rows.select(*((F.struct(*BRONZE[t].names) if t == table else F.lit(None).cast(BRONZE[t])).alias(t) for t in tables))

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            rows = [batch.where(F.col(t).isNotNull()).select(f"{t}.*") for t in tables]
            self.merge(*rows, hotel_keys, batch_id)

        return _start(arriving("bookings_raw").unionByName(arriving("payments_raw")), on_batch, checkpoint, available_now)
