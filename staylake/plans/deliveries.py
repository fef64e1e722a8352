"""Raw bookings kept by delivery, so that a faulty one can be taken back.

A delivery holds the bookings made or amended in one calendar month; rows without a booking_date are one more. Taking
it back chooses the rows of its bookings anew from all other deliveries, and judges their payments again. The
delivery's own rows leave bronze last: if a withdrawal stops before that, it is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions import require_key, trim_spaces
from staylake.plans import gold
from staylake.plans.incremental import SilverMerge
from staylake.schemas import BRONZE
from staylake.session import stored
from staylake.sources.audit_tables import RunLog, utc_now
from staylake.sources.warehouse import Warehouse

LAYER = "bronze_bookings"  # one table for each delivery
UNDATED = "undated"


class BookingDeliveries:
    def __init__(self, warehouse: Warehouse, hotels: DataFrame, rules: Rules = DEFAULT_RULES, buckets: int = 32):
        self.wh, self.hotels = warehouse, hotels.select("hotel_id")
        self.bookings = SilverMerge(warehouse, "bookings", rules, buckets, spread=True)
        self.payments = SilverMerge(warehouse, "payments", rules, buckets, spread=True)

    def bronze(self, without: str | None = None) -> DataFrame:
        """The raw bookings of all deliveries, or of all but one."""
        paths = [self.wh.current_version_path(LAYER, name) for name in self.wh.tables(LAYER) if name != without]
        schema = BRONZE["bookings_raw"]
        paths = [p for p in paths if p]
        return self.wh.spark.read.schema(schema).parquet(*paths) if paths else self.wh.spark.createDataFrame([], schema)

    def load(self, bookings_raw: DataFrame, payments_raw: DataFrame | None = None) -> None:
        """Load whole deliveries, each in place of its earlier rows, if any, and payments that came with them."""
        month = F.coalesce(F.date_format("booking_date", "yyyy-MM"), F.lit(UNDATED))
        for (name,) in bookings_raw.select(month.alias("name")).distinct().collect():  # one for each calendar month
            self.wh.replace(bookings_raw.where(month == name), LAYER, name)
        self.bookings.merge(bookings_raw, self.hotels)
        none = self.wh.spark.createDataFrame([], BRONZE["payments_raw"])
        self._follow(self._keys(bookings_raw), none if payments_raw is None else payments_raw)

    def withdraw(self, delivery: dt.date | None, run_id: str) -> None:
        """Take back the delivery of a month (any day of it), or that of rows without a date. One that never came changes nothing."""
        name, started = UNDATED if delivery is None else f"{delivery:%Y-%m}", utc_now()
        rows = self.wh.read(LAYER, name, BRONZE["bookings_raw"])
        count = rows.count()
        if count:
            keys = self._keys(rows)
            self.bookings.rank_again(keys, self.bronze(without=name), self.hotels)
            self._follow(keys, self.wh.spark.createDataFrame([], BRONZE["payments_raw"]))
            self.wh.declare(LAYER, name, BRONZE["bookings_raw"])
        RunLog(self.wh).log(run_id, "withdraw_delivery", f"bookings_raw/{name}", "success", started, row_count=count)

    def _keys(self, bookings_raw: DataFrame) -> DataFrame:
        ids = bookings_raw.select(trim_spaces("booking_id").alias("booking_id")).where(require_key("booking_id"))
        return stored(ids.distinct(), "delivered-bookings")

    def _follow(self, changed: DataFrame, payments_raw: DataFrame) -> None:
        """Bring payments and monthly revenue up to date after some bookings changed."""
        self.payments.merge(payments_raw, self.bookings.silver(), changed)
        self.wh.replace(gold.monthly_revenue(self.bookings.silver()), "gold", "monthly_revenue")
