"""Small daily summaries of prices that add up to any range of dates, so that bookings aren't read again.

A day's summary of a room type holds the number of bookings in each price class and a sketch of its hotels. Price classes
have ends that differ by 4%, so a quantile read from them is within 2% of the exact one, however many days are added up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WIDTH = math.log(1.04)
HOTEL_SKETCH_BITS = 14  # a standard error below 1%, from at most 16 kB a day and room type


def daily_price_sketches(bookings: DataFrame) -> DataFrame:
    """Per check-in date and room type: prices (bookings by price class) and hotels (a sketch of distinct ids).

    Price class 0 holds prices of 0 or less.
    """
    price = F.col("room_price_per_night").cast("double")
    price_class = F.when(price > 0, F.ceil(F.log(price) / _WIDTH) + 1000).otherwise(0).cast("int")
    day = ["checkin_date", "room_type"]
    classes = bookings.groupBy(*day, price_class.alias("class")).agg(F.count("*").alias("n"))
    # The number of price classes is bounded, so a day's list is short.
    prices = classes.groupBy(*day).agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("prices"))
    return prices.join(bookings.groupBy(*day).agg(F.hll_sketch_agg("hotel_id", HOTEL_SKETCH_BITS).alias("hotels")), day)


def price_levels(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per range and room type: bookings, approx_hotels, p50_price and p90_price, from stored summaries alone.

    ``ranges`` has checkin_date and end_date: the range named end_date includes that date.
    """
    within = sketches.join(ranges, "checkin_date")
    of = ["end_date", "room_type"]
    hotels = within.groupBy(*of).agg(F.hll_sketch_estimate(F.hll_union_agg("hotels")).cast("double").alias("approx_hotels"))
    classes = within.select(*of, F.explode("prices").alias("class", "n")).groupBy(*of, "class").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*of)
    running = classes.select(*of, "class", F.sum("n").over(group.orderBy("class")).alias("up_to"), F.sum("n").over(group).alias("bookings"))
    middle = F.when(F.col("class") > 0, F.exp((F.col("class") - 1000.5) * _WIDTH)).otherwise(0.0)
    levels = [F.min(F.when(F.col("up_to") >= q * F.col("bookings"), middle)).alias(name) for q, name in ((0.5, "p50_price"), (0.9, "p90_price"))]
    return running.groupBy(*of, "bookings").agg(*levels).join(hotels, of).select(*of, "bookings", "approx_hotels", "p50_price", "p90_price")


def trailing(sketches: DataFrame, start, end, days: int = 28) -> DataFrame:
    """For each date from ``start`` to ``end`` the range of so many days that it ends, as :func:`price_levels` takes them."""
    dates = sketches.select("checkin_date").distinct()
    ends = F.explode(F.sequence("checkin_date", F.date_add("checkin_date", days - 1))).alias("end_date")
    return dates.select("checkin_date", ends).where(F.col("end_date").between(F.lit(start), F.lit(end)))
