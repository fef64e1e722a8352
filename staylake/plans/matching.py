"""Matching payments without a known booking to bookings that are still open."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import trim_spaces
from staylake.operators.joins import find_orphans
from staylake.plans.entities import PAYMENTS
from staylake.plans.silver import clean
from staylake.session import stored

PERCENT, DAYS = 1, 7
# Amounts lie in buckets whose ends differ by 30%; what is within 1% of an amount lies less than REACH buckets from it.
_WIDTH, _REACH = math.log(1.3), 0.05


def _amount_bucket(shift: float = 0.0) -> Column:
    return F.floor(F.log(F.col("amount").cast("double")) / _WIDTH + shift).cast("int")


def _best(rows: DataFrame, among: DataFrame, balance: str) -> DataFrame:
    """For each id of ``rows`` the best partner in ``among``: id, amount, partner (with id, amount, days). ``balance`` names the amount that is owed.

    Both have day, amount, days and id, and partners have the same day; ``among`` has each amount once a day. So the best
    one on a day is next to the row in the order of amounts, and no pairs have to be made of all that are possible.
    """
    near = among.select("day", F.explode(F.array_distinct(F.array(_amount_bucket(-_REACH), _amount_bucket(_REACH)))).alias("bucket"), "amount", F.struct("amount", "days", "id").alias("partner"))
    both = rows.select("day", _amount_bucket().alias("bucket"), "amount", "days", "id").unionByName(near, allowMissingColumns=True)
    group = Window.partitionBy("day", "bucket")
    # Of equal amounts the possible partners come first in either order.
    up, down = (group.orderBy(amount, F.col("partner").isNull()) for amount in (F.asc("amount"), F.desc("amount")))
    sides = [F.last("partner", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for w, c in ((up, "below"), (down, "above"))]
    found = both.select("*", *sides).where("partner IS NULL").select("id", "amount", "days", F.explode(F.array("below", "above")).alias("partner"))
    gap, days = F.abs(F.col("amount") - F.col("partner.amount")), F.col("days") + F.col("partner.days")
    possible = found.where(F.col("partner").isNotNull() & (gap * 100 <= F.col(balance) * PERCENT))
    return possible.groupBy("id", "amount").agg(F.min(F.struct(gap, F.abs(days), "partner.id", "partner.amount", days.alias("days"))).alias("partner"))


def orphan_payment_matches(payments_raw: DataFrame, bookings_raw: DataFrame, bookings: DataFrame, balances: DataFrame) -> DataFrame:
    """The open booking that a paid payment with an unknown booking id probably belongs to.

    The amount may differ from the balance by 1% and the payment_date from the booking_date by 7 days. Nearer amounts are better,
    then nearer days, then smaller ids. A payment and a booking match if each is the other's best.

    Of payments equal in amount and date only the one with the smallest id can be anyone's best, and likewise of
    bookings, so only these are compared: an amount that thousands share makes no more pairs than a rare one.
    """
    valid = clean(payments_raw, replace(PAYMENTS, parent=None)).where("payment_status = 'Paid' AND payment_date IS NOT NULL AND paid_amount > 0")
    ids = bookings_raw.select(trim_spaces("booking_id").alias("booking_id")).distinct()
    paid = find_orphans(valid, ids, valid["booking_id"], "booking_id").groupBy("paid_amount", "payment_date").agg(F.min("payment_id").alias("payment_id"))
    open_ = balances.where("balance > 0").select("booking_id", "balance").join(bookings.select("booking_id", "booking_date"), "booking_id")
    owed = open_.where("booking_date IS NOT NULL").groupBy("balance", "booking_date").agg(F.min("booking_id").alias("booking_id"))

    paid, owed = stored(paid, "unassigned-payments"), stored(owed, "open-bookings")
    # A payment takes part on every day on which its booking may have been made; days: from that day to its own.
    days = F.explode(F.array(*map(F.lit, range(-DAYS, DAYS + 1)))).alias("days")
    amount = F.col("paid_amount").cast("decimal(28,2)").alias("amount")
    payments = paid.select("*", days).select(F.date_sub("payment_date", F.col("days")).alias("day"), amount, "days", F.col("payment_id").alias("id"))
    open_bookings = owed.select(F.col("booking_date").alias("day"), F.col("balance").cast("decimal(28,2)").alias("amount"), F.lit(0).alias("days"), F.col("booking_id").alias("id"))
    first = payments.groupBy("day", "amount").agg(F.min(F.struct(F.abs("days"), "id", "days")).alias("first")).select("day", "amount", "first.days", "first.id")

    of_payment = _best(payments, open_bookings, "partner.amount").select(
        F.col("id").alias("payment_id"), F.col("partner.id").alias("booking_id"), F.col("amount").cast("decimal(18,2)").alias("paid_amount"),
        F.col("partner.amount").alias("balance"), (F.col("amount") - F.col("partner.amount")).cast("decimal(28,2)").alias("amount_gap"), F.col("partner.days").alias("days_gap"),
    )
    of_booking = _best(open_bookings, first, "amount").select(F.col("partner.id").alias("payment_id"), F.col("id").alias("booking_id"))
    return of_payment.join(of_booking, ["payment_id", "booking_id"], "left_semi")
