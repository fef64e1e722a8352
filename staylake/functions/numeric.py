"""Exact arithmetic for KPIs.

Ratios are computed on decimals and rounded half away from zero (``round``, not ``bround``).
Integer operands are widened to ``decimal(20,0)`` first: an integer ``/`` would give a double.
Spark rounds a decimal quotient to its result scale before ``round`` sees it; for the operand
sizes used here that scale is at least 12, which cannot move a value across a rounding half as
long as a denominator stays below 10^10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_INT = T.DecimalType(20, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end: Column | str, start: Column | str) -> Column:
    """``end - start`` in whole days, as an int."""
    return F.datediff(_col(end), _col(start))


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when ``b`` is 0 or either side is NULL."""
    return F.try_divide(_col(a), _col(b))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero."""
    return F.round(_col(c), places)


def widen_int(c: Column | str) -> Column:
    """An integer count as an exact decimal, so that division stays exact."""
    return _col(c).cast(WIDE_INT)


def exact_ratio(num: Column | str, den: Column | str, places: int, out: T.DecimalType) -> Column:
    """``round(num / den, places)`` on exact decimals, NULL when ``den`` is 0, cast to ``out``.

    Pass decimal totals as they are and integer totals through :func:`widen_int`.
    """
    return F.round(F.try_divide(_col(num), _col(den)), places).cast(out)


def count_ratio(num: Column | str, den: Column | str, places: int, out: T.DecimalType) -> Column:
    """Ratio of two integer totals, exact, rounded half away from zero."""
    return exact_ratio(widen_int(num), widen_int(den), places, out)
