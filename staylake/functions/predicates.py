"""Validation predicates.

Keep rules and reject rules are deliberately not complements: a keep rule must be TRUE, a reject
rule must be TRUE, and a NULL operand makes both NULL. A row with a NULL in a tested value is
therefore neither kept nor rejected by that test. Nothing here coalesces NULL to FALSE.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_key(c: Column | str) -> Column:
    """Key present: neither NULL nor blank after trimming. Always TRUE or FALSE."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def missing_key(c: Column | str) -> Column:
    """Negation of :func:`require_key`; TRUE for NULL and blank keys."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def allowed_values(c: Column | str, values: Sequence[str]) -> Column:
    """``c IN values``; NULL when ``c`` is NULL."""
    return _col(c).isin(list(values))


def not_allowed(c: Column | str, values: Sequence[str]) -> Column:
    """``c NOT IN values``; NULL when ``c`` is NULL."""
    return ~_col(c).isin(list(values))


def numeric_range(c: Column | str, lo=None, hi=None) -> Column:
    """Inclusive range test; either bound may be omitted."""
    c = _col(c)
    if lo is not None and hi is not None:
        return c.between(F.lit(lo), F.lit(hi))
    if lo is not None:
        return c >= F.lit(lo)
    if hi is not None:
        return c <= F.lit(hi)
    raise ValueError("numeric_range needs at least one bound")


def outside_range(c: Column | str, lo=None, hi=None) -> Column:
    """``NOT BETWEEN`` with the same NULL behaviour."""
    return ~numeric_range(c, lo, hi)


def date_window(c: Column | str, start: dt.date, end: dt.date) -> Column:
    """Inclusive date range."""
    return _col(c).between(F.lit(start), F.lit(end))


def not_before(later: Column | str, earlier: Column | str) -> Column:
    """``later >= earlier`` (check-out not before check-in); NULL when either is NULL."""
    return _col(later) >= _col(earlier)


def within(value: Column | str, lo, upper: Column | str) -> Column:
    """``lo <= value <= upper`` where the upper bound is another column (occupied within capacity)."""
    return _col(value).between(F.lit(lo), _col(upper))


def all_true(preds: Iterable[Column]) -> Column:
    """AND of the predicates; a row passes only when every one is TRUE."""
    return reduce(lambda a, b: a & b, preds)


def any_true(preds: Iterable[Column]) -> Column:
    """OR of the predicates; a row is caught when any one is TRUE."""
    return reduce(lambda a, b: a | b, preds)
