"""Canonical categories and repaired values for bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.numeric import days_between


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_synonyms(c: Column | str, mapping: Sequence[tuple[Sequence[str], str]], default: str) -> Column:
    """Map each group of synonyms to its canonical value; anything else, NULL included, to ``default``."""
    c = _col(c)
    expr = None
    for synonyms, canonical in mapping:
        test = c.isin(list(synonyms))
        expr = F.when(test, F.lit(canonical)) if expr is None else expr.when(test, F.lit(canonical))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def default_category(c: Column | str, allowed: Sequence[str], default: str) -> Column:
    """Keep an allowed value; an unknown or NULL value takes ``default``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))


def repair_nights(nights: Column | str, checkin: Column | str, checkout: Column | str) -> Column:
    """Stated nights when positive; otherwise check-out minus check-in in days."""
    n = _col(nights)
    return F.when(n > 0, n).otherwise(days_between(checkout, checkin))
