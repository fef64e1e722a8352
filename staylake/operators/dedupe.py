"""Top row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rank_in_key"


def dedupe_by_rank(
    df: DataFrame,
    key: str | Sequence[str],
    rank_by: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Keep one row per ``key``: the one with the largest ``rank_by``, NULLs last.

    Ties are broken on ``tie_break`` columns ascending with NULLs last, so reruns pick the same
    row. The filter is a literal ``row_number() == 1``, which Catalyst turns into a
    ``WindowGroupLimit`` applied on each map partition before the shuffle and again after it,
    so duplicates are thinned before they travel. Validation must come after this step: an
    invalid top row removes its key even when a valid duplicate exists.
    """
    order: list[Column] = [F.col(rank_by).desc_nulls_last()]
    keys = [key] if isinstance(key, str) else list(key)
    order += [F.col(c).asc_nulls_last() for c in tie_break if c not in (*keys, rank_by)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
