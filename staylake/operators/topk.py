"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ranks are distinct: 1, 2, 3, ...).

    The filter on ``row_number`` lets Catalyst insert a partial ``WindowGroupLimit`` before the
    shuffle, so each map partition sends at most ``n`` rows per group; a group with millions of
    candidates still reaches its final task as ``n`` rows per upstream partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
