"""Aggregates with the NULL behaviour of the KPI definitions.

* ``filtered_count`` is 0 when nothing matches.
* ``filtered_sum`` is NULL when nothing matches (there is deliberately no ``otherwise(0)``).
* ``global_count`` of an empty input is 0.

All of them are declarative aggregates, so Spark computes partial results on each map partition
before the shuffle; a hot key costs one partial row per partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filtered_count(pred: Column) -> Column:
    return F.count_if(pred)


def filtered_sum(value: Column | str, pred: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(pred, v))


def global_count(df: DataFrame) -> int:
    """Row count of ``df`` (0 on empty input), computed on the cluster."""
    return df.count()


def labelled_counts(frames: list[tuple[str, DataFrame]], label_col: str = "t", count_col: str = "c") -> DataFrame:
    """One ``(label, count)`` row per frame, as one union of global aggregates."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias(count_col)).select(
            F.lit(label).alias(label_col), F.col(count_col)
        )
        for label, df in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
