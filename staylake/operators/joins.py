"""Key lookups between tables.

No join here forces a strategy. Parent key sets are the stored (or freshly computed) silver keys;
AQE measures them at run time and broadcasts them only when they are under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, else it runs a sort-merge join and splits a
skewed child key (a hotel holding a large share of bookings) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "__parent_found"


def _usable(key: Column) -> Column:
    """TRUE for a key that can match a parent: parent keys are never NULL or empty."""
    return key.isNotNull() & (key != F.lit(""))


def enforce_foreign_key(child: DataFrame, parent_keys: DataFrame, fk: str, pk: str | None = None) -> DataFrame:
    """Child rows whose ``fk`` equals a parent key; only child columns are kept (a semi join).

    Rows whose key is NULL or empty cannot match and are dropped before the join, so they are
    never shuffled together into one partition.
    """
    pk = pk or fk
    keys = parent_keys.select(F.col(pk).alias("__pk"))
    return child.where(_usable(child[fk])).join(keys, child[fk] == keys["__pk"], "left_semi")


def flag_parent(child: DataFrame, parent_keys: DataFrame, fk_expr: Column, pk: str) -> DataFrame:
    """Add ``__parent_found``: TRUE when ``fk_expr`` matches a parent key, else NULL.

    Parent keys are unique (a silver key), so the left join never repeats a child row. A NULL
    key never matches, so it counts as an orphan.
    """
    keys = parent_keys.select(F.col(pk).alias("__pk"), F.lit(True).alias(FOUND))
    # NULL and empty keys are orphans without a lookup; only usable keys go through the join,
    # so a large share of missing keys never lands in a single shuffle partition.
    usable = child.where(_usable(fk_expr))
    missing = child.where(~_usable(fk_expr) | fk_expr.isNull()).withColumn(FOUND, F.lit(None).cast("boolean"))
    return usable.join(keys, fk_expr == keys["__pk"], "left").drop("__pk").unionByName(missing)


def orphan_test() -> Column:
    """TRUE for rows whose parent was not found by :func:`flag_parent`."""
    return F.col(FOUND).isNull()


def find_orphans(child: DataFrame, parent_keys: DataFrame, fk_expr: Column, pk: str) -> DataFrame:
    """Child rows whose key (as computed by ``fk_expr``) is NULL, empty or absent from the parent
    keys. NULL and empty keys bypass the anti join, as in :func:`flag_parent`."""
    keys = parent_keys.select(F.col(pk).alias("__pk"))
    unmatched = child.where(_usable(fk_expr)).join(keys, fk_expr == keys["__pk"], "left_anti")
    return unmatched.unionByName(child.where(~_usable(fk_expr) | fk_expr.isNull()))
