"""What serving new cities brings back from the quarantine."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from staylake.config import DEFAULT_RULES, Rules
from staylake.plans.entities import BUILD_ORDER, ENTITIES
from staylake.plans.pipeline import Pipeline
from staylake.sources.warehouse import Warehouse


def with_cities(rules: Rules, cities: Iterable[str]) -> Rules:
    """The rules with more cities, trimmed and title-cased as the tables' own are; those served already change nothing."""
    named = (" ".join(w[:1].upper() + w[1:].lower() for w in city.strip(" ").split(" ")) for city in cities)
    return replace(rules, cities=tuple(dict.fromkeys([*rules.cities, *filter(None, named)])))


def replay_quarantine(
    warehouse: Warehouse, bronze: dict[str, DataFrame], new_cities: Iterable[str], run_ids: tuple[str, str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build silver by the usual rules, then again with ``new_cities``, and count what that frees.

    Both runs append their own quarantine rows, under the two ``run_ids``. A hotel that becomes valid brings in its room types,
    bookings and inventory, and their payments. One row per raw table: source_table, silver_before, silver_after,
    rejected_before, rejected_after.
    """
    counts = []
    for run_id, used in zip(run_ids, (rules, with_cities(rules, new_cities))):
        pipeline = Pipeline(warehouse, used)
        kept = {r.t: r.c for r in pipeline.build_silver(run_id, bronze).collect()}
        rejected = {r.source_table: r["count"] for r in pipeline.quarantine.read_run(run_id).groupBy("source_table").count().collect()}
        counts.append((kept, rejected))
    (kept, rejected), (kept_after, rejected_after) = counts
    rows = [
        (ENTITIES[t].raw, kept[t], kept_after[t], rejected.get(ENTITIES[t].source_table, 0), rejected_after.get(ENTITIES[t].source_table, 0))
        for t in BUILD_ORDER
    ]
    names = ("silver_before", "silver_after", "rejected_before", "rejected_after")
    return warehouse.spark.createDataFrame(rows, "source_table string, " + ", ".join(f"{n} long" for n in names))
