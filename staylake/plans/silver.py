"""Silver layer: cleaned entities and the rows they quarantine.

``clean`` normalises every raw row, ranks duplicates per key (before any validation), keeps the
top row only when every keep rule is TRUE, and checks the parent key. ``reject`` tests every raw
row, duplicates included, and emits one quarantine row for each row that fails any reject rule.

Plan shape for one entity: scan (pruned to the entity's columns) -> projection -> one shuffle on
the key for the ranking window -> filter -> semi join to the parent keys. Rows with a NULL or
blank key can never be kept, so they are dropped before the shuffle; that also removes the one
key that could hold an unbounded share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.config import DEFAULT_RULES, Rules
from staylake.functions import all_true, any_true, require_key, row_to_json, trim_spaces
from staylake.operators.dedupe import dedupe_by_rank
from staylake.operators.joins import enforce_foreign_key, flag_parent, orphan_test
from staylake.plans.entities import (
    BOOKINGS,
    ENTITIES,
    HOTELS,
    PARENT_KEY,
    PAYMENTS,
    ROOM_INVENTORY,
    ROOM_TYPES,
    Entity,
)
from staylake.session import stored


def normalize(raw: DataFrame, entity: Entity, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw rows with the entity's normalisation applied, in schema order."""
    exprs = entity.normalize(rules)
    return raw.select(*[exprs[c].alias(c) for c in entity.columns])


def clean(raw: DataFrame, entity: Entity, parent_keys: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The silver rows of ``entity`` from its raw rows."""
    df = normalize(raw, entity, rules)
    if entity.key is not None:
        df = df.where(require_key(entity.key))
        df = dedupe_by_rank(df, entity.key, entity.rank_by, tie_break=entity.columns)
    df = df.where(all_true(entity.keep(rules)))
    if entity.parent is not None:
        if parent_keys is None:
            raise ValueError(f"{entity.name} needs the keys of silver {entity.parent}")
        df = enforce_foreign_key(df, parent_keys, entity.fk, PARENT_KEY[entity.parent])
    return df


def judged(
    raw: DataFrame, entity: Entity, parent_keys: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, dict[str, Column]]:
    """The raw rows ready for the entity's reject tests, and these tests by the column they judge.

    A missing parent is judged on the parent's id in the child.
    """
    tests = entity.reject(rules)
    if entity.parent is None:
        return raw, tests
    if parent_keys is None:
        raise ValueError(f"{entity.name} needs the keys of silver {entity.parent}")
    return flag_parent(raw, parent_keys, trim_spaces(raw[entity.fk]), PARENT_KEY[entity.parent]), tests | {entity.fk: orphan_test()}


def reject(raw: DataFrame, entity: Entity, run_id: str, parent_keys: DataFrame | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quarantine rows for raw rows failing any reject rule, without id and time.

    Columns: run_id, layer, source_table, target_table, reason, row_data. ``row_data`` is the
    raw row as JSON, untrimmed, with NULL fields kept.
    """
    df, tests = judged(raw, entity, parent_keys, rules)
    return df.where(any_true(tests.values())).select(
        F.lit(run_id).alias("run_id"),
        F.lit("silver").alias("layer"),
        F.lit(entity.source_table).alias("source_table"),
        F.lit(entity.target_table).alias("target_table"),
        F.lit(rules.reasons[entity.name]).alias("reason"),
        row_to_json(entity.columns).alias("row_data"),
    )


def parent_key_set(silver_parent: DataFrame, entity_name: str) -> DataFrame:
    """The key column of a silver parent table."""
    return silver_parent.select(PARENT_KEY[entity_name])


# Named forms, one per entity ----------------------------------------------------------------
def clean_hotels(hotels_raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean(hotels_raw, HOTELS, rules=rules)


def clean_room_types(room_types_raw: DataFrame, hotels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean(room_types_raw, ROOM_TYPES, parent_key_set(hotels, "hotels"), rules)


def clean_bookings(bookings_raw: DataFrame, hotels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean(bookings_raw, BOOKINGS, parent_key_set(hotels, "hotels"), rules)


def clean_payments(payments_raw: DataFrame, bookings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean(payments_raw, PAYMENTS, parent_key_set(bookings, "bookings"), rules)


def clean_room_inventory(room_inventory_raw: DataFrame, hotels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return clean(room_inventory_raw, ROOM_INVENTORY, parent_key_set(hotels, "hotels"), rules)


def reject_hotels(hotels_raw: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reject(hotels_raw, HOTELS, run_id, rules=rules)


def reject_room_types(room_types_raw: DataFrame, hotels: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reject(room_types_raw, ROOM_TYPES, run_id, parent_key_set(hotels, "hotels"), rules)


def reject_bookings(bookings_raw: DataFrame, hotels: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reject(bookings_raw, BOOKINGS, run_id, parent_key_set(hotels, "hotels"), rules)


def reject_payments(payments_raw: DataFrame, bookings: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reject(payments_raw, PAYMENTS, run_id, parent_key_set(bookings, "bookings"), rules)


def reject_room_inventory(room_inventory_raw: DataFrame, hotels: DataFrame, run_id: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reject(room_inventory_raw, ROOM_INVENTORY, run_id, parent_key_set(hotels, "hotels"), rules)


class SilverFrames:
    """The five silver tables computed from raw frames, parents first.

    The tables named in ``keep`` are written once, when first used, and read back. For a parent
    that matters beyond the saved work: a join with a stored table gets its own shuffle or a
    broadcast by size, so Spark can split the rows of a key that holds a large share of a child.
    """

    def __init__(self, raw, rules: Rules = DEFAULT_RULES, keep: tuple[str, ...] = ()):
        self.raw = raw
        self.rules = rules
        self.keep = keep
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = stored(build(), f"silver-{name}") if name in self.keep else build()
        return self._cache[name]

    @property
    def hotels(self) -> DataFrame:
        return self._get("hotels", lambda: clean_hotels(self.raw.hotels(), self.rules))

    @property
    def room_types(self) -> DataFrame:
        return self._get("room_types", lambda: clean_room_types(self.raw.room_types(), self.hotels, self.rules))

    @property
    def bookings(self) -> DataFrame:
        return self._get("bookings", lambda: clean_bookings(self.raw.bookings(), self.hotels, self.rules))

    @property
    def payments(self) -> DataFrame:
        return self._get("payments", lambda: clean_payments(self.raw.payments(), self.bookings, self.rules))

    @property
    def room_inventory(self) -> DataFrame:
        return self._get(
            "room_inventory", lambda: clean_room_inventory(self.raw.room_inventory(), self.hotels, self.rules)
        )

    def _parent_keys(self, entity: Entity) -> DataFrame | None:
        return None if entity.parent is None else parent_key_set(getattr(self, entity.parent), entity.parent)

    def rejects(self, name: str, run_id: str) -> DataFrame:
        entity = ENTITIES[name]
        return reject(self.raw.table(entity.raw), entity, run_id, self._parent_keys(entity), self.rules)

    def judged(self, name: str) -> tuple[DataFrame, dict[str, Column]]:
        """The entity's raw rows and its reject tests by column; see :func:`judged`."""
        entity = ENTITIES[name]
        return judged(self.raw.table(entity.raw), entity, self._parent_keys(entity), self.rules)
