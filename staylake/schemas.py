"""Declared schemas of every stored table, by layer.

Bronze tables are typed copies of the partner files; each silver table keeps its bronze columns;
gold tables hold one row per month. Money is ``decimal(18,2)``; a sum of money is ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampType()
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
RATE = T.DecimalType(9, 4)
CHECK_VALUE = T.DecimalType(38, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BRONZE = {
    "hotels_raw": _struct(("hotel_id", S), ("hotel_name", S), ("city", S), ("total_rooms", I)),
    "room_types_raw": _struct(
        ("room_type_id", S), ("hotel_id", S), ("room_type", S), ("base_rate", MONEY)
    ),
    "bookings_raw": _struct(
        ("booking_id", S),
        ("hotel_id", S),
        ("city", S),
        ("room_type", S),
        ("booking_date", D),
        ("checkin_date", D),
        ("checkout_date", D),
        ("nights", I),
        ("booking_channel", S),
        ("market_segment", S),
        ("booking_status", S),
        ("room_price_per_night", MONEY),
        ("total_amount", MONEY),
    ),
    "payments_raw": _struct(
        ("payment_id", S),
        ("booking_id", S),
        ("payment_status", S),
        ("paid_amount", MONEY),
        ("payment_date", D),
    ),
    "room_inventory_raw": _struct(
        ("hotel_id", S), ("date", D), ("available_rooms", I), ("occupied_rooms", I)
    ),
}

# Load order: parents before children.
BRONZE_ORDER = ("hotels_raw", "room_types_raw", "bookings_raw", "payments_raw", "room_inventory_raw")

# Silver tables keep the bronze columns.
SILVER = {name[: -len("_raw")]: schema for name, schema in BRONZE.items()}

MONTHLY_REVENUE = _struct(
    ("month", D),
    ("confirmed_bookings", L),
    ("cancelled_bookings", L),
    ("total_bookings", L),
    ("total_revenue", MONEY_SUM),
    ("adr", MONEY),
)
MONTHLY_OCCUPANCY = _struct(
    ("month", D), ("occupied_rooms", L), ("available_rooms", L), ("occupancy_rate", RATE)
)
MONTHLY_DASHBOARD = _struct(
    ("month", D),
    ("total_bookings", L),
    ("confirmed_bookings", L),
    ("cancelled_bookings", L),
    ("cancellation_rate", RATE),
    ("total_revenue", MONEY_SUM),
    ("adr", MONEY),
    ("occupancy_rate", RATE),
    ("revpar", MONEY),
)
GOLD = {
    "monthly_revenue": MONTHLY_REVENUE,
    "monthly_occupancy": MONTHLY_OCCUPANCY,
    "monthly_dashboard": MONTHLY_DASHBOARD,
}

RECONCILIATION = _struct(
    ("check_name", S), ("silver_value", CHECK_VALUE), ("gold_value", CHECK_VALUE), ("diff", CHECK_VALUE)
)

REJECTED_ROWS = _struct(
    ("rejected_id", L),
    ("run_id", S),
    ("layer", S),
    ("source_table", S),
    ("target_table", S),
    ("reason", S),
    ("rejected_at", TS),
    ("row_data", S),
)

RUN_LOG = _struct(
    ("run_id", S),
    ("step", S),
    ("dataset", S),
    ("started_at", TS),
    ("ended_at", TS),
    ("status", S),
    ("row_count", L),
    ("checksum", S),
    ("message", S),
)

LANDING = _struct(("file_name", S), ("arrived_at", TS), ("line_no", I), ("line", S))


def ddl(schema: T.StructType) -> str:
    """Schema as a DDL string, for ``from_json`` and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
