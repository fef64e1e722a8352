"""Reference SQL for DuckDB, stating what each query returns, used to test the Spark plans.

Each constant is one complete DuckDB statement over the raw tables registered as views under
their own names (``hotels_raw``, ``bookings_raw``, ...). They are written independently of the
Spark code, with DuckDB's own idioms:

* ``trim(x, ' ')`` strips only spaces (DuckDB's one-argument ``trim`` also strips no-break spaces).
* DuckDB has no ``initcap``; title case lower-cases the text and upper-cases the first letter of
  each space-separated word.
* DuckDB divides decimals in floating point, so every rounded ratio is computed in integers:
  ``round(n / d)`` half away from zero is ``sign(n) * ((2*|n| + d) // (2*d))`` for ``d > 0``.
* Duplicate ties are broken as the Spark plan breaks them: the other normalised columns in schema
  order, ascending, NULLs last.
"""

from __future__ import annotations


def _title(x: str) -> str:
    return (
        f"array_to_string(list_transform(string_split(lower({x}), ' '), "
        f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"
    )


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _blank_null(x: str) -> str:
    return f"nullif(trim({x}, ' '), '')"


def _in(x: str, values: tuple[str, ...]) -> str:
    return f"{x} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


CITIES = ("Hyderabad", "Bengaluru", "Delhi", "Mumbai", "Chennai")
ROOM_TYPES = ("Standard", "Deluxe", "Suite", "Family")
SEGMENTS = ("Leisure", "Corporate", "Group")
STATUSES = ("Confirmed", "Cancelled")
PAY_STATUSES = ("Paid", "Failed", "Refunded")
P_START, P_END = "DATE '2025-07-01'", "DATE '2025-12-31'"

# Silver CTE bodies ---------------------------------------------------------------------------
_HOTELS_CTE = f"""
clean_hotels AS (
  SELECT hotel_id, hotel_name, city, total_rooms FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id
        ORDER BY total_rooms DESC NULLS LAST, hotel_name ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM (
      SELECT {_trim('hotel_id')} AS hotel_id,
             {_blank_null('hotel_name')} AS hotel_name,
             {_title(_blank_null('city'))} AS city,
             total_rooms
      FROM hotels_raw
    ) n
    WHERE hotel_id IS NOT NULL AND hotel_id <> ''
  ) r
  WHERE rn = 1 AND {_in('city', CITIES)} AND total_rooms BETWEEN 10 AND 500
)"""

_ROOM_TYPES_CTE = f"""
clean_room_types AS (
  SELECT room_type_id, hotel_id, room_type, base_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY room_type_id
        ORDER BY base_rate DESC NULLS LAST, hotel_id ASC NULLS LAST, room_type ASC NULLS LAST) AS rn
    FROM (
      SELECT {_trim('room_type_id')} AS room_type_id,
             {_trim('hotel_id')} AS hotel_id,
             {_title(_blank_null('room_type'))} AS room_type,
             base_rate
      FROM room_types_raw
    ) n
    WHERE room_type_id IS NOT NULL AND room_type_id <> ''
  ) r
  WHERE rn = 1 AND {_in('room_type', ROOM_TYPES)} AND base_rate BETWEEN 1000 AND 50000
    AND hotel_id IN (SELECT hotel_id FROM clean_hotels)
)"""

_BK_CHANNEL = f"upper({_trim('booking_channel')})"
_BK_SEGMENT = _title(_trim("market_segment"))
_BK_STATUS = _title(_trim("booking_status"))
_BOOKINGS_CTE = f"""
clean_bookings AS (
  SELECT booking_id, hotel_id, city, room_type, booking_date, checkin_date, checkout_date, nights,
         booking_channel, market_segment, booking_status, room_price_per_night, total_amount
  FROM (
    SELECT *, row_number() OVER (PARTITION BY booking_id
        ORDER BY booking_date DESC NULLS LAST, hotel_id ASC NULLS LAST, city ASC NULLS LAST,
                 room_type ASC NULLS LAST, checkin_date ASC NULLS LAST, checkout_date ASC NULLS LAST,
                 nights ASC NULLS LAST, booking_channel ASC NULLS LAST, market_segment ASC NULLS LAST,
                 booking_status ASC NULLS LAST, room_price_per_night ASC NULLS LAST,
                 total_amount ASC NULLS LAST) AS rn
    FROM (
      SELECT {_trim('booking_id')} AS booking_id,
             {_trim('hotel_id')} AS hotel_id,
             {_title(_blank_null('city'))} AS city,
             {_title(_blank_null('room_type'))} AS room_type,
             booking_date, checkin_date, checkout_date,
             CASE WHEN nights > 0 THEN nights
                  ELSE CAST(checkout_date - checkin_date AS INTEGER) END AS nights,
             CASE WHEN {_BK_CHANNEL} IN ('OTA', 'ONLINE TRAVEL AGENTS') THEN 'OTA'
                  WHEN {_BK_CHANNEL} = 'DIRECT' THEN 'Direct'
                  WHEN {_BK_CHANNEL} = 'CORPORATE' THEN 'Corporate'
                  ELSE 'Other' END AS booking_channel,
             CASE WHEN {_in(_BK_SEGMENT, SEGMENTS)} THEN {_BK_SEGMENT} ELSE 'Leisure' END AS market_segment,
             CASE WHEN {_in(_BK_STATUS, STATUSES)} THEN {_BK_STATUS} ELSE 'Confirmed' END AS booking_status,
             room_price_per_night, total_amount
      FROM bookings_raw
    ) n
    WHERE booking_id IS NOT NULL AND booking_id <> ''
  ) r
  WHERE rn = 1
    AND {_in('city', CITIES)} AND {_in('room_type', ROOM_TYPES)}
    AND checkin_date BETWEEN {P_START} AND {P_END}
    AND checkout_date >= checkin_date
    AND nights BETWEEN 1 AND 30
    AND room_price_per_night BETWEEN 500 AND 100000
    AND total_amount >= 0
    AND hotel_id IN (SELECT hotel_id FROM clean_hotels)
)"""

_PAYMENTS_CTE = f"""
clean_payments AS (
  SELECT payment_id, booking_id, payment_status, paid_amount, payment_date FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id
        ORDER BY payment_date DESC NULLS LAST, booking_id ASC NULLS LAST,
                 payment_status ASC NULLS LAST, paid_amount ASC NULLS LAST) AS rn
    FROM (
      SELECT {_trim('payment_id')} AS payment_id,
             {_trim('booking_id')} AS booking_id,
             {_title(_trim('payment_status'))} AS payment_status,
             paid_amount, payment_date
      FROM payments_raw
    ) n
    WHERE payment_id IS NOT NULL AND payment_id <> ''
  ) r
  WHERE rn = 1 AND {_in('payment_status', PAY_STATUSES)} AND paid_amount >= 0
    AND booking_id IN (SELECT booking_id FROM clean_bookings)
)"""

_INVENTORY_CTE = f"""
clean_room_inventory AS (
  SELECT {_trim('hotel_id')} AS hotel_id, date, available_rooms, occupied_rooms
  FROM room_inventory_raw
  WHERE {_trim('hotel_id')} IN (SELECT hotel_id FROM clean_hotels)
    AND date BETWEEN {P_START} AND {P_END}
    AND available_rooms BETWEEN 1 AND 1000
    AND occupied_rooms BETWEEN 0 AND available_rooms
)"""

_CTES = {
    "clean_hotels": (_HOTELS_CTE, ()),
    "clean_room_types": (_ROOM_TYPES_CTE, ("clean_hotels",)),
    "clean_bookings": (_BOOKINGS_CTE, ("clean_hotels",)),
    "clean_payments": (_PAYMENTS_CTE, ("clean_bookings",)),
    "clean_room_inventory": (_INVENTORY_CTE, ("clean_hotels",)),
}


def _with(*needed: str) -> str:
    """A WITH clause holding the needed silver CTEs and their parents, parents first."""
    order: list[str] = []

    def add(name: str) -> None:
        for dep in _CTES[name][1]:
            add(dep)
        if name not in order:
            order.append(name)

    for n in needed:
        add(n)
    return "WITH " + ",".join(_CTES[n][0] for n in order) + "\n"


def _adr(cents: str, n: str) -> str:
    # cents is revenue in 1/100 units; adr = round(cents / 100 / n, 2) = round_div(cents, n) in cents
    q = f"(sign({cents}) * ((2 * abs({cents}) + {n}) // (2 * {n})))"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) END"


def _rev_agg(group_select: str, group_by: str) -> str:
    conf = "booking_status = 'Confirmed'"
    return f"""SELECT {group_select},
  CAST(count(*) FILTER (WHERE {conf}) AS BIGINT) AS confirmed_bookings,
  CAST(count(*) FILTER (WHERE booking_status = 'Cancelled') AS BIGINT) AS cancelled_bookings,
  CAST(count(*) AS BIGINT) AS total_bookings,
  CAST(sum(total_amount) FILTER (WHERE {conf}) AS DECIMAL(28,2)) AS total_revenue,
  CAST(sum(CAST(total_amount * 100 AS HUGEINT)) FILTER (WHERE {conf}) AS HUGEINT) AS rev_cents
FROM clean_bookings GROUP BY {group_by}"""


def _rate4(num: str, den: str) -> str:
    """round(num / den, 4) for integer num, den as DECIMAL(9,4); NULL when den = 0."""
    n = f"(CAST({num} AS HUGEINT) * 10000)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) / 10000 AS DECIMAL(9,4)) END"


def _revpar(adr: str, occ: str) -> str:
    """round(adr * occ, 2) from the rounded inputs, in integers (1e-2 * 1e-4 = 1e-6 units)."""
    p = f"(CAST({adr} * 100 AS HUGEINT) * CAST({occ} * 10000 AS HUGEINT))"
    q = f"(sign({p}) * ((2 * abs({p}) + 10000) // 20000))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


def select_silver(name: str) -> str:
    return _with(name) + f"SELECT * FROM {name}"


CLEAN_HOTELS = select_silver("clean_hotels")
CLEAN_ROOM_TYPES = select_silver("clean_room_types")
CLEAN_BOOKINGS = select_silver("clean_bookings")
CLEAN_PAYMENTS = select_silver("clean_payments")
CLEAN_ROOM_INVENTORY = select_silver("clean_room_inventory")

_MONTHLY_REVENUE_CTE = f"""
, rev AS ({_rev_agg("CAST(date_trunc('month', checkin_date) AS DATE) AS month", '1')})
, monthly_revenue AS (
  SELECT month, confirmed_bookings, cancelled_bookings, total_bookings, total_revenue,
         {_adr('rev_cents', 'confirmed_bookings')} AS adr
  FROM rev)
"""

_MONTHLY_OCCUPANCY_CTE = f"""
, occ AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(sum(occupied_rooms) AS BIGINT) AS occupied_rooms,
         CAST(sum(available_rooms) AS BIGINT) AS available_rooms
  FROM clean_room_inventory GROUP BY 1)
, monthly_occupancy AS (
  SELECT month, occupied_rooms, available_rooms, {_rate4('occupied_rooms', 'available_rooms')} AS occupancy_rate
  FROM occ)
"""

_DASHBOARD_CTE = f"""
, monthly_dashboard AS (
  SELECT r.month, r.total_bookings, r.confirmed_bookings, r.cancelled_bookings,
         {_rate4('r.cancelled_bookings', 'r.total_bookings')} AS cancellation_rate,
         r.total_revenue, r.adr, o.occupancy_rate,
         CASE WHEN r.adr IS NULL OR o.occupancy_rate IS NULL THEN NULL
              ELSE {_revpar('r.adr', 'o.occupancy_rate')} END AS revpar
  FROM monthly_revenue r LEFT JOIN monthly_occupancy o ON r.month = o.month)
"""

MONTHLY_REVENUE = _with("clean_bookings").rstrip("\n") + _MONTHLY_REVENUE_CTE + "SELECT * FROM monthly_revenue"
MONTHLY_OCCUPANCY = _with("clean_room_inventory").rstrip("\n") + _MONTHLY_OCCUPANCY_CTE + "SELECT * FROM monthly_occupancy"
_GOLD_WITH = (
    _with("clean_bookings", "clean_room_inventory").rstrip("\n")
    + _MONTHLY_REVENUE_CTE
    + _MONTHLY_OCCUPANCY_CTE
    + _DASHBOARD_CTE
)
MONTHLY_DASHBOARD = _GOLD_WITH + "SELECT * FROM monthly_dashboard"

KPI_TRENDS = (
    _GOLD_WITH
    + """SELECT 'total_bookings' AS metric, month, CAST(total_bookings AS DECIMAL(38,2)) AS value FROM monthly_dashboard
UNION ALL SELECT 'total_revenue', month, CAST(total_revenue AS DECIMAL(38,2)) FROM monthly_dashboard
UNION ALL SELECT 'adr', month, CAST(adr AS DECIMAL(38,2)) FROM monthly_dashboard"""
)

MONTH_OVER_MONTH_CHANGE = (
    _GOLD_WITH
    + """SELECT d.month, d.total_bookings, p.total_bookings AS prev_total_bookings,
       CAST(d.total_bookings - p.total_bookings AS BIGINT) AS bookings_change,
       d.total_revenue, p.total_revenue AS prev_total_revenue,
       CAST(d.total_revenue - p.total_revenue AS DECIMAL(29,2)) AS revenue_change
FROM monthly_dashboard d
LEFT JOIN monthly_dashboard p ON p.month = CAST(d.month - INTERVAL 1 MONTH AS DATE)"""
)

RECONCILE_REVENUE = (
    _with("clean_bookings").rstrip("\n")
    + _MONTHLY_REVENUE_CTE
    + """, s AS (SELECT CAST(sum(total_amount) FILTER (WHERE booking_status = 'Confirmed') AS DECIMAL(38,2)) AS v FROM clean_bookings)
, g AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS v FROM monthly_revenue)
SELECT 'revenue_check' AS check_name, s.v AS silver_value, g.v AS gold_value,
       CAST(s.v - g.v AS DECIMAL(38,2)) AS diff FROM s, g"""
)

RECONCILE_BOOKING_COUNT = (
    _with("clean_bookings").rstrip("\n")
    + _MONTHLY_REVENUE_CTE
    + """, s AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS v FROM clean_bookings)
, g AS (SELECT CAST(sum(total_bookings) AS DECIMAL(38,2)) AS v FROM monthly_revenue)
SELECT 'booking_count_check' AS check_name, s.v AS silver_value, g.v AS gold_value,
       CAST(s.v - g.v AS DECIMAL(38,2)) AS diff FROM s, g"""
)

RECONCILIATION_REPORT = (
    _with("clean_bookings").rstrip("\n")
    + _MONTHLY_REVENUE_CTE
    + """, s AS (SELECT CAST(sum(total_amount) FILTER (WHERE booking_status = 'Confirmed') AS DECIMAL(38,2)) AS rv,
                  CAST(count(*) AS DECIMAL(38,2)) AS bc FROM clean_bookings)
, g AS (SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS rv, CAST(sum(total_bookings) AS DECIMAL(38,2)) AS bc FROM monthly_revenue)
SELECT 'revenue_check' AS check_name, s.rv AS silver_value, g.rv AS gold_value, CAST(s.rv - g.rv AS DECIMAL(38,2)) AS diff FROM s, g
UNION ALL
SELECT 'booking_count_check', s.bc, g.bc, CAST(s.bc - g.bc AS DECIMAL(38,2)) FROM s, g"""
)

# Times as plain UTC timestamps, as Spark returns them in a UTC session.
RUN_HISTORY_ALL = """SELECT run_id, step, dataset, status, row_count, substr(checksum, 1, 12) AS checksum_prefix,
       CAST(timezone('UTC', started_at) AS TIMESTAMP) AS started_at,
       CAST(timezone('UTC', ended_at) AS TIMESTAMP) AS ended_at, message
FROM etl_run_log ORDER BY started_at DESC"""

# Quarantine: the fixed columns of each reject job (ids and times are generated).
_REJECT_FIXED = "'silver' AS layer, '{src}' AS source_table, '{tgt}' AS target_table, '{reason}' AS reason"


def _reject(src: str, tgt: str, reason: str, raw: str, cols: list[str], where: str) -> str:
    fixed = _REJECT_FIXED.format(src=src, tgt=tgt, reason=reason)
    payload = "to_json(struct_pack(" + ", ".join(f"{c} := r.{c}" for c in cols) + "))"
    return f"SELECT {fixed}, {payload} AS row_data FROM {raw} r WHERE {where}"


def _not_in(x: str, values: tuple[str, ...]) -> str:
    return f"{x} NOT IN (" + ", ".join(f"'{v}'" for v in values) + ")"


def _orphan(fk: str, parent: str, key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = {_trim(fk)})"


REJECT_HOTELS = _reject(
    "bronze.hotels_raw", "silver.hotels", "INVALID_HOTEL_FIELDS", "hotels_raw",
    ["hotel_id", "hotel_name", "city", "total_rooms"],
    f"r.hotel_id IS NULL OR {_trim('r.hotel_id')} = '' OR {_not_in(_title(_trim('r.city')), CITIES)}"
    " OR r.total_rooms NOT BETWEEN 10 AND 500",
)
REJECT_ROOM_TYPES = _with("clean_hotels") + _reject(
    "bronze.room_types_raw", "silver.room_types", "INVALID_ROOMTYPE_OR_FK", "room_types_raw",
    ["room_type_id", "hotel_id", "room_type", "base_rate"],
    f"{_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')} OR r.room_type_id IS NULL OR {_trim('r.room_type_id')} = ''"
    f" OR {_not_in(_title(_trim('r.room_type')), ROOM_TYPES)} OR r.base_rate NOT BETWEEN 1000 AND 50000",
)
_BOOKING_COLS = [
    "booking_id", "hotel_id", "city", "room_type", "booking_date", "checkin_date", "checkout_date", "nights",
    "booking_channel", "market_segment", "booking_status", "room_price_per_night", "total_amount",
]
REJECT_BOOKINGS = _with("clean_hotels") + _reject(
    "bronze.bookings_raw", "silver.bookings", "INVALID_BOOKING_OR_FK", "bookings_raw", _BOOKING_COLS,
    f"{_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')} OR r.booking_id IS NULL OR {_trim('r.booking_id')} = ''"
    f" OR {_not_in(_title(_trim('r.city')), CITIES)} OR {_not_in(_title(_trim('r.room_type')), ROOM_TYPES)}"
    f" OR {_not_in(_title(_trim('r.booking_status')), STATUSES)}"
    f" OR r.checkin_date < {P_START} OR r.checkin_date > {P_END} OR r.checkout_date < r.checkin_date"
    " OR r.room_price_per_night < 500 OR r.total_amount < 0",
)
REJECT_PAYMENTS = _with("clean_bookings") + _reject(
    "bronze.payments_raw", "silver.payments", "INVALID_PAYMENT_OR_FK", "payments_raw",
    ["payment_id", "booking_id", "payment_status", "paid_amount", "payment_date"],
    f"{_orphan('r.booking_id', 'clean_bookings', 'booking_id')} OR r.payment_id IS NULL OR {_trim('r.payment_id')} = ''"
    f" OR {_not_in(_title(_trim('r.payment_status')), PAY_STATUSES)} OR r.paid_amount < 0",
)
REJECT_ROOM_INVENTORY = _with("clean_hotels") + _reject(
    "bronze.room_inventory_raw", "silver.room_inventory", "INVALID_INVENTORY_OR_FK", "room_inventory_raw",
    ["hotel_id", "date", "available_rooms", "occupied_rooms"],
    f"{_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')} OR r.date < {P_START} OR r.date > {P_END}"
    " OR r.available_rooms < 1 OR r.occupied_rooms < 0 OR r.occupied_rooms > r.available_rooms",
)

REJECTED_BY_REASON = (
    "SELECT reason, CAST(count(*) AS BIGINT) AS rejected_count FROM ("
    + " UNION ALL ".join(
        f"SELECT reason FROM ({q})"
        for q in (REJECT_HOTELS, REJECT_ROOM_TYPES, REJECT_BOOKINGS, REJECT_PAYMENTS, REJECT_ROOM_INVENTORY)
    )
    + ") GROUP BY reason"
)


# Reports ----------------------------------------------------------------------------------
_MONTH = "CAST(date_trunc('month', checkin_date) AS DATE)"


def _rev_report(group_select: str, group_by: str, cols: str) -> str:
    return (
        _with("clean_bookings")
        + f", rev AS ({_rev_agg(group_select, group_by)})\n"
        + f"SELECT {cols}, confirmed_bookings, cancelled_bookings, total_bookings, total_revenue, "
        + f"{_adr('rev_cents', 'confirmed_bookings')} AS adr FROM rev"
    )


HOTEL_MONTHLY_REVENUE = _rev_report(f"hotel_id, {_MONTH} AS month", "1, 2", "hotel_id, month")

TOP_HOTELS_BY_REVENUE = (
    _with("clean_bookings")
    + f", rev AS ({_rev_agg(f'hotel_id, {_MONTH} AS month', '1, 2')})\n"
    + """, ranked AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_revenue DESC, hotel_id ASC) AS INTEGER) AS rank,
         hotel_id, total_revenue, confirmed_bookings
  FROM rev WHERE total_revenue IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""
)

CITY_MONTHLY_DASHBOARD = (
    _with("clean_bookings", "clean_room_inventory")
    + """, b AS (SELECT h.city, x.* FROM clean_bookings x JOIN clean_hotels h USING (hotel_id))
, i AS (SELECT h.city, x.* FROM clean_room_inventory x JOIN clean_hotels h USING (hotel_id))
"""
    + f", rev AS ({_rev_agg(f'city, {_MONTH} AS month', '1, 2').replace('FROM clean_bookings', 'FROM b')})\n"
    + f""", occ AS (
  SELECT city, CAST(date_trunc('month', date) AS DATE) AS month,
         {_rate4('sum(occupied_rooms)', 'sum(available_rooms)')} AS occupancy_rate
  FROM i GROUP BY 1, 2)
, d AS (
  SELECT r.city, r.month, r.total_bookings, r.confirmed_bookings, r.cancelled_bookings,
         {_rate4('r.cancelled_bookings', 'r.total_bookings')} AS cancellation_rate,
         r.total_revenue, {_adr('r.rev_cents', 'r.confirmed_bookings')} AS adr, o.occupancy_rate
  FROM rev r LEFT JOIN occ o ON r.city = o.city AND r.month = o.month)
SELECT city, month, total_bookings, confirmed_bookings, cancelled_bookings, cancellation_rate, total_revenue,
       adr, occupancy_rate,
       CASE WHEN adr IS NULL OR occupancy_rate IS NULL THEN NULL ELSE {_revpar('adr', 'occupancy_rate')} END AS revpar
FROM d"""
)

CHANNEL_SEGMENT_MIX = _with("clean_bookings") + f"""SELECT {_MONTH} AS month, booking_channel, market_segment,
  CAST(count(*) AS BIGINT) AS total_bookings,
  CAST(count(*) FILTER (WHERE booking_status = 'Cancelled') AS BIGINT) AS cancelled_bookings,
  CAST(sum(total_amount) FILTER (WHERE booking_status = 'Confirmed') AS DECIMAL(28,2)) AS total_revenue
FROM clean_bookings GROUP BY 1, 2, 3"""

LEAD_TIME_CANCELLATION = _with("clean_bookings") + f"""SELECT lead_band, CAST(count(*) AS BIGINT) AS total_bookings,
  CAST(count(*) FILTER (WHERE booking_status = 'Cancelled') AS BIGINT) AS cancelled_bookings,
  {_rate4("count(*) FILTER (WHERE booking_status = 'Cancelled')", 'count(*)')} AS cancellation_rate
FROM (
  SELECT *, CASE WHEN booking_date IS NULL OR checkin_date - booking_date < 0 THEN 'unknown'
                 WHEN checkin_date - booking_date <= 6 THEN '0-6'
                 WHEN checkin_date - booking_date <= 29 THEN '7-29'
                 WHEN checkin_date - booking_date <= 89 THEN '30-89'
                 ELSE '90+' END AS lead_band
  FROM clean_bookings) GROUP BY 1"""

LENGTH_OF_STAY_MIX = _with("clean_bookings") + f"""SELECT {_MONTH} AS month, nights,
  CAST(count(*) AS BIGINT) AS total_bookings,
  CAST(count(*) FILTER (WHERE booking_status = 'Confirmed') AS BIGINT) AS confirmed_bookings,
  CAST(sum(total_amount) FILTER (WHERE booking_status = 'Confirmed') AS DECIMAL(28,2)) AS total_revenue
FROM clean_bookings GROUP BY 1, 2"""

RATE_VS_BASE_RATE = _with("clean_bookings", "clean_room_types") + f""", base AS (
  SELECT hotel_id, room_type, max(base_rate) AS base_rate FROM clean_room_types GROUP BY 1, 2)
, bk AS (
  SELECT hotel_id, room_type, {_MONTH} AS month, count(*) AS n,
         sum(CAST(room_price_per_night * 100 AS HUGEINT)) AS price_cents
  FROM clean_bookings GROUP BY 1, 2, 3)
, j AS (
  SELECT bk.*, base.base_rate, {_adr('price_cents', 'n')} AS avg_price
  FROM bk JOIN base USING (hotel_id, room_type))
SELECT hotel_id, room_type, month, CAST(n AS BIGINT) AS bookings, avg_price, CAST(base_rate AS DECIMAL(18,2)) AS base_rate,
       CAST({_rate4('CAST(avg_price * 100 AS HUGEINT)', 'CAST(base_rate * 100 AS HUGEINT)')} AS DECIMAL(12,4)) AS price_to_base
FROM j"""

PAYMENT_BALANCE = _with("clean_payments") + """, p AS (
  SELECT booking_id, count(*) AS n,
         sum(paid_amount) FILTER (WHERE payment_status = 'Paid') AS paid,
         sum(paid_amount) FILTER (WHERE payment_status = 'Refunded') AS refunded
  FROM clean_payments GROUP BY 1)
SELECT b.booking_id, b.booking_status, b.total_amount, CAST(coalesce(p.n, 0) AS BIGINT) AS payment_count,
       CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid_amount,
       CAST(coalesce(p.refunded, 0) AS DECIMAL(28,2)) AS refunded_amount,
       CAST(b.total_amount - coalesce(p.paid, 0) + coalesce(p.refunded, 0) AS DECIMAL(28,2)) AS balance
FROM clean_bookings b LEFT JOIN p USING (booking_id)"""

PAYMENT_STATUS_MONTHLY = _with("clean_payments") + """SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
  payment_status, CAST(count(*) AS BIGINT) AS payments, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS amount
FROM clean_payments GROUP BY 1, 2"""

HOTEL_DAILY_OCCUPANCY = _with("clean_room_inventory") + f"""SELECT hotel_id, date, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(occupied_rooms) AS BIGINT) AS occupied_rooms, CAST(sum(available_rooms) AS BIGINT) AS available_rooms,
  {_rate4('sum(occupied_rooms)', 'sum(available_rooms)')} AS occupancy_rate
FROM clean_room_inventory GROUP BY 1, 2"""

REVPAR_BY_HOTEL_MONTH = (
    _with("clean_bookings", "clean_room_inventory")
    + f", rev AS ({_rev_agg(f'hotel_id, {_MONTH} AS month', '1, 2')})\n"
    + f""", occ AS (
  SELECT hotel_id, CAST(date_trunc('month', date) AS DATE) AS month,
         {_rate4('sum(occupied_rooms)', 'sum(available_rooms)')} AS occupancy_rate
  FROM clean_room_inventory GROUP BY 1, 2)
, d AS (SELECT r.hotel_id, r.month, {_adr('r.rev_cents', 'r.confirmed_bookings')} AS adr, o.occupancy_rate
        FROM rev r LEFT JOIN occ o ON r.hotel_id = o.hotel_id AND r.month = o.month)
SELECT hotel_id, month, adr, occupancy_rate,
       CASE WHEN adr IS NULL OR occupancy_rate IS NULL THEN NULL ELSE {_revpar('adr', 'occupancy_rate')} END AS revpar
FROM d"""
)

CITY_MISMATCH_REPORT = _with("clean_bookings") + """SELECT h.city AS hotel_city, b.city AS booking_city,
  CAST(count(*) AS BIGINT) AS bookings
FROM clean_bookings b JOIN clean_hotels h USING (hotel_id)
WHERE h.city IS DISTINCT FROM b.city GROUP BY 1, 2"""

INVENTORY_REPEAT_DAYS = _with("clean_room_inventory") + """SELECT hotel_id, date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT (available_rooms, occupied_rooms)) AS BIGINT) AS versions,
  CAST(min(occupied_rooms) AS INTEGER) AS min_occupied, CAST(max(occupied_rooms) AS INTEGER) AS max_occupied
FROM clean_room_inventory GROUP BY 1, 2 HAVING count(*) >= 2"""

# Brute force: one row per stay-night.
ROOM_NIGHTS_BY_MONTH = _with("clean_bookings") + """, nights AS (
  SELECT booking_id, unnest(generate_series(CAST(checkin_date AS TIMESTAMP), CAST(checkout_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM clean_bookings WHERE booking_status = 'Confirmed' AND checkout_date > checkin_date)
SELECT CAST(date_trunc('month', night) AS DATE) AS month, CAST(count(*) AS BIGINT) AS room_nights,
       CAST(count(DISTINCT booking_id) AS BIGINT) AS bookings
FROM nights GROUP BY 1"""

AMOUNT_MISMATCH_REPORT = _with("clean_bookings") + f"""SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS bookings,
  CAST(count(*) FILTER (WHERE total_amount <> nights * room_price_per_night) AS BIGINT) AS mismatched,
  CAST(coalesce(sum(total_amount - nights * room_price_per_night) FILTER (WHERE total_amount <> nights * room_price_per_night), 0) AS DECIMAL(28,2)) AS total_gap
FROM clean_bookings GROUP BY 1"""

# Brute force: a self-join of daily counts over the trailing window.
ROLLING_28D_BOOKINGS = _with("clean_bookings") + """, d AS (SELECT hotel_id, checkin_date, count(*) AS n FROM clean_bookings GROUP BY 1, 2)
SELECT a.hotel_id, a.checkin_date, CAST(a.n AS BIGINT) AS day_bookings, CAST(sum(b.n) AS BIGINT) AS bookings_28d
FROM d a JOIN d b ON a.hotel_id = b.hotel_id AND b.checkin_date BETWEEN a.checkin_date - 27 AND a.checkin_date
GROUP BY a.hotel_id, a.checkin_date, a.n"""

HOTEL_CATALOG = _with("clean_room_types") + """, rt AS (
  SELECT hotel_id, count(*) AS n, min(base_rate) AS lo, max(base_rate) AS hi,
         string_agg(DISTINCT room_type, ', ' ORDER BY room_type) AS types
  FROM clean_room_types GROUP BY 1)
SELECT h.hotel_id, h.hotel_name, h.city, h.total_rooms, CAST(coalesce(rt.n, 0) AS BIGINT) AS room_types,
       CAST(rt.lo AS DECIMAL(18,2)) AS min_base_rate, CAST(rt.hi AS DECIMAL(18,2)) AS max_base_rate,
       coalesce(rt.types, '') AS room_type_list
FROM clean_hotels h LEFT JOIN rt USING (hotel_id)"""

AMENDED_BOOKINGS = _with("clean_bookings") + f""", v AS (
  SELECT {_trim('booking_id')} AS booking_id, count(*) AS versions
  FROM (SELECT DISTINCT * FROM bookings_raw) WHERE booking_id IS NOT NULL AND {_trim('booking_id')} <> ''
  GROUP BY 1 HAVING count(*) >= 2)
SELECT {_MONTH} AS month, CAST(count(*) AS BIGINT) AS bookings,
  CAST(count(v.booking_id) AS BIGINT) AS amended,
  CAST(count(v.booking_id) FILTER (WHERE booking_status = 'Cancelled') AS BIGINT) AS amended_cancelled
FROM clean_bookings b LEFT JOIN v USING (booking_id) GROUP BY 1"""

ORPHAN_REPORT = _with("clean_bookings") + f"""SELECT 'room_types_raw' AS source_table, 'hotels' AS parent_table,
  CAST(count(*) FILTER (WHERE {_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')}) AS BIGINT) AS orphan_rows FROM room_types_raw r
UNION ALL SELECT 'bookings_raw', 'hotels', CAST(count(*) FILTER (WHERE {_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')}) AS BIGINT) FROM bookings_raw r
UNION ALL SELECT 'payments_raw', 'bookings', CAST(count(*) FILTER (WHERE {_orphan('r.booking_id', 'clean_bookings', 'booking_id')}) AS BIGINT) FROM payments_raw r
UNION ALL SELECT 'room_inventory_raw', 'hotels', CAST(count(*) FILTER (WHERE {_orphan('r.hotel_id', 'clean_hotels', 'hotel_id')}) AS BIGINT) FROM room_inventory_raw r"""


def _dup(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS source_table, {_trim(key)} AS key_value, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(DISTINCT r) AS BIGINT) AS distinct_rows
FROM (SELECT *, {table} AS r FROM {table}) t
WHERE {key} IS NOT NULL AND {_trim(key)} <> '' GROUP BY 2 HAVING count(*) >= 2"""


DUPLICATE_KEY_REPORT = "\nUNION ALL\n".join(
    _dup(t, k)
    for t, k in (("hotels_raw", "hotel_id"), ("room_types_raw", "room_type_id"), ("bookings_raw", "booking_id"), ("payments_raw", "payment_id"))
)


def _count(q: str) -> str:
    return f"(SELECT count(*) FROM ({q}))"


def _score(table: str, key: str, silver_sql: str, reject_sql: str) -> str:
    return f"""SELECT '{table}' AS source_table, CAST((SELECT count(*) FROM {table}) AS BIGINT) AS raw_rows,
  CAST({_count(silver_sql)} AS BIGINT) AS silver_rows, CAST({_count(reject_sql)} AS BIGINT) AS rejected_rows,
  CAST((SELECT count(*) FROM {table} WHERE {key} IS NULL OR {_trim(key)} = '') AS BIGINT) AS null_key_rows"""


DATA_QUALITY_SCORECARD = "\nUNION ALL\n".join(
    [
        _score("hotels_raw", "hotel_id", CLEAN_HOTELS, REJECT_HOTELS),
        _score("room_types_raw", "room_type_id", CLEAN_ROOM_TYPES, REJECT_ROOM_TYPES),
        _score("bookings_raw", "booking_id", CLEAN_BOOKINGS, REJECT_BOOKINGS),
        _score("payments_raw", "payment_id", CLEAN_PAYMENTS, REJECT_PAYMENTS),
        _score("room_inventory_raw", "hotel_id", CLEAN_ROOM_INVENTORY, REJECT_ROOM_INVENTORY),
    ]
)

# The raw rows the booking quarantine selects, which its payloads must parse back into.
PARSE_QUARANTINED_BOOKINGS = REJECT_BOOKINGS.replace(
    _reject("bronze.bookings_raw", "silver.bookings", "INVALID_BOOKING_OR_FK", "bookings_raw", _BOOKING_COLS, "X").split(" FROM ")[0],
    "SELECT r.*",
)

# Landed files ------------------------------------------------------------------------------
FILE_CHECKSUM = """SELECT file_name,
  sha256(string_agg(coalesce(line, '') || chr(10), '' ORDER BY line_no)) AS checksum,
  CAST(sum(strlen(coalesce(line, '')) + 1) AS BIGINT) AS size_bytes
FROM landing_csv GROUP BY file_name"""

# Added reports -----------------------------------------------------------------------------
PAYMENT_COVERAGE = _with("clean_payments") + f""", p AS (
  SELECT booking_id,
         coalesce(sum(paid_amount) FILTER (WHERE payment_status = 'Paid'), 0) AS paid,
         coalesce(sum(paid_amount) FILTER (WHERE payment_status = 'Refunded'), 0) AS refunded
  FROM clean_payments GROUP BY 1)
, m AS (
  SELECT {_MONTH} AS month, count(*) AS n, sum(total_amount) AS rev,
         coalesce(sum(p.paid), 0) AS paid, coalesce(sum(p.refunded), 0) AS refunded
  FROM clean_bookings b LEFT JOIN p USING (booking_id)
  WHERE booking_status = 'Confirmed' GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS confirmed_bookings, CAST(rev AS DECIMAL(28,2)) AS confirmed_revenue,
       CAST(paid AS DECIMAL(28,2)) AS paid_amount, CAST(refunded AS DECIMAL(28,2)) AS refunded_amount,
       CAST(paid - refunded AS DECIMAL(28,2)) AS net_paid,
       {_rate4('CAST((paid - refunded) * 100 AS HUGEINT)', 'CAST(rev * 100 AS HUGEINT)')} AS coverage_rate
FROM m"""

HOTEL_VERSIONS = _with("clean_hotels") + f""", v AS (
  SELECT {_trim('hotel_id')} AS hotel_id, {_blank_null('hotel_name')} AS hotel_name,
         {_title(_blank_null('city'))} AS city, total_rooms, count(*) AS raw_rows
  FROM hotels_raw WHERE hotel_id IS NOT NULL AND {_trim('hotel_id')} <> ''
  GROUP BY 1, 2, 3, 4)
SELECT v.hotel_id, v.hotel_name, v.city, v.total_rooms, CAST(v.raw_rows AS BIGINT) AS raw_rows,
       EXISTS (SELECT 1 FROM clean_hotels h WHERE h.hotel_id = v.hotel_id
               AND h.hotel_name IS NOT DISTINCT FROM v.hotel_name AND h.city IS NOT DISTINCT FROM v.city
               AND h.total_rooms IS NOT DISTINCT FROM v.total_rooms) AS in_silver
FROM v"""

BOOKING_PACE = _with("clean_bookings") + f""", b AS (
  SELECT {_MONTH} AS month, CAST(floor((checkin_date - booking_date) / 7) AS INTEGER) AS weeks_out,
         CAST(count(*) AS BIGINT) AS bookings,
         CAST(count(*) FILTER (WHERE booking_status = 'Confirmed') AS BIGINT) AS confirmed_bookings
  FROM clean_bookings WHERE checkin_date - booking_date >= 0 GROUP BY 1, 2)
SELECT a.month, a.weeks_out, a.bookings, a.confirmed_bookings,
       CAST(sum(c.bookings) AS BIGINT) AS bookings_on_books, CAST(sum(c.confirmed_bookings) AS BIGINT) AS confirmed_on_books
FROM b a JOIN b c ON c.month = a.month AND c.weeks_out >= a.weeks_out
GROUP BY a.month, a.weeks_out, a.bookings, a.confirmed_bookings"""

# Brute force: one row per confirmed stay-night, against reported occupied rooms.
BOOKED_VS_REPORTED_NIGHTS = _with("clean_bookings", "clean_room_inventory") + """, nights AS (
  SELECT hotel_id, unnest(generate_series(CAST(checkin_date AS TIMESTAMP), CAST(checkout_date AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night
  FROM clean_bookings WHERE booking_status = 'Confirmed' AND checkout_date > checkin_date)
, sold AS (SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, count(*) AS booked FROM nights GROUP BY 1, 2)
, rep AS (SELECT hotel_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(occupied_rooms) AS occ FROM clean_room_inventory GROUP BY 1, 2)
SELECT coalesce(s.hotel_id, r.hotel_id) AS hotel_id, coalesce(s.month, r.month) AS month,
       CAST(coalesce(s.booked, 0) AS BIGINT) AS booked_room_nights, CAST(coalesce(r.occ, 0) AS BIGINT) AS reported_occupied,
       CAST(coalesce(r.occ, 0) - coalesce(s.booked, 0) AS BIGINT) AS unbooked_occupied,
       CASE WHEN r.occ IS NULL OR r.occ = 0 THEN NULL
            ELSE CAST(CAST((2 * coalesce(s.booked, 0) * 10000 + r.occ) // (2 * r.occ) AS DECIMAL(38,0)) / 10000 AS DECIMAL(12,4)) END AS booked_share
FROM sold s FULL OUTER JOIN rep r ON s.hotel_id = r.hotel_id AND s.month = r.month"""
