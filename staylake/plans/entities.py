"""Declarative specs of the five silver entities.

An entity is described by: how each raw column is normalised, the key and ranking that pick one
row per key, the parent whose keys it must match, the keep rules (all must be TRUE on the
normalised top row) and the reject rules by the column they judge (any one TRUE on a raw row sends
it to quarantine).
Keep and reject are two separate lists on purpose; see :mod:`staylake.functions.predicates`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.config import Rules
from staylake.functions import (
    allowed_values,
    blank_to_null,
    date_window,
    default_category,
    map_synonyms,
    missing_key,
    not_allowed,
    not_before,
    numeric_range,
    outside_range,
    repair_nights,
    title_case,
    trim_spaces,
    upper_trim,
    within,
)
from staylake.schemas import BRONZE


@dataclass(frozen=True)
class Entity:
    name: str
    raw: str
    key: str | None
    rank_by: str | None
    parent: str | None
    fk: str | None
    normalize: Callable[[Rules], dict[str, Column]]
    keep: Callable[[Rules], list[Column]]
    reject: Callable[[Rules], dict[str, Column]]

    @property
    def columns(self) -> list[str]:
        return BRONZE[self.raw].fieldNames()

    @property
    def source_table(self) -> str:
        return f"bronze.{self.raw}"

    @property
    def target_table(self) -> str:
        return f"silver.{self.name}"


def _c(name: str) -> Column:
    return F.col(name)


def _title(name: str) -> Column:
    """Category as judged by reject rules: trimmed and title-cased, blanks kept as ''."""
    return title_case(trim_spaces(name))


# hotels -------------------------------------------------------------------------------------
def _hotels_normalize(r: Rules) -> dict[str, Column]:
    return {
        "hotel_id": trim_spaces("hotel_id"),
        "hotel_name": blank_to_null("hotel_name"),
        "city": title_case(blank_to_null("city")),
        "total_rooms": _c("total_rooms"),
    }


def _hotels_keep(r: Rules) -> list[Column]:
    return [allowed_values("city", r.cities), numeric_range("total_rooms", *r.hotel_rooms)]


def _hotels_reject(r: Rules) -> dict[str, Column]:
    return {
        "hotel_id": missing_key("hotel_id"),
        "city": not_allowed(_title("city"), r.cities),
        "total_rooms": outside_range("total_rooms", *r.hotel_rooms),
    }


# room types ---------------------------------------------------------------------------------
def _room_types_normalize(r: Rules) -> dict[str, Column]:
    return {
        "room_type_id": trim_spaces("room_type_id"),
        "hotel_id": trim_spaces("hotel_id"),
        "room_type": title_case(blank_to_null("room_type")),
        "base_rate": _c("base_rate"),
    }


def _room_types_keep(r: Rules) -> list[Column]:
    return [allowed_values("room_type", r.room_types), numeric_range("base_rate", *r.base_rate)]


def _room_types_reject(r: Rules) -> dict[str, Column]:
    return {
        "room_type_id": missing_key("room_type_id"),
        "room_type": not_allowed(_title("room_type"), r.room_types),
        "base_rate": outside_range("base_rate", *r.base_rate),
    }


# bookings -----------------------------------------------------------------------------------
def _bookings_normalize(r: Rules) -> dict[str, Column]:
    return {
        "booking_id": trim_spaces("booking_id"),
        "hotel_id": trim_spaces("hotel_id"),
        "city": title_case(blank_to_null("city")),
        "room_type": title_case(blank_to_null("room_type")),
        "booking_date": _c("booking_date"),
        "checkin_date": _c("checkin_date"),
        "checkout_date": _c("checkout_date"),
        "nights": repair_nights("nights", "checkin_date", "checkout_date"),
        "booking_channel": map_synonyms(upper_trim("booking_channel"), r.channel_synonyms, r.channel_default),
        "market_segment": default_category(_title("market_segment"), r.segments, r.segment_default),
        "booking_status": default_category(_title("booking_status"), r.statuses, r.status_default),
        "room_price_per_night": _c("room_price_per_night"),
        "total_amount": _c("total_amount"),
    }


def _bookings_keep(r: Rules) -> list[Column]:
    # Channel, segment and status always pass after defaulting, so they carry no keep test.
    return [
        allowed_values("city", r.cities),
        allowed_values("room_type", r.room_types),
        date_window("checkin_date", r.period_start, r.period_end),
        not_before("checkout_date", "checkin_date"),
        numeric_range("nights", *r.nights),
        numeric_range("room_price_per_night", *r.nightly_price),
        numeric_range("total_amount", lo=0),
    ]


def _bookings_reject(r: Rules) -> dict[str, Column]:
    # Status is judged before defaulting, so an unknown status is quarantined although the
    # keep path turns it into the default status. Prices above the keep range are not rejected.
    return {
        "booking_id": missing_key("booking_id"),
        "city": not_allowed(_title("city"), r.cities),
        "room_type": not_allowed(_title("room_type"), r.room_types),
        "booking_status": not_allowed(_title("booking_status"), r.statuses),
        "checkin_date": ~date_window("checkin_date", r.period_start, r.period_end),
        "checkout_date": _c("checkout_date") < _c("checkin_date"),
        "room_price_per_night": _c("room_price_per_night") < F.lit(r.nightly_price[0]),
        "total_amount": _c("total_amount") < F.lit(0),
    }


# payments -----------------------------------------------------------------------------------
def _payments_normalize(r: Rules) -> dict[str, Column]:
    return {
        "payment_id": trim_spaces("payment_id"),
        "booking_id": trim_spaces("booking_id"),
        "payment_status": _title("payment_status"),
        "paid_amount": _c("paid_amount"),
        "payment_date": _c("payment_date"),
    }


def _payments_keep(r: Rules) -> list[Column]:
    return [allowed_values("payment_status", r.pay_statuses), numeric_range("paid_amount", lo=0)]


def _payments_reject(r: Rules) -> dict[str, Column]:
    return {
        "payment_id": missing_key("payment_id"),
        "payment_status": not_allowed(_title("payment_status"), r.pay_statuses),
        "paid_amount": _c("paid_amount") < F.lit(0),
    }


# room inventory -----------------------------------------------------------------------------
def _inventory_normalize(r: Rules) -> dict[str, Column]:
    return {
        "hotel_id": trim_spaces("hotel_id"),
        "date": _c("date"),
        "available_rooms": _c("available_rooms"),
        "occupied_rooms": _c("occupied_rooms"),
    }


def _inventory_keep(r: Rules) -> list[Column]:
    return [
        date_window("date", r.period_start, r.period_end),
        numeric_range("available_rooms", *r.available_rooms),
        within("occupied_rooms", 0, "available_rooms"),
    ]


def _inventory_reject(r: Rules) -> dict[str, Column]:
    # Capacity above the keep range is not quarantined.
    return {
        "date": ~date_window("date", r.period_start, r.period_end),
        "available_rooms": _c("available_rooms") < F.lit(r.available_rooms[0]),
        "occupied_rooms": (_c("occupied_rooms") < F.lit(0)) | (_c("occupied_rooms") > _c("available_rooms")),
    }


HOTELS = Entity("hotels", "hotels_raw", "hotel_id", "total_rooms", None, None,
                _hotels_normalize, _hotels_keep, _hotels_reject)
ROOM_TYPES = Entity("room_types", "room_types_raw", "room_type_id", "base_rate", "hotels", "hotel_id",
                    _room_types_normalize, _room_types_keep, _room_types_reject)
BOOKINGS = Entity("bookings", "bookings_raw", "booking_id", "booking_date", "hotels", "hotel_id",
                  _bookings_normalize, _bookings_keep, _bookings_reject)
PAYMENTS = Entity("payments", "payments_raw", "payment_id", "payment_date", "bookings", "booking_id",
                  _payments_normalize, _payments_keep, _payments_reject)
ROOM_INVENTORY = Entity("room_inventory", "room_inventory_raw", None, None, "hotels", "hotel_id",
                        _inventory_normalize, _inventory_keep, _inventory_reject)

ENTITIES = {e.name: e for e in (HOTELS, ROOM_TYPES, BOOKINGS, PAYMENTS, ROOM_INVENTORY)}
# Parents before children.
BUILD_ORDER = ("hotels", "room_types", "bookings", "payments", "room_inventory")
PARENT_KEY = {"hotels": "hotel_id", "bookings": "booking_id"}
