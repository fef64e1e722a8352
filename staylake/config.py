"""Business rules of the warehouse: category domains, numeric bounds and the reporting period.

Every cleaning and reject rule reads its constants from a :class:`Rules` value, so a deployment
can widen a domain or move the period without touching the transforms. The defaults are the
rules the warehouse has always applied.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Cities the chain operates in; a hotel or booking elsewhere is invalid.
CITIES = ("Hyderabad", "Bengaluru", "Delhi", "Mumbai", "Chennai")
# Sellable room categories.
ROOM_TYPES = ("Standard", "Deluxe", "Suite", "Family")
# Market segments; anything else is reported as the default segment.
SEGMENTS = ("Leisure", "Corporate", "Group")
# Booking states; anything else is reported as the default state.
STATUSES = ("Confirmed", "Cancelled")
# Payment states.
PAY_STATUSES = ("Paid", "Failed", "Refunded")

# Booking channel synonyms, compared after trim + upper-case, and their canonical names.
CHANNEL_SYNONYMS = (
    (("OTA", "ONLINE TRAVEL AGENTS"), "OTA"),
    (("DIRECT",), "Direct"),
    (("CORPORATE",), "Corporate"),
)
CHANNEL_DEFAULT = "Other"
SEGMENT_DEFAULT = "Leisure"
STATUS_DEFAULT = "Confirmed"

# Reject reasons written to the quarantine, one per entity.
REASONS = {
    "hotels": "INVALID_HOTEL_FIELDS",
    "room_types": "INVALID_ROOMTYPE_OR_FK",
    "bookings": "INVALID_BOOKING_OR_FK",
    "payments": "INVALID_PAYMENT_OR_FK",
    "room_inventory": "INVALID_INVENTORY_OR_FK",
}


@dataclass(frozen=True)
class Rules:
    """Constants used by the silver rules. Ranges are inclusive."""

    cities: tuple[str, ...] = CITIES
    room_types: tuple[str, ...] = ROOM_TYPES
    segments: tuple[str, ...] = SEGMENTS
    statuses: tuple[str, ...] = STATUSES
    pay_statuses: tuple[str, ...] = PAY_STATUSES
    channel_synonyms: tuple = CHANNEL_SYNONYMS
    channel_default: str = CHANNEL_DEFAULT
    segment_default: str = SEGMENT_DEFAULT
    status_default: str = STATUS_DEFAULT
    period_start: dt.date = dt.date(2025, 7, 1)
    period_end: dt.date = dt.date(2025, 12, 31)
    hotel_rooms: tuple[int, int] = (10, 500)
    base_rate: tuple[int, int] = (1000, 50000)
    nights: tuple[int, int] = (1, 30)
    nightly_price: tuple[int, int] = (500, 100000)
    available_rooms: tuple[int, int] = (1, 1000)
    reasons: dict = field(default_factory=lambda: dict(REASONS))

    def months_in_period(self) -> int:
        """Number of calendar months the reporting period touches; bounds every gold table."""
        s, e = self.period_start, self.period_end
        return (e.year - s.year) * 12 + (e.month - s.month) + 1


DEFAULT_RULES = Rules()
