"""Audit helpers: the JSON payload of a rejected row, run ids and log messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_LIMIT = 1000


def row_to_json(columns: Sequence[str]) -> Column:
    """The given raw columns as one JSON object, values untrimmed, NULL fields kept as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def run_id_now(now: dt.datetime | None = None) -> str:
    """A run id: the UTC time as ``YYYYMMDDTHHMMSSZ``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def audit_message(pairs: Sequence[tuple[str, int]] | str | None) -> str:
    """``name=count`` pairs joined with ``'; '``; a missing message is empty; capped at 1,000 characters."""
    if pairs is None:
        text = ""
    elif isinstance(pairs, str):
        text = pairs
    else:
        text = "; ".join(f"{name}={count}" for name, count in pairs)
    return text[:MESSAGE_LIMIT]
