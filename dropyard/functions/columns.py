"""Scalar helpers on plain columns: SKU normalization, money and time rules."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamped(value: int | None, default: int, low: int, high: int) -> int:
    """``value`` (``default`` when None) within ``low`` and ``high``."""
    return min(max(int(default if value is None else value), low), high)

from dropyard.schemas import MONEY

# Every Unicode white-space character, plus the ASCII information separators
# (U+001C..U+001F) that Python's str.split() also treats as white space.
WHITE_SPACE = r"[\s\p{IsWhite_Space}\x{1c}-\x{1f}]+"

#: Fulfillment statuses that count an order as fulfilled.
FULFILLED_STATUSES = ("FULFILLED", "PARTIALLY_FULFILLED")

#: Default "now" for reports that need one.
DEFAULT_AS_OF = "2026-07-15T00:00:00Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_sku(c: Column | str) -> Column:
    """NULL becomes empty, every white-space character is removed, then upper-cased."""
    return F.upper(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITE_SPACE, ""))


def nonblank(c: Column | str) -> Column:
    """True when the text is not NULL and not empty after trimming white space."""
    return F.coalesce(F.length(F.regexp_replace(_col(c), WHITE_SPACE, "")) > 0, F.lit(False))


def order_value(current_total: Column | str = "current_total_price", total: Column | str = "total_price") -> Column:
    """Revenue of an order: the current total, the total where that is NULL, else 0."""
    return F.coalesce(_col(current_total), _col(total), F.lit(0).cast(MONEY))


def profit_base(current_total: Column | str = "current_total_price", total: Column | str = "total_price") -> Column:
    """Order total used for profit: the current total unless NULL or zero, else the total, else 0."""
    cur = _col(current_total)
    return F.coalesce(F.when(cur != 0, cur), _col(total), F.lit(0).cast(MONEY))


def fulfilled(status: Column | str = "fulfillment_status") -> Column:
    """Upper-cased status is FULFILLED or PARTIALLY_FULFILLED; NULL is unfulfilled."""
    return F.coalesce(F.upper(_col(status)).isin(*FULFILLED_STATUSES), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def as_timestamp(value: str | datetime | None) -> Column:
    """A timestamp literal from ISO-8601 text or a datetime, read as an instant."""
    if value is None:
        return F.lit(None).cast("timestamp")
    if isinstance(value, datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        value = value.astimezone(timezone.utc).isoformat()
    return F.lit(str(value)).cast("timestamp")
