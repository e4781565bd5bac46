"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_epoch_day(timestamp: str) -> str:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    micros = f"unix_micros({timestamp})"
    return f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date({utc_epoch_day(timestamp)})"


def utc_week_start(timestamp: str) -> str:
    """Return the ``utc_epoch_day`` of the Monday of a timestamp's week. Day 0 was a Thursday."""
    return f"({utc_epoch_day(timestamp)} - pmod({utc_epoch_day(timestamp)} + 3, 7))"
