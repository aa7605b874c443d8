"""Date parsing and date-part expressions, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    last_day,
    lit,
    month,
    pmod,
    regexp_replace,
    replace,
    trim,
    unix_micros,
    when,
)

# Each pattern is a regex that must match the whole string, with named groups year, month and day.
ISO_DATE_PATTERN = r"(?<year>[0-9]{4})-(?<month>[0-9]{2})-(?<day>[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
MONTH_FIRST_DATE_PATTERN = r"(?<month>[0-9]{1,2})/(?<day>[0-9]{1,2})/(?<year>[0-9]{4})"
EXPORT_DATE_PATTERNS = (ISO_DATE_PATTERN, MONTH_FIRST_DATE_PATTERN)

MICROSECONDS_PER_DAY = 86_400_000_000


def parse_date(text: Column, patterns: Sequence[str] = EXPORT_DATE_PATTERNS) -> Column:
    """Parse the trimmed text with the first pattern that yields a valid date, or return null if none does."""
    trimmed = trim(text)
    return coalesce(
        *(_parse_date_pattern(trimmed, rf"\A(?:{pattern})\z") for pattern in patterns)
    )


def _parse_date_pattern(text: Column, pattern: str) -> Column:
    iso_text = when(
        text.rlike(pattern), regexp_replace(text, pattern, "${year}-${month}-${day}")
    )
    # Reject year 0, which Spark accepts but is not a valid calendar year.
    return replace(iso_text, lit("0000-"), lit("none-")).try_cast("date")


def scaled_day(date: Column) -> Column:
    """Scale the day of the month from 0 (first day) to 1 (last day)."""
    return (dayofmonth(date) - 1) / (dayofmonth(last_day(date)) - 1)


def scaled_month(date: Column) -> Column:
    """Scale the month from 0 (January) to 1 (December)."""
    return (month(date) - 1) / 11


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROSECONDS_PER_DAY))
    return date_from_unix_date((midnight_micros / MICROSECONDS_PER_DAY).cast("int"))


def is_more_than_days_after(timestamp: Column, start: Column, days: int) -> Column:
    """Check whether `timestamp` is more than `days` times 24 hours after `start`."""
    return unix_micros(timestamp) - days * MICROSECONDS_PER_DAY > unix_micros(start)
