"""UTC date parts computed with integer arithmetic on epoch microseconds.

Arithmetic keeps results independent of the session time zone, which the caller owns.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def local_micros(us: Column, zone: str = "UTC") -> Column:
    """Epoch microseconds shifted to wall-clock time in ``zone``, so that the UTC helpers
    below yield that zone's date and hour. ``from_utc_timestamp`` shifts by the zone's
    offset at that instant (daylight saving included), independently of the session zone.
    """
    if zone in ("UTC", "Z", "+00:00"):
        return us
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(us), zone))


def micros_to_date(us: Column) -> Column:
    """``yyyy-MM-dd`` of an epoch-microsecond instant, in UTC."""
    return F.date_from_unix_date(F.floor(us / F.lit(MICROS_PER_DAY)).cast("int")).cast("string")


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def micros_to_hour(us: Column) -> Column:
    """``HH`` (00-23) of an epoch-microsecond instant, in UTC."""
    return _two_digits(F.floor(F.pmod(us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)))


def micros_to_hour_minute(us: Column) -> Column:
    """``HH:mm`` of an epoch-microsecond instant, in UTC."""
    minute = F.floor(F.pmod(us, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    return F.concat(micros_to_hour(us), F.lit(":"), _two_digits(minute))


def validate_day(day: str) -> str:
    """Return ``day`` if it is a real ``yyyy-MM-dd`` calendar date, else raise ``ValueError``."""
    if not isinstance(day, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", day, re.ASCII):
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}")
    _dt.date.fromisoformat(day)
    return day


def previous_day(day: str) -> str:
    """The calendar day before ``day`` (``2024-03-01`` gives ``2024-02-29``)."""
    return (_dt.date.fromisoformat(validate_day(day)) - _dt.timedelta(days=1)).isoformat()


def parse_cut_time(cut: str) -> _dt.datetime:
    """Parse a cut time such as ``2024-03-08 00:00:00`` (UTC) into an aware datetime."""
    text = cut.strip()
    if text.endswith("UTC"):
        text = text[:-3].strip()
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value


def cut_micros(cut: str) -> int:
    """Epoch microseconds of a cut time given as text."""
    delta = parse_cut_time(cut) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
