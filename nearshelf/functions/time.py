"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to an integer number of microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``, from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_microseconds(width))
    return F.call_function("div", micros - F.pmod(micros, width_micros), width_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def age_in(unit: timedelta, now: datetime) -> Column:
    """Return the time from ``occurred_at`` to ``now`` as a fractional multiple of ``unit``."""
    return (F.unix_micros(F.lit(now)) - F.unix_micros("occurred_at")) / to_microseconds(
        unit
    )


def is_late_arrival(allowed_lateness: timedelta) -> Column:
    """Return true if ``arrived_at`` is more than ``allowed_lateness`` after ``occurred_at``."""
    return F.unix_micros("arrived_at") - F.unix_micros("occurred_at") > to_microseconds(
        allowed_lateness
    )
