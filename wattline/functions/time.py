"""Time conversions.

All instants are UTC ``timestamp`` values (the session zone is UTC).  Wall
clocks are ``timestamp_ntz``.  A meter's zone is a column; a missing zone
means UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_S = 86_400


def zone(tz: Column) -> Column:
    """The meter zone, UTC where unknown."""
    return F.coalesce(tz, F.lit("UTC"))


def to_local(ts: Column, tz: Column) -> Column:
    """UTC instant to the wall time of zone ``tz`` (``timestamp_ntz``).

    Relies on the session zone being UTC (``wattline.session.configure``).
    """
    return F.from_utc_timestamp(ts, tz).cast("timestamp_ntz")


def from_local(wall: Column, tz: Column) -> Column:
    """Wall time of zone ``tz`` to the UTC instant.

    An ambiguous autumn wall time takes the earlier instant; a skipped
    spring wall time maps to the instant after the jump.
    """
    return F.convert_timezone(tz, F.lit("UTC"), wall).cast("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds between two instants, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` plus a (possibly negative) number of seconds."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("long") * 1_000_000)


def add_days(ts: Column, days: Column | int) -> Column:
    """``ts`` plus whole days of 24 hours (instant arithmetic, not calendar)."""
    d = days if isinstance(days, Column) else F.lit(days)
    return add_seconds(ts, d.cast("long") * DAY_S)


def wall_hours(ts: Column, tz: Column, local_ts: Column) -> Column:
    """Wall hours that an hourly read stands for: its own, and the one skipped before it if the clock jumped forward.

    When the clock goes back, nothing is skipped, whichever of the repeated hours is missing.
    """
    before, expected = to_local(add_seconds(ts, -3600), tz), F.timestamp_add("HOUR", F.lit(-1), local_ts)
    return F.when(before < expected, F.array(expected, local_ts)).otherwise(F.array(local_ts))


def hour_ending(ts: Column) -> Column:
    """The hour ending that holds ``ts``: on-the-hour stamps stay, others round up."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.ceil(us / F.lit(HOUR_US)).cast("long") * HOUR_US)


def ntz_add_seconds(wall: Column, seconds: Column | int) -> Column:
    """Wall time plus seconds (``timestamp_ntz`` stays ``timestamp_ntz``)."""
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", s.cast("long"), wall)


def weekday(ts: Column) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(ts)


def parse_iso(text: Column) -> Column:
    """ISO-8601 text with a zone designator (Z or ±hh:mm) to a UTC instant; bad text gives null."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(text),
    )
