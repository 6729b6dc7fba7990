"""UTC time arithmetic that does not depend on the session time zone.

Spark renders and truncates timestamps in the session time zone.  Reports here
are defined in UTC, so hours, days and window bounds are computed from epoch
microseconds instead, which gives the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned ``[t, t + seconds)`` bucket holding ``ts``."""
    size = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / size) * size)


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return window_start(ts, 3_600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_parts(ts: Column | str) -> list[Column]:
    """Integer Year, Month, Day and Hour of ``ts`` in UTC."""
    day = utc_date(ts)
    hour = F.pmod(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR), F.lit(24)).cast("int")
    return [
        F.year(day).alias("Year"),
        F.month(day).alias("Month"),
        F.dayofmonth(day).alias("Day"),
        hour.alias("Hour"),
    ]


def format_utc_millis(ts: Column | str, session_time_zone: str = "UTC") -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text of ``ts`` in UTC (milliseconds truncated).

    The text is built from epoch arithmetic, as shifting a timestamp by the
    session's offset is an hour off around clock changes.  The result doesn't
    depend on ``session_time_zone``, which is accepted for older callers.
    """
    millis = F.floor(F.unix_micros(_col(ts)) / 1000)
    part = lambda unit, size, width: F.lpad(F.pmod(F.floor(millis / unit), F.lit(size)).cast("string"), width, "0")
    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"), part(3_600_000, 24, 2), F.lit(":"), part(60_000, 60, 2), F.lit(":"),
        part(1000, 60, 2), F.lit("."), part(1, 1000, 3), F.lit("Z"),
    )
