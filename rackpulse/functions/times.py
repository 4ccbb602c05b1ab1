"""Time expressions.

Internally, timestamps are bigint microseconds since 1970-01-01 UTC, in columns with a ``_us``
suffix. Time buckets and durations therefore use integer arithmetic, and results do not depend on
the session time zone or the run date. Output timestamps use ``timestamp_ntz``.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    rpad,
    sequence,
    substring,
    unix_date,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6}+)?+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def epoch_us(dt: date | datetime) -> int:
    """Convert a Python date or datetime to epoch microseconds, treating naive values as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_timestamp(micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * _to_column(micros)


def utc_now() -> Column:
    """Return the query's current timestamp as a ``timestamp_ntz`` in UTC."""
    return as_timestamp(unix_micros(current_timestamp()))


def as_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds."""
    seconds = (_to_column(timestamp) - expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * SECOND).cast("long")


def floor_to(
    micros: Column | str, step: Column | int, origin: Column | None = None
) -> Column:
    """Round ``micros`` down to a ``step`` boundary aligned to ``origin`` (default: the epoch)."""
    micros = _to_column(micros)
    return micros - pmod(micros if origin is None else micros - origin, step)


def ceil_to(micros: Column | str, step: int) -> Column:
    """Round ``micros`` up to a multiple of ``step``."""
    micros = _to_column(micros)
    return micros + pmod(-micros, step)


def hour_number(micros: Column | str) -> Column:
    """Return the number of whole hours since the epoch, for use as a partition value."""
    return (floor_to(micros, HOUR) / HOUR).cast("long")


def grid_between(start: Column, end: Column, step: Column | int) -> Column:
    """Return an array from ``start`` to ``end`` inclusive in ``step`` increments; null if empty."""
    return when(start <= end, sequence(start, end, lit(step).cast("long")))


def is_time_of_day(text: Column | str) -> Column:
    """Check for exactly ``HH:mm:ss`` with up to six fractional digits; null for null input."""
    return _to_column(text).rlike(rf"\A{_TIME_OF_DAY}\z")


def time_of_day_us(text: Column | str) -> Column:
    """Convert a string that passes :func:`is_time_of_day` to microseconds since midnight."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("long") for pos in (1, 4, 7)
    )
    fraction = rpad(substring(text, 10, 6), 6, "0").try_cast("long")
    return hours * HOUR + minutes * MINUTE + seconds * SECOND + fraction


def nearest_instant_us(text: Column | str, reference_us: Column) -> Column:
    """Resolve a time of day to the timestamp nearest ``reference_us``, the earlier one on ties."""
    half_day = DAY // 2
    return (
        reference_us
        + pmod(time_of_day_us(text) - reference_us + half_day, DAY)
        - half_day
    )


def dated_instant_us(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` to epoch microseconds; null for any other input."""
    epoch_day = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    timestamp_us = epoch_day * DAY + time_of_day_us(substring(text, 12, 15))
    return when(_to_column(text).rlike(rf"\A{_DATE} {_TIME_OF_DAY}\z"), timestamp_us)


def format_time_of_day(micros: Column | str) -> Column:
    """Format epoch microseconds as ``HH:mm:ss``."""
    return substring(as_timestamp(micros).cast("string"), 12, 8)
