"""UTC time arithmetic in integer microseconds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    greatest,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

MINUTE, HOUR, DAY = 60, 3600, 86400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def seconds_to_micros(seconds: float) -> int:
    """Convert a duration from seconds to microseconds."""
    return round(seconds * 1_000_000)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return (aware - EPOCH) // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def before(dt: datetime, seconds: float) -> datetime:
    """Return the UTC datetime ``seconds`` before ``dt``."""
    return from_micros(to_micros(dt) - seconds_to_micros(seconds))


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(dt)))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division, avoiding the precision loss of doubles."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def period_number(time: Column | str, seconds: float) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``time``."""
    return floor_div(unix_micros(time), seconds_to_micros(seconds))


def next_period_number(time: Column | str, seconds: float) -> Column:
    """Return the index of the first period that starts at or after ``time``."""
    return floor_div(
        unix_micros(time) + (seconds_to_micros(seconds) - 1), seconds_to_micros(seconds)
    )


def period_start(index: Column, seconds: float) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * seconds_to_micros(seconds))


def floor_time(time: Column | str, seconds: float) -> Column:
    """Round ``time`` down to a multiple of ``seconds``."""
    return period_start(period_number(time, seconds), seconds)


def ceil_time(time: Column | str, seconds: float) -> Column:
    """Round ``time`` up to a multiple of ``seconds``."""
    return period_start(next_period_number(time, seconds), seconds)


def add_seconds(time: Column | str, seconds: float) -> Column:
    """Add ``seconds`` to ``time``."""
    return timestamp_micros(unix_micros(time) + seconds_to_micros(seconds))


def watermark_time(time: Column | str) -> Column:
    """Clamp ``time`` to after the epoch, since Spark's initial watermark drops rows at or before the epoch."""
    return greatest(time, timestamp_literal(from_micros(1)))


def gap_seconds(earlier: Column | str, later: Column | str) -> Column:
    """Return the fractional seconds elapsed from ``earlier`` to ``later``."""
    return (unix_micros(later) - unix_micros(earlier)) / 1e6


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def iso_time(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601, e.g. ``2026-03-11T12:19:58+00:00``, with six fractional digits if non-zero."""
    micros_of_day = pmod(unix_micros(time), lit(seconds_to_micros(DAY)))
    second = floor_div(micros_of_day, seconds_to_micros(1))
    fraction = micros_of_day % seconds_to_micros(1)
    return concat(
        utc_day(time).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor(second / HOUR),
            floor(second / 60) % 60,
            second % 60,
        ),
        when(fraction != 0, format_string(".%06d", fraction)).otherwise(""),
        lit("+00:00"),
    )


def ntz_to_utc(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to a timestamp, interpreting it as UTC."""
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(20,6)"))
