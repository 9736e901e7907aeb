"""Date, month and UTC timestamp helpers.

Timestamps are bucketed into days and windows using epoch arithmetic, so results do not depend on
the session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    try_add,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_PATTERN = r"[0-9]{4}-(0[1-9]|1[0-2])"

# Largest epoch millisecond value that fits in a timestamp's 64-bit microseconds.
_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000

# Offset in microseconds, larger than the span from year 1 to the epoch. Its day count is divisible by every integer
# from 1 to 16, so it preserves window boundaries for common window durations.
_STREAM_CLOCK_OFFSET_MICROS = 720_720 * DAY * 1_000_000


def utc_instant(moment: str | dt.datetime) -> dt.datetime:
    """Parse an ISO date or timestamp as a timezone-aware datetime, defaulting to UTC."""
    parsed = dt.datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.UTC)


def as_date(day: str | dt.date) -> dt.date:
    """Parse an ISO date, raising ``ValueError`` if it is malformed."""
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its UTC-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def to_stream_clock(timestamp: Column | str) -> Column:
    """Shift an event time forward by about two thousand years for watermarking.

    Spark's initial watermark is the epoch, so it would otherwise drop events at or before the epoch as late,
    including those with a zero placeholder timestamp.
    """
    return timestamp_micros(
        try_add(unix_micros(timestamp), lit(_STREAM_CLOCK_OFFSET_MICROS))
    )


def from_stream_clock(timestamp: Column | str) -> Column:
    """Reverse the shift applied by ``to_stream_clock``."""
    return timestamp_micros(unix_micros(timestamp) - _STREAM_CLOCK_OFFSET_MICROS)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return timestamp_millis(
        when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month, which is how tables represent months."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a month index that is consecutive across years, for month differences and range frames."""
    return year(date) * 12 + month(date)


def month_label(date: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(date, "yyyy-MM")


def parse_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return when(text.rlike(rf"\A{DAY_PATTERN}\z"), text.try_cast("date"))


def parse_month(text: Column) -> Column:
    """Parse a strict ``YYYY-MM`` string as the first day of the month, returning null if it is invalid."""
    return when(text.rlike(rf"\A{MONTH_PATTERN}\z"), text.try_cast("date"))


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a date, for use with ``withColumns``."""
    return {**month_parts(date), "day": dayofmonth(date)}


def month_parts(date: Column | str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date, for use with ``withColumns``."""
    return {"year": year(date), "month": month(date)}


def hour_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract UTC ``year``, ``month``, ``day`` and ``hour`` from a timestamp, for use with ``withColumns``."""
    return {
        **calendar_parts(utc_date(timestamp)),
        "hour": _extract_time_part(timestamp, HOUR, DAY),
    }


def minute_parts(timestamp: Column | str) -> dict[str, Column]:
    """Extract the ``hour_parts`` columns and ``minute`` from a timestamp."""
    return {
        **hour_parts(timestamp),
        "minute": _extract_time_part(timestamp, MINUTE, HOUR),
    }


def _extract_time_part(
    timestamp: Column | str, unit_seconds: int, period_seconds: int
) -> Column:
    return (pmod(unix_seconds(timestamp), lit(period_seconds)) / unit_seconds).cast(
        "int"
    )
