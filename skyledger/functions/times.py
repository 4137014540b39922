"""Helpers for dates and wall-clock timestamps.

The tables store ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert
such values through the session time zone, which shifts any that fall in a daylight-saving gap.
The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    trunc,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Range of epoch seconds that fall within the years 1 to 9999 in every time zone.
_FIRST_EPOCH_SECOND = -62_135_510_400
_LAST_EPOCH_SECOND = 253_402_214_399

_YEAR_PATTERN = r"^(?!0000)\d{4}"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d?-\d\d?\z"
_TIME_PATTERN = _YEAR_PATTERN + r"-\d\d-\d\d \d\d:\d\d:\d\d\z"
_OFFSET_TIME_PATTERN = (
    _YEAR_PATTERN + r"-\d\d-\d\dT\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)\z"
)


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of ``start`` to the month of ``end``, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [add_months(start, offset) for offset in range(num_months)]


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def truncate_to_month(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def to_micros(moment: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return call_function("div", moment - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    return expr(_EPOCH) + expr(_MICROSECOND) * micros


def floor_to_interval(micros: Column, interval: timedelta) -> Column:
    """Round ``micros`` down to a multiple of ``interval``, in microseconds."""
    return micros - pmod(micros, lit(timedelta_to_micros(interval)))


def slot_start(moment: Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its ``interval``-sized bucket, such as the start of the hour."""
    return from_micros(floor_to_interval(to_micros(moment), interval))


def from_epoch_seconds(seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to wall-clock time in ``time_zone`` at second precision, or null if out of range."""
    utc_timestamp = from_micros(floor(seconds) * 1_000_000)
    return when(
        seconds.between(_FIRST_EPOCH_SECOND, _LAST_EPOCH_SECOND),
        convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date; zero padding of the month and day is optional."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_offset_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` followed by a UTC offset, keeping the wall-clock time and dropping the offset."""
    return when(
        text.rlike(_OFFSET_TIME_PATTERN),
        substring(text, 1, len("yyyy-MM-ddTHH:mm")).try_cast("timestamp_ntz"),
    )


def format_time(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(moment.cast("string"), ".", 1)
