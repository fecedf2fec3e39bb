"""Timezone-naive timestamps: literals, arithmetic, strict parsing and formatting.

Timestamps are passed between Python and Spark as epoch microseconds. PySpark would otherwise
interpret a naive ``datetime`` in the host's local time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_format,
    lit,
    timestamp_micros,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    when,
)

from tagflow.functions.numbers import floor_div

TimeLike = datetime | str

TEN_MINUTES = timedelta(minutes=10)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Timestamp format for file names.
STAMP_FORMAT = "yyyyMMddHHmmss"

# Timestamp formats for SQL text and CSV fields, keyed by precision.
SQL_TIME_FORMATS = {
    "day": "yyyy-MM-dd",
    "second": "yyyy-MM-dd HH:mm:ss",
    "millisecond": "yyyy-MM-dd HH:mm:ss.SSS",
    "microsecond": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_DATETIME_TO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d"
_SECONDS_PATTERN = r"(?::\d\d(?:\.\d{1,6})?)"


def as_datetime(time: TimeLike) -> datetime:
    """Convert an ISO string (seconds optional) or a ``datetime`` to a naive UTC ``datetime``."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def to_micros(value: TimeLike | timedelta) -> int:
    """Convert a duration to microseconds, or a timestamp to epoch microseconds."""
    duration = value if isinstance(value, timedelta) else as_datetime(value) - _EPOCH
    return duration // _MICROSECOND


def from_micros(micros: int) -> datetime:
    return _EPOCH + micros * _MICROSECOND


def time_literal(time: TimeLike) -> Column:
    return timestamp_micros(lit(to_micros(time)))


def time_or_now(time: Column, now: TimeLike | None = None) -> Column:
    """Return ``time``, or the current timestamp if null. Pass ``now`` for reproducible runs."""
    return coalesce(time, current_timestamp() if now is None else time_literal(now))


def period_index(time: Column, length: timedelta) -> Column:
    """Return the index, counted from the epoch, of the ``length`` period containing ``time``."""
    return floor_div(unix_micros(time), to_micros(length))


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start of the period at ``index``; the inverse of :func:`period_index`."""
    return timestamp_micros(index.cast("long") * to_micros(length))


def floor_time(time: Column, length: timedelta) -> Column:
    """Truncate ``time`` to the start of its period, such as the hour or the day."""
    return period_start(period_index(time, length), length)


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / 1e6


def parse_time(text: Column, seconds_optional: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; null if invalid."""
    regex = (
        _DATETIME_TO_MINUTE_PATTERN
        + _SECONDS_PATTERN
        + (r"?\z" if seconds_optional else r"\z")
    )
    return when(text.rlike(regex), text.try_cast("timestamp"))


def format_stamp(time: Column, pattern: str = STAMP_FORMAT) -> Column:
    """Format a timestamp for a file name. Fractional seconds are truncated."""
    return date_format(time, pattern)


def parse_stamp(text: Column) -> Column:
    """Parse a 14-digit file name timestamp; null if invalid."""
    return when(
        text.rlike(r"\A(?!0000)\d{14}\z"), try_to_timestamp(text, lit(STAMP_FORMAT))
    )


def format_sql_time(time: Column, precision: str = "millisecond") -> Column:
    """Format a timestamp as SQL text, truncated to a precision from ``SQL_TIME_FORMATS``."""
    return date_format(time, SQL_TIME_FORMATS[precision])


def format_exact_time(time: Column) -> Column:
    """Format a timestamp with three fractional digits, or six if three would lose precision."""
    is_whole_millisecond = unix_micros(time) == unix_millis(time) * 1000
    ms_text = format_sql_time(time, "millisecond")
    us_text = format_sql_time(time, "microsecond")
    return when(is_whole_millisecond, ms_text).otherwise(us_text)
