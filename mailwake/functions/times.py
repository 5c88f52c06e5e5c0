"""Parse, truncate and format timestamps. Day, week and month boundaries follow the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_trunc,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from mailwake.functions import ColumnOrName, as_column
from mailwake.functions.text import null_to_empty
from mailwake.vocabulary import EARLIEST_DAY

# The 12-hour format has no AM/PM marker. It is ambiguous and exists only for legacy consumers that expect it.
CLOCK_FORMATS = {"24h": "yyyy-MM-dd HH:mm:ss", "12h": "yyyy-MM-dd hh:mm:ss"}

MICROSECOND = timedelta(microseconds=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_SQL_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}( {_TIME_PATTERN})?\z"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}([T ]{_TIME_PATTERN}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\z"
)
_EPOCH_SECONDS_PATTERN = r"\A\d{9,10}\z"


def truncate_to_second(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return date_trunc("second", time)


def truncate_to_week(time: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return trunc(to_date(time), "week")


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(time), "month")


def format_month(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``, or ``''`` for null."""
    return null_to_empty(date_format(time, "yyyy-MM"))


def time_bucket(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_size`` that contains the timestamp."""
    return floor(unix_seconds(time) / bucket_size.total_seconds())


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Add the exact duration ``offset`` to a timestamp."""
    return timestamp_micros(unix_micros(time) + offset // MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return call_function("div", unix_micros(end) - unix_micros(start), lit(1_000_000))


def is_plausible_time(time: ColumnOrName) -> Column:
    """Return whether an event time is non-null and on or after ``EARLIEST_DAY``. Never returns null."""
    timestamp = as_column(time)
    return timestamp.isNotNull() & (timestamp >= EARLIEST_DAY.isoformat())


def format_time(time: ColumnOrName, clock: str = "24h") -> Column:
    """Format a timestamp for export files. Null stays null."""
    if clock not in CLOCK_FORMATS:
        raise ValueError(
            f"unknown clock {clock!r}; choose from {', '.join(CLOCK_FORMATS)}"
        )
    return date_format(time, CLOCK_FORMATS[clock])


def parse_provider_time(column: ColumnOrName) -> Column:
    """Parse epoch seconds, a date, or an ISO-8601 or SQL timestamp to second precision. Anything else is null.

    The format is validated first because Spark's cast also accepts fragments such as ``2024`` or ``10:15``.
    """
    text = as_column(column).cast("string")
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        truncate_to_second(text.try_cast("timestamp")),
    ).when(
        text.rlike(_EPOCH_SECONDS_PATTERN), timestamp_seconds(text.try_cast("bigint"))
    )


def parse_rundate(column: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss]``. Return null for zero dates, invalid dates and any other text."""
    text = as_column(column)
    return when(text.rlike(_SQL_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
