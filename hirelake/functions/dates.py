"""Date and time helpers. Days, weeks and months are in UTC regardless of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    trunc,
    try_to_date,
    unix_date,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Publication date format used by job boards, such as "9 March 2026". Spark's parser also accepts signs, extra
# digits and the year 0000, so values are validated against the regex first.
POSTED_DATE_FORMAT = "d MMMM yyyy"
POSTED_DATE_PATTERN = r"\A\d{1,2} [A-Za-z]+ (?!0000)\d{4}\z"

# Capture date format used by scrapers in snapshot paths.
PATH_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def parse_posted_date(text: Column) -> Column:
    """Parse a publication date, returning null for other formats and invalid dates."""
    return when(text.rlike(POSTED_DATE_PATTERN), try_to_date(text, POSTED_DATE_FORMAT))


def date_in_path(path: Column) -> Column:
    """Extract the first ``YYYY-MM-DD`` date from a path, returning null if it is missing or invalid."""
    return regexp_extract(
        path, f"(?={PATH_DATE_PATTERN})(?:0000|({PATH_DATE_PATTERN}))", 1
    ).try_cast("date")


def month_start(day: Column) -> Column:
    return trunc(day, "month")


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def to_utc_midnight(day: Column) -> Column:
    return timestamp_micros(unix_date(day).cast("long") * MICROS_PER_DAY)


def to_utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        epoch_period_index(timestamp, MICROS_PER_DAY).cast("int")
    )


def epoch_period_index(timestamp: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return _floor_divide(unix_micros(timestamp), period_micros)


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole seconds, rounded toward negative infinity."""
    return _floor_divide(micros_between(start, end), MICROS_PER_SECOND)


def add_hours(timestamp: Column, hours: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_datetime(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)
