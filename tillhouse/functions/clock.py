"""Date and time arithmetic on timezone-naive timestamps.

The source records local times without a time zone. ``date_format``, ``date_trunc`` and ``timestampdiff``
convert such values through the session time zone, which shifts those that fall in a daylight-saving gap.
These expressions avoid those functions, so results are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.numbers import HOURS, integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, keeping its local time and dropping any time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return to_calendar_date(timestamp).cast("timestamp_ntz")


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add seconds to a timestamp. The offset may be negative or span multiple days."""
    return as_column(timestamp) + as_column(seconds) * F.expr("INTERVAL 1 SECOND")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_seconds(start_of_day(timestamp), F.hour(timestamp) * SECONDS_PER_HOUR)


def truncate_to_second(timestamp: ColumnOrName) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return add_seconds(
        hour_start(timestamp), F.minute(timestamp) * 60 + F.second(timestamp)
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(to_calendar_date(timestamp), "month")


def weekday_number(timestamp: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(to_calendar_date(timestamp)) - 1


def start_of_sunday_week(day: ColumnOrName) -> Column:
    """Return the first day of the Sunday-to-Saturday week containing ``day``."""
    return F.date_sub(day, weekday_number(day))


def iso_year_week(day: ColumnOrName) -> Column:
    """Format a date as its ISO week-year and two-digit week: 2021-01-03 gives ``2020-53``."""
    year = F.extract(F.lit("YEAROFWEEK"), as_column(day))
    return F.format_string("%04d-%02d", year, F.weekofyear(day))


def interval_to_seconds(duration: ColumnOrName) -> Column:
    """Convert a day-time interval to exact decimal seconds."""
    return as_column(duration).cast("decimal(18,6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact elapsed seconds, including the fractional part."""
    return interval_to_seconds(as_column(end) - as_column(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours, rounded half up to two decimal places."""
    return (seconds_between(start, end) / SECONDS_PER_HOUR).cast(HOURS)


def format_time_of_day(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``, modulo 24 hours: -1 gives ``23:59:59``."""
    second_of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.concat(
        format_minutes(integer_divide(second_of_day, 60)),
        F.lit(":"),
        _pad_two_digits(second_of_day % 60),
    )


def format_minutes(minutes: ColumnOrName) -> Column:
    """Format minutes as ``HH:mm`` without wrapping. Parts are truncated to two characters: 102 hours gives ``10``."""
    hours = integer_divide(minutes, 60)
    remaining_minutes = as_column(minutes) % 60
    return F.concat(
        _pad_two_digits(hours), F.lit(":"), _pad_two_digits(remaining_minutes)
    )


def format_hour_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's time of day as ``HH:mm``."""
    return F.concat(
        _pad_two_digits(F.hour(timestamp)),
        F.lit(":"),
        _pad_two_digits(F.minute(timestamp)),
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
