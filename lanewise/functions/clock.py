"""Date and time column expressions.

Readings use local wall-clock time with no time zone. A *moment* is a date and time of day expressed as
whole seconds since 1970-01-01, so differences between moments are unaffected by daylight saving time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.functions.text import as_column

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TWO_DIGITS = " ".join(f"{number:02d}" for number in range(60))


def hour_of_day(time: Column | str = "time") -> Column:
    """Return the hour (0-23), or null if the time is null."""
    return F.hour(time).alias("hour_of_day")


def second_of_day(time: Column | str = "time") -> Column:
    """Return whole seconds since midnight."""
    return F.hour(time) * HOUR + F.minute(time) * 60 + F.second(time)


def time_text(time: Column | str = "time") -> Column:
    """Format the time as HH:mm:ss. Avoids ``date_format``, which is slower and uses the session time zone."""
    digits = F.split(F.lit(_TWO_DIGITS), " ")
    colon = F.lit(":")
    hour, minute, second = (
        F.get(digits, extract(time)) for extract in (F.hour, F.minute, F.second)
    )
    return F.concat(hour, colon, minute, colon, second).alias("time")


def moment(date: Column | str = "date", time: Column | str = "time") -> Column:
    """Return whole seconds since 1970-01-01 in local time, or null if the date or time is null."""
    return F.unix_date(date).cast("long") * DAY + second_of_day(time)


def hour_number(date: Column | str = "date", time: Column | str = "time") -> Column:
    """Return whole hours since 1970-01-01 in local time."""
    return F.unix_date(date).cast("long") * 24 + F.hour(time)


def moment_to_timestamp(seconds: Column | str) -> Column:
    """Convert seconds since 1970-01-01 to a TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", as_column(seconds), F.expr(_EPOCH))


def local_to_instant(timestamp: Column | str, time_zone: str) -> Column:
    """Convert a local TIMESTAMP_NTZ in ``time_zone`` to an instant (TIMESTAMP_LTZ)."""
    return F.concat(as_column(timestamp).cast("string"), F.lit(f" {time_zone}")).cast(
        "timestamp_ltz"
    )


def instant_to_local(instant: Column | str, time_zone: str) -> Column:
    """Convert an instant (TIMESTAMP_LTZ) to a local TIMESTAMP_NTZ in ``time_zone``."""
    utc_timestamp = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH)
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def timestamp_to_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def format_date(date: Column | str = "date") -> Column:
    """Format the date as yyyy-MM-dd."""
    return as_column(date).cast("string")


def previous_day(date: Column | str) -> Column:
    """Return the previous day, which is the batch date for a run on ``date``."""
    return F.date_sub(date, 1)


def iso_weekday(date: Column | str = "date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date) + 1


def is_weekend(date: Column | str = "date") -> Column:
    return iso_weekday(date) > 5


def explode_periods(date: Column | str, *grains: str) -> Column:
    """Explode a date into one (grain, period_start) row per grain: 'day', 'week', 'month' or 'all'."""
    period_starts = {
        "day": as_column(date),
        "week": F.trunc(date, "week"),
        "month": F.trunc(date, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_starts[grain].alias("period_start")
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
