"""Parse dates from ``month/day/yy`` strings and kickoff times from 12-hour or 24-hour strings.

Nothing here depends on the session's time zone, locale or parser policy.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    format_string,
    get,
    lit,
    replace,
    substring,
    substring_index,
    weekday,
    when,
)

# Two-digit years resolve to the 100-year window ending on one of these dates. Streaks use
# MAX_PIVOT_DATE, which maps years up to 21 to 20yy and all others to 19yy.
MAX_MATCH_DATE = date(2025, 1, 1)
MAX_PIVOT_DATE = date(2021, 12, 31)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"
_TIME_12H_PATTERN = r"\A(?:0?[1-9]|1[0-2]):[0-5][0-9] [AP]M\z"
_TIME_24H_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"


def match_day(raw: Column, latest: date = MAX_MATCH_DATE) -> Column:
    """Parse ``raw`` as a date in 20yy, falling back to 19yy if that would be after ``latest``."""
    year = substring(raw, -2, 2)
    pivot_year = f"{latest:%y}"
    month_and_day = replace(substring_index(raw, "/", 2), lit("/"), lit("-"))
    without_century = concat(year, lit("-"), month_and_day)
    date_20yy, date_19yy = (
        concat(lit(century), without_century).try_cast("date")
        for century in ("20", "19")
    )
    is_after_pivot = (year > pivot_year) | (
        (year == pivot_year) & (date_20yy > lit(latest))
    )
    return when(
        raw.rlike(_DATE_PATTERN), when(is_after_pivot, date_19yy).otherwise(date_20yy)
    )


def minute_of_day(raw: Column) -> Column:
    """Parse a time such as ``4:30 PM`` or ``16:30`` into minutes after midnight."""
    hour = substring_index(raw, ":", 1).try_cast("int")
    minute = substring(substring_index(raw, ":", -1), 1, 2).try_cast("int")
    pm_offset = when(raw.endswith("PM"), 12).otherwise(0)
    hour_24 = when(raw.rlike(_TIME_12H_PATTERN), hour % 12 + pm_offset).when(
        raw.rlike(_TIME_24H_PATTERN), hour
    )
    return hour_24 * 60 + minute


def format_time_of_day(minutes: Column) -> Column:
    """Format minutes after midnight as zero-padded ``HH:MM``."""
    return when(
        minutes.isNotNull(),
        format_string("%02d:%02d", floor(minutes / 60), minutes % 60),
    )


def weekday_number(day: Column) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name for a :func:`weekday_number`."""
    return get(lit(list(WEEKDAYS)), iso_weekday - 1)
