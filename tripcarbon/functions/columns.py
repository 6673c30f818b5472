"""Column expressions: durations, rounding, calendar features and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. Timestamps are ``timestamp_ntz`` wall-clock values; every expression
here gives the same answer whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripcarbon.schema import MAX_TRIP_SECONDS, MIN_TRIP_SECONDS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: str | Column = "pickup_ts", dropoff: str | Column = "dropoff_ts") -> Column:
    """Whole seconds between two wall-clock times, counted as second boundaries crossed.

    Both times are truncated to the second and then subtracted, so 00:00:00.9 to
    00:00:01.1 is one second. NULL when either time is NULL. ``unix_timestamp``
    of a ``timestamp_ntz`` value ignores the session zone, so a trip across a
    daylight-saving change keeps its wall-clock length.
    """
    return F.unix_timestamp(col(dropoff)) - F.unix_timestamp(col(pickup))


def duration_in_range(seconds: Column) -> Column:
    """Keep condition of the duration rule: unknown, or 1 s to one day."""
    return seconds.isNull() | seconds.between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)


def round_half_even_int(c: str | Column) -> Column:
    """Round to a whole number, halves to even (0.5 -> 0, 2.5 -> 2), as int.

    NaN and values beyond the int range become NULL instead of failing.
    """
    return F.bround(col(c), 0).try_cast("int")


def speed_mph(miles: str | Column, seconds: Column) -> Column:
    """Miles per hour, or NULL when the duration is unknown or not positive."""
    hours = seconds / F.lit(3600.0)
    return F.when(seconds > 0, col(miles) / hours)


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, whatever the session zone."""
    seconds_of_minute = F.extract(F.lit("SECOND"), col(ts))
    return F.unix_timestamp(col(ts)) * 1_000_000 + (seconds_of_minute * 1_000_000 % 1_000_000).cast("bigint")


def weekday_name(pickup: str | Column = "pickup_ts") -> Column:
    """Full English weekday name, 'Sunday' to 'Saturday', of the pickup date."""
    return F.date_format(F.to_date(col(pickup)), "EEEE")


def weekday_abbrev(date: Column) -> Column:
    """'Sun' to 'Sat' of a date."""
    return F.date_format(date, "E")


def iso_week(pickup: str | Column = "pickup_ts") -> Column:
    """ISO-8601 week number (1-53) of the pickup date."""
    return F.weekofyear(F.to_date(col(pickup)))


def month_abbrev(month: str | Column) -> Column:
    """'Jan' to 'Dec' for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), col(month).cast("int"), F.lit(1)), "MMM")


def period_label(year: str | Column, month: str | Column) -> Column:
    """Year and English month abbreviation, such as '2024-Jan'."""
    return F.concat(col(year).cast("string"), F.lit("-"), month_abbrev(month))


def ntz_text(ts: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a wall-clock time, independent of the session zone.

    ``date_format`` on a ``timestamp_ntz`` passes through the session zone and
    shifts times inside a daylight-saving gap, so the text is assembled from
    the date and the clock fields instead.
    """
    c = col(ts)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(F.to_date(c), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.hour(c)),
        F.lit(":"),
        two(F.minute(c)),
        F.lit(":"),
        two(F.second(c)),
    )


def year_start(year: int) -> Column:
    """Midnight on January 1 of ``year`` as a ``timestamp_ntz`` literal."""
    return F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from a naive datetime.

    ``lit`` of a Python datetime makes a zoned timestamp, which a later cast
    shifts by the session zone; building it from its fields keeps the clock.
    """
    seconds = Decimal(f"{value.second}.{value.microsecond:06d}")
    return F.make_timestamp_ntz(
        F.lit(value.year), F.lit(value.month), F.lit(value.day), F.lit(value.hour), F.lit(value.minute), F.lit(seconds)
    )


def source_year_of(file_name: str | Column) -> Column:
    """The YYYY of a monthly file name such as 'yellow_tripdata_2019-04.parquet'.

    Taken with plain string splits (the text after the last '_' and before
    the next '-'), which is cheaper per row than a regular expression; a name
    without that shape gives NULL.
    """
    return F.substring_index(F.substring_index(col(file_name), "_", -1), "-", 1).try_cast("int")


def source_month_of(file_name: str | Column) -> Column:
    """The MM of a monthly file name (the text after the last '-' and before the next '.')."""
    return F.substring_index(F.substring_index(col(file_name), "-", -1), ".", 1).try_cast("int")
