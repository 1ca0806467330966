"""Time arithmetic in UTC that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end, to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 6.0e7


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 3.6e9


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of ts."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def day_start(day_number: Column) -> Column:
    """The UTC midnight opening a day number, as a timestamp."""
    return F.timestamp_seconds(day_number.cast("long") * SECONDS_PER_DAY)


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_second(ts: Column) -> Column:
    """ISO-8601 text to the second without a zone, always in UTC."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit("T"),
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0"),
    )


def archive_stamp(ts: Column) -> Column:
    """yyMMdd_HHmmss of an instant in UTC, the archive naming scheme."""
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.concat(
        F.date_format(day, "yyMMdd"),
        F.lit("_"),
        F.lpad(F.floor(sod / 3600).cast("string"), 2, "0"),
        F.lpad(F.floor(F.pmod(sod, F.lit(3600)) / 60).cast("string"), 2, "0"),
        F.lpad(F.pmod(sod, F.lit(60)).cast("string"), 2, "0"),
    )
