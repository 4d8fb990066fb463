"""Time column functions.  Results never depend on the session or machine time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_date() -> Column:
    return F.expr("DATE '1970-01-01'")


def instant(ms: Column) -> Column:
    """The UTC instant of epoch milliseconds, as a TIMESTAMP."""
    return F.timestamp_millis(ms)


def local_time(ms: Column, tz: Column) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of epoch milliseconds in zone ``tz``; null ``tz`` means UTC.

    The UTC wall clock is built by adding the milliseconds to the epoch as a zone-free
    timestamp and is then converted with the zone's daylight-saving rules at that instant.
    """
    utc_wall = F.timestamp_add("MILLISECOND", ms, epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.coalesce(tz, F.lit("UTC")), utc_wall)


def hour_of_day(local_ts: Column) -> Column:
    return F.hour(local_ts).cast("int")


def midnight(local_ts: Column) -> Column:
    """Local midnight of a wall-clock timestamp, as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.to_date(local_ts))


def days_to_ntz(days: Column) -> Column:
    """Midnight of the day that lies ``days`` days after 1970-01-01, as TIMESTAMP_NTZ."""
    return F.timestamp_add("DAY", days, epoch_ntz())


def epoch_day(local_ts: Column) -> Column:
    """Whole days from 1970-01-01 to the local date of ``local_ts``."""
    return F.datediff(F.to_date(local_ts), epoch_date())


def week_ending_sunday(local_ts: Column) -> Column:
    """Date of the Sunday closing the Monday-to-Sunday week of ``local_ts``."""
    return F.next_day(F.date_sub(F.to_date(local_ts), 1), "SUN")
