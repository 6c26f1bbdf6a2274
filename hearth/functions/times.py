"""Time arithmetic on timestamps, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """end minus start in seconds, as double, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def millis_between(start: Column, end: Column) -> Column:
    """end minus start in milliseconds, as double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000.0)


def whole_millis_between(start: Column, end: Column) -> Column:
    """end minus start in whole milliseconds, rounded down, as bigint."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000)).cast("bigint")


def iso_day_of_week(ts: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def utc_instant(text: str) -> Column:
    """A literal instant given as ISO-8601 text."""
    return F.lit(text).cast("timestamp")
