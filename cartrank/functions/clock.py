"""Arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, weekday

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def timestamp_sql(timestamp: datetime | None) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal, or a typed null for None."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
        if timestamp
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal column. ``F.lit`` would interpret the value in the local time zone."""
    return expr(timestamp_sql(timestamp))


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    elapsed = timestamp - timestamp_literal(EPOCH)
    # Casting an interval truncates to whole seconds, so scale up the remainder before casting it.
    seconds = elapsed.cast("bigint")
    remainder = elapsed - expr("INTERVAL 1 SECOND") * seconds
    return seconds * MICROS_PER_SECOND + (remainder * MICROS_PER_SECOND).cast("bigint")


def from_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_literal(EPOCH) + expr("INTERVAL '0.001' SECOND") * millis


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional days of 86400 seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 86_400


def week_ending(timestamp: Column) -> Column:
    """Return the last day of the Monday-to-Sunday week containing ``timestamp``."""
    day = timestamp.cast("date")
    return date_add(day, 6 - weekday(day))


def datetime_of(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)
