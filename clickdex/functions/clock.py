"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide ``value`` by ``divisor``, using integer arithmetic so the result is exact for any bigint."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def utc_date_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_date_from_millis(F.unix_millis(timestamp))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")
