"""Exact integer arithmetic and unit conversions for reporting and billing device time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column

# Durations in microseconds, the unit of all interval arithmetic in this library.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def div(value: ColumnLike, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_to(value: ColumnLike, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def ceil_div(value: ColumnLike, divisor: Column | int) -> Column:
    """Divide integers, rounding up."""
    value = as_column(value)
    return div(value + F.pmod(-value, F.lit(divisor)), divisor)


def default_zero(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def millis_to_minutes(millis: ColumnLike) -> Column:
    return as_column(millis) / (MINUTE // MILLISECOND)


def millis_to_hours(millis: ColumnLike) -> Column:
    return as_column(millis) / (HOUR // MILLISECOND)


def whole_seconds(millis: ColumnLike) -> Column:
    """Truncate milliseconds to whole seconds: 1,999 ms is one second."""
    return div(millis, SECOND // MILLISECOND)


def rounded_hours(seconds: ColumnLike) -> Column:
    """Convert seconds to the nearest whole hour, rounding ties away from zero."""
    return F.round(as_column(seconds).cast("decimal(20,0)") / (HOUR // SECOND)).cast(
        "long"
    )


def minutes_to_tokens(micros: ColumnLike) -> Column:
    """Return the token cost of a duration in microseconds: one token per minute, rounded up."""
    return ceil_div(micros, MINUTE)


def tokens_wasted(charged: ColumnLike, used: ColumnLike) -> Column:
    """Return charged minus used tokens, treating null as 0. Credits and overuse give negative values."""
    return default_zero(charged) - default_zero(used)
