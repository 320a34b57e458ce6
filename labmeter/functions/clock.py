"""Time expressions over ``timestamp_ntz`` columns that hold UTC.

Several Spark time functions implicitly convert these columns through the session time zone, which shifts
values in a daylight-saving gap. These helpers avoid that, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.functions.numbers import DAY, HOUR, MILLISECOND, SECOND, div, floor_to
from labmeter.settings import Period

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_HALF_SECOND = "INTERVAL '0.5' SECOND"
_WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
_FIRST_MONDAY = 4 * DAY


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(time: ColumnLike) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return div(as_column(time) - F.expr(_EPOCH), F.expr(_MICROSECOND))


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(micros: ColumnLike) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def from_millis(millis: ColumnLike) -> Column:
    return from_micros(as_column(millis) * MILLISECOND)


def round_micros_to_second(micros: ColumnLike) -> Column:
    """Round microseconds half up to a whole second, so 23:59:59.6 rolls over to the next day."""
    return floor_to(as_column(micros) + SECOND // 2, SECOND)


def round_to_second(time: ColumnLike) -> Column:
    return from_micros(round_micros_to_second(to_epoch_micros(time)))


def day_of(time: ColumnLike) -> Column:
    return as_column(time).cast("date")


def month_start(time: ColumnLike) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def date_range(start: ColumnLike, end: ColumnLike) -> Column:
    """Return an array of the dates in ``[start, end)``, or null if the range is empty."""
    return F.when(
        as_column(start) < as_column(end), F.sequence(start, F.date_sub(end, 1))
    )


def local_hour(micros: ColumnLike, time_zone: Column) -> Column:
    """Convert epoch microseconds to the hour of day in ``time_zone``, from ``00`` to ``23``."""
    return F.lpad(
        div(F.pmod(_to_local_micros(micros, time_zone), F.lit(DAY)), HOUR).cast(
            "string"
        ),
        2,
        "0",
    )


def local_weekday(micros: ColumnLike, time_zone: Column) -> Column:
    """Convert epoch microseconds to the English weekday name in ``time_zone``."""
    micros_since_monday = F.pmod(
        _to_local_micros(micros, time_zone) - _FIRST_MONDAY, F.lit(7 * DAY)
    )
    return F.get(F.lit(_WEEKDAYS), div(micros_since_monday, DAY).cast("int"))


def _to_local_micros(micros: ColumnLike, time_zone: Column) -> Column:
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), time_zone))


def half_open_window(time: ColumnLike, period: Period) -> Column:
    """Return whether ``start <= time < end``."""
    time = as_column(time)
    return _is_on_or_after_start(time, period) & (time < timestamp_literal(period.end))


def closed_window(time: ColumnLike, period: Period) -> Column:
    """Return whether ``start <= time <= end``, where ``end`` is midnight at the start of the end date."""
    time = as_column(time)
    return _is_on_or_after_start(time, period) & (time <= timestamp_literal(period.end))


def in_trailing_window(
    time: ColumnLike, now: datetime, duration: timedelta = timedelta(days=1)
) -> Column:
    """Return whether ``now - duration <= time < now``."""
    time = as_column(time)
    return (time >= timestamp_literal(now - duration)) & (time < timestamp_literal(now))


def rounded_window(time: ColumnLike, period: Period) -> Column:
    """Return whether the time, rounded to the nearest second, is in the half-open period.

    The bounds are shifted instead of the column to allow predicate pushdown.
    """
    time = as_column(time)
    offset = F.expr(_HALF_SECOND)
    before_end = time < timestamp_literal(period.end) - offset
    return (
        before_end
        if period.start is None
        else (time >= timestamp_literal(period.start) - offset) & before_end
    )


def _is_on_or_after_start(time: Column, period: Period) -> Column:
    return (
        F.lit(True) if period.start is None else time >= timestamp_literal(period.start)
    )
