"""Session and unused-reservation facts for the feed, before enrichment with user and device attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import (
    day_of,
    from_micros,
    timestamp_literal,
    to_epoch_micros,
    round_micros_to_second,
    rounded_window,
)
from labmeter.functions.numbers import HOUR, MILLISECOND, default_zero, millis_to_hours
from labmeter.functions.text import in_domain
from labmeter.operators.running import before, with_aggregates_at_bounds, up_to
from labmeter.operators.slicing import Slicing
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import (
    DEVICE_KEY,
    not_failed,
    valid_sessions,
    with_session_span,
)
from labmeter.views.reservations import (
    closes_since_first_slot,
    is_live,
    latest_reservation_state,
    with_slot_span,
)
from labmeter.views.skew import hot_device_slicing

CUSTOMER = "Customer"
UNUSED = "Unused"

# ``event_time`` is rounded to a second; ``clock`` (epoch microseconds) determines the local hour and weekday.
FACT_COLUMNS = {
    "fqdn": "string",
    "feed_type": "string",
    "event_time": "timestamp_ntz",
    "clock": "bigint",
    "duration_hours": "double",
    "handset_id": "string",
    "username": "string",
}


def feed_facts(lab: Lab, settings: Settings, since: Column | None = None) -> DataFrame:
    """Union the session and unused-reservation facts for the report period, without deduplicating.

    ``since`` optionally gives each tenant a later start date (null for none). It prunes the input but is
    not an exact filter: facts from the preceding day may remain.
    """
    return session_facts(lab, settings, since).unionByName(
        unused_reservation_facts(lab, settings, since)
    )


def session_facts(
    lab: Lab, settings: Settings, since: Column | None = None
) -> DataFrame:
    """Return one fact per session that closed in the report period."""
    events = lab.between(
        _first_day(settings, since), F.lit(settings.run_date)
    ).device_events
    close_events = valid_sessions(events).where(
        rounded_window("event_time", settings.report_period)
    )
    return close_events.select(session_fact_columns(settings))


def _first_day(settings: Settings, since: Column | None) -> Column | None:
    """Return the day before the start date, because its last half second rounds into the period."""
    start = settings.report_start if since is None else since
    return None if start is None else F.date_sub(F.lit(start), 1)


def session_fact_columns(settings: Settings) -> list[Column]:
    """Map a close event to fact columns. Staff are identified by login, as the user may have been deleted."""
    is_staff_login = in_domain("username", settings.staff_domain)
    close_micros = round_micros_to_second(to_epoch_micros("event_time"))
    return [
        F.col("fqdn"),
        F.when(is_staff_login, settings.staff_label)
        .otherwise(CUSTOMER)
        .alias("feed_type"),
        from_micros(close_micros).alias("event_time"),
        close_micros.alias("clock"),
        millis_to_hours("duration_in_millis").alias("duration_hours"),
        F.col("handset_id"),
        F.lower("username").alias("username"),
    ]


def unused_reservation_facts(
    lab: Lab, settings: Settings, since: Column | None = None
) -> DataFrame:
    """Return one fact per live reservation that ended in the report period with unused time.

    The fact is attributed to the last user who acted on the reservation, with the username exactly as logged.
    """
    unused_micros = F.col("end") - F.col("start") - F.col("used_millis") * MILLISECOND
    return (
        _reservations_with_usage(lab, settings, since)
        .where(unused_micros > 0)
        .select(
            "fqdn",
            F.lit(UNUSED).alias("feed_type"),
            from_micros(round_micros_to_second("end")).alias("event_time"),
            F.col("end").alias("clock"),
            (unused_micros / HOUR).alias("duration_hours"),
            "handset_id",
            "username",
        )
    )


def reserved_time_balance(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return reserved and used hours per live reservation, including fully used ones that the feed omits."""
    settings = settings or default_settings()
    return _reservations_with_usage(Lab.open(spark, source), settings).select(
        "fqdn",
        "reservation_id",
        "handset_id",
        from_micros("end").alias("end_time"),
        ((F.col("end") - F.col("start")) / HOUR).alias("reserved_hours"),
        millis_to_hours("used_millis").alias("used_hours"),
    )


def _reservations_with_usage(
    lab: Lab, settings: Settings, since: Column | None = None
) -> DataFrame:
    """Return the live reservations that ended in the report period, with their device's ``used_millis``."""
    events = lab.reservation_events
    period = settings.report_period
    ends_in_period = rounded_window("end_time", period)
    if since is not None:
        ends_in_period &= day_of("end_time") >= _first_day(settings, since)
    live_reservations = latest_reservation_state(events).where(
        is_live() & ends_in_period & (F.col("start_time") <= F.col("end_time"))
    )
    slots = with_slot_span(live_reservations).select(
        *DEVICE_KEY, "reservation_id", "username", "start", "end"
    )
    period_events = events.where(ends_in_period)
    close_events = closes_since_first_slot(lab, period_events).where(
        not_failed() & (F.col("event_time") < timestamp_literal(period.end))
    )
    slicing = hot_device_slicing(
        with_session_span(close_events), with_slot_span(period_events)
    )
    return with_device_usage(slots, close_events, slicing)


def with_device_usage(
    slots: DataFrame, close_events: DataFrame, slicing: Slicing
) -> DataFrame:
    """Add ``used_millis``: the total duration of the device's close events in ``[start, end]``, across all users.

    A session's full duration is attributed to its close time, so a session that closes after a slot ends
    adds no usage to that slot. ``reservation_occupancy`` measures the actual overlap instead.
    """
    points = close_events.dropna(subset="handset_id").withColumn(
        "at", to_epoch_micros("event_time")
    )
    running_sums = {
        "before": before(F.sum, "duration_in_millis"),
        "up_to": up_to(F.sum, "duration_in_millis"),
    }
    totals = with_aggregates_at_bounds(slots, points, DEVICE_KEY, running_sums, slicing)
    used_millis = default_zero("up_to_at_end") - default_zero("before_at_start")
    return totals.select(*slots.columns, used_millis.alias("used_millis"))
