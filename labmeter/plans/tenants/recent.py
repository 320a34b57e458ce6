"""Tenant activity metrics over a trailing 24-hour window."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import (
    timestamp_literal,
    to_epoch_micros,
    in_trailing_window,
)
from labmeter.functions.numbers import DAY, MILLISECOND, div
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import ERROR, DEVICE_USER_KEY, valid_sessions

_TENANT_DAY_KEY = ["end_millis", "fqdn"]


def trailing_day_activity(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Run :func:`activity_before` for ``settings.as_of``, defaulting to midnight on the run date."""
    settings = settings or default_settings()
    return activity_before(
        Lab.open(spark, source),
        *settings.as_of or [datetime.combine(settings.run_date, time())],
    )


def activity_before(lab: Lab, *timestamps: datetime) -> DataFrame:
    """Count each tenant's events, errors, sessions, users and devices in the 24 hours before each UTC timestamp.

    No state is stored, and adjacent windows do not overlap. Event counts include duplicates; sessions are
    deduplicated and attributed in full to the window in which they close. All windows share a single scan
    of only the dates they cover.
    """
    window_ends = [
        F.when(
            in_trailing_window("event_time", ts),
            div(to_epoch_micros(timestamp_literal(ts)), MILLISECOND),
        )
        for ts in set(timestamps)
    ]
    days = {
        day for ts in timestamps for day in (ts.date() - timedelta(days=1), ts.date())
    }
    events = lab.on_days(days).device_events.withColumn(
        "end_millis", F.explode(F.array_compact(F.array(*window_ends)))
    )
    event_counts = events.groupBy(_TENANT_DAY_KEY).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("status") == ERROR).alias("errors"),
    )
    session_stats = (
        valid_sessions(events)
        .select("end_millis", *DEVICE_USER_KEY, "event_time", "duration_in_millis")
        .distinct()
        .groupBy(_TENANT_DAY_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.sum("duration_in_millis").alias("session_millis"),
            F.count_distinct(F.lower("username")).alias("users"),
            F.count_distinct("handset_id").alias("devices"),
        )
    )
    window_start = (F.col("end_millis") - DAY // MILLISECOND).alias("start_millis")
    return (
        event_counts.join(session_stats, _TENANT_DAY_KEY, "left")
        .fillna(0)
        .select(window_start, "*")
    )
