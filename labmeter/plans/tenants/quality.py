"""Data quality checks for log issues that cause exports or reports to miss sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, round_to_second
from labmeter.functions.numbers import millis_to_hours
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import DEVICE_USER_KEY, distinct_sessions, valid_sessions


def late_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions by tenant and ``days_late``, the calendar days from close to first arrival.

    A daily export that runs just after midnight misses sessions arriving one or more days late. Use the
    counts to choose how far the run date should lag the current date to include late-arriving data.
    """
    days_late = F.datediff(day_of("received_at"), day_of(round_to_second("event_time")))
    return (
        valid_sessions(Lab.open(spark, source).device_events)
        .groupBy(*DEVICE_USER_KEY, "event_time", "duration_in_millis")
        .agg(F.min("received_at").alias("received_at"))
        .groupBy("fqdn", F.greatest(days_late, F.lit(0)).alias("days_late"))
        .agg(
            F.count("*").alias("sessions"),
            millis_to_hours(F.sum("duration_in_millis")).alias("hours"),
        )
    )


def unlisted_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return user and device names in sessions that reports drop because they have no directory match.

    ``resembles`` is the first directory name that matches after trimming and lowercasing. If it is null,
    the user was probably deleted or the device retired.
    """
    lab = Lab.open(spark, source)
    session_names = (
        distinct_sessions(lab.device_events)
        .withColumnsRenamed({"username": "user", "handset_id": "device"})
        .unpivot(["fqdn", "event_time"], ["user", "device"], "kind", "name")
        .dropna(subset="name")
        .groupBy("fqdn", "kind", "name")
        .agg(F.count("*").alias("sessions"), F.max("event_time").alias("last_session"))
    )
    directory_users = lab.lab_users.select("fqdn", F.lit("user").alias("kind"), "name")
    directory_names = directory_users.union(
        lab.devices.select("fqdn", F.lit("device"), "name")
    )
    normalized_name = F.lower(F.trim("name")).alias("folded")
    name_lookup = directory_names.groupBy("fqdn", "kind", normalized_name).agg(
        F.min("name").alias("resembles")
    )
    return (
        session_names.join(directory_names, directory_names.columns, "anti")
        .select("*", normalized_name)
        .join(name_lookup, ["fqdn", "kind", "folded"], "left")
        .drop("folded")
    )
