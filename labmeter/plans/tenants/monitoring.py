"""Monitoring for the hosted export, based on the tenant registry and upload receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import (
    day_of,
    date_range,
    timestamp_literal,
    round_to_second,
)
from labmeter.functions.numbers import default_zero
from labmeter.operators.bounds import earliest_day_expr
from labmeter.operators.intervals import find_gaps
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import distinct_sessions
from labmeter.views.receipts import deliveries
from labmeter.views.registry import ENTRY_COLUMNS, active_entries, active_hosts


def active_tenants(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the registry entries processed by the hosted export, numbered in sort order.

    The registry is maintained manually and does not grow with the logs, so an unpartitioned window is safe.
    """
    settings = settings or default_settings()
    position = F.row_number().over(
        Window.orderBy(*map(F.asc_nulls_last, ENTRY_COLUMNS))
    )
    entries = active_entries(Lab.open(spark, source).tenants, settings)
    return entries.select(position.cast("long").alias("position"), *ENTRY_COLUMNS)


def delivery_run_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return accepted totals and success status for each past delivery of a tenant's export window."""
    return deliveries(Lab.open(spark, source).upload_receipts)


def export_backlog(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the export lag in days and pending session totals for each active tenant."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    hosts = active_hosts(lab.tenants, settings)
    export_time = round_to_second("event_time")
    # Read one day earlier: its last half second rounds up into the tenant's first pending day.
    first_day = earliest_day_expr(hosts, "fqdn", F.date_sub("since", 1))
    events = lab.between(first_day, F.lit(settings.run_date)).device_events
    pending_events = events.join(hosts, "fqdn").where(
        (export_time >= F.col("since").cast("timestamp_ntz"))
        & (export_time < timestamp_literal(settings.run_date))
    )
    pending_totals = (
        distinct_sessions(pending_events)
        .groupBy("fqdn")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("duration_in_millis").alias("millis"),
            round_to_second(F.min("event_time")).alias("oldest_pending"),
        )
    )
    return hosts.join(pending_totals, "fqdn", "left").select(
        "fqdn",
        "since",
        F.greatest(F.datediff(F.lit(settings.run_date), "since"), F.lit(0)).alias(
            "days_behind"
        ),
        default_zero("sessions").alias("pending_sessions"),
        default_zero("millis").alias("pending_millis"),
        "oldest_pending",
    )


def export_coverage_gaps(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return undelivered date ranges since each tenant's first delivery, with missed session counts."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    expected_ranges = lab.upload_receipts.groupBy("fqdn").agg(
        F.unix_date(F.min("window_start")).alias("start"),
        F.unix_date(F.lit(settings.run_date)).alias("end"),
    )
    delivered_ranges = (
        deliveries(lab.upload_receipts)
        .where(F.col("succeeded") & (F.col("window_start") < F.col("window_end")))
        .select(
            "fqdn",
            F.unix_date("window_start").alias("start"),
            F.unix_date("window_end").alias("end"),
        )
    )
    gaps = find_gaps(expected_ranges, delivered_ranges, ["fqdn"], min_length=1).select(
        "fqdn",
        F.date_from_unix_date("start").alias("gap_start"),
        F.date_from_unix_date("end").alias("gap_end"),
        (F.col("end") - F.col("start")).alias("days"),
    )
    export_day = day_of(round_to_second("event_time")).alias("day")
    daily_sessions = (
        distinct_sessions(lab.device_events).groupBy("fqdn", export_day).count()
    )
    return (
        gaps.withColumn("day", F.explode(date_range("gap_start", "gap_end")))
        .join(daily_sessions, ["fqdn", "day"], "left")
        .groupBy(gaps.columns)
        .agg(default_zero(F.sum("count")).alias("sessions_lost"))
    )
