"""Feed rows: facts enriched with local time, device attributes, and the user's organization and groups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import local_hour, local_weekday
from labmeter.functions.text import os_and_version, os_major_version, role_list
from labmeter.operators.bounds import day_lookup_expr, collect_earliest_days
from labmeter.plans.feed.facts import (
    UNUSED,
    feed_facts,
    session_facts,
    unused_reservation_facts,
)
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.sources.schemas import to_ddl
from labmeter.storage.tables import create_empty_df
from labmeter.views.directory import labelled_devices, labelled_users
from labmeter.views.events import DEVICE_KEY, USER_KEY
from labmeter.views.registry import exportable_entries

# The feed schema, in the column order that the destination expects.
FEED_COLUMNS = {
    "fqdn": "string",
    "feed_type": "string",
    "event_time": "timestamp_ntz",
    "hour_of_day": "string",
    "day": "string",
    "duration_hours": "double",
    "location": "string",
    "device_id": "string",
    "manufacturer": "string",
    "model": "string",
    "os": "string",
    "os_version": "string",
    "os_and_version": "string",
    "os_major_version": "string",
    "device_roles": "string",
    "organization": "string",
    "group_name": "string",
    "username": "string",
    "user_roles": "string",
}


def feed_export(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Build the full, deduplicated feed of sessions and unused reserved time for the report period.

    A fact appears once per group its user belongs to, each time with its full duration.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return _single_zone_feed(feed_facts(lab, settings), lab, settings)


def feed_sessions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Build the feed rows for sessions, labelled as customer or staff."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return _single_zone_feed(session_facts(lab, settings), lab, settings)


def unused_reservations(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Build the feed rows for reserved hours in which the device was not used."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return _single_zone_feed(unused_reservation_facts(lab, settings), lab, settings)


def multi_tenant_export(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Build the feed rows due for export, using each registry entry's time zone and start date."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return feed_for_entries(lab, exportable_entries(lab.tenants, settings), settings)


def feed_for_entries(lab: Lab, entries: DataFrame, settings: Settings) -> DataFrame:
    """Build the feed for every entry ``(fqdn, tz, since, ...)`` up to the run date, in one pass over the logs.

    Each distinct entry is a separate export, so a tenant with two entries gets two sets of rows.
    """
    start_dates = collect_earliest_days(entries, "fqdn", "since")
    if (
        earliest_start := min(start_dates.values(), default=settings.run_date)
    ) >= settings.run_date:
        return create_empty_df(entries.sparkSession, to_ddl(FEED_COLUMNS))
    since = day_lookup_expr(start_dates, "fqdn")
    facts = feed_facts(lab, replace(settings, report_start=earliest_start), since).join(
        entries, "fqdn"
    )
    pending_facts = facts.where(
        F.col("event_time") >= F.col("since").cast("timestamp_ntz")
    )
    return enrich_facts(with_local_time(pending_facts, F.col("tz")).distinct(), lab)


def _single_zone_feed(facts: DataFrame, lab: Lab, settings: Settings) -> DataFrame:
    return enrich_facts(with_local_time(facts, F.lit(settings.zone)).distinct(), lab)


def with_local_time(facts: DataFrame, zone: Column) -> DataFrame:
    """Replace ``clock`` with the local hour and weekday in ``zone``."""
    local_time_columns = {
        "hour_of_day": local_hour("clock", zone),
        "day": local_weekday("clock", zone),
    }
    return facts.withColumns(local_time_columns).drop("clock")


def enrich_facts(facts: DataFrame, lab: Lab) -> DataFrame:
    """Enrich deduplicated facts with device and user attributes to produce distinct feed rows."""
    return with_directory_columns(facts, lab).select(*FEED_COLUMNS)


def with_directory_columns(facts: DataFrame, lab: Lab) -> DataFrame:
    """Join device and user attributes, with one row per organization and group. Unmatched facts are kept.

    The lookup tables have no duplicates, so callers can deduplicate the narrow facts instead of the wide rows.
    """
    return (
        facts.join(_device_profiles(lab), DEVICE_KEY, "left")
        .join(_user_profiles(lab), USER_KEY, "left")
        .withColumn("group_name", F.explode_outer("groups"))
        .withColumn(
            "location",
            F.when(F.col("feed_type") == UNUSED, "N/A").otherwise(F.col("location")),
        )
        .withColumnRenamed("handset_id", "device_id")
        .drop("groups")
    )


def _device_profiles(lab: Lab) -> DataFrame:
    return labelled_devices(lab).select(
        *DEVICE_KEY,
        "location",
        "manufacturer",
        "model",
        "os",
        "os_version",
        os_and_version().alias("os_and_version"),
        os_major_version().alias("os_major_version"),
        role_list("roles").alias("device_roles"),
    )


def _user_profiles(lab: Lab) -> DataFrame:
    """Build the user lookup, keying roles and groups by exact login and organization by lowercased login.

    Logins that differ only in case can therefore map one username to several organizations.
    """
    memberships = labelled_users(lab).select(
        *USER_KEY,
        role_list("roles").alias("user_roles"),
        F.array_distinct("groups").alias("groups"),
    )
    organizations = lab.lab_users.select(
        "fqdn",
        F.lower("name").alias("username"),
        F.col("company_name").alias("organization"),
    )
    return memberships.join(organizations.distinct(), USER_KEY, "full")
