"""Detail reports at session or user granularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import half_open_window
from labmeter.functions.numbers import default_zero, millis_to_hours, millis_to_minutes
from labmeter.plans.reports.layout import limit_per_tenant, strip_commas
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import (
    USER_DETAILS,
    is_reported_customer,
    join_known_entities,
    labelled_users,
    with_details,
)
from labmeter.views.events import CLOSE, OPEN, USER_KEY, events_of_type, not_failed

DETAIL_COLUMNS = [
    "fqdn",
    "event_time",
    "username",
    "event_data",
    "handset_id",
    "manufacturer",
    "model",
    "distributor",
    "first_name",
    "last_name",
    "company_name",
    "cradle_id",
    "duration_in_millis",
    "duration_in_minutes",
    "duration_in_hours",
    "device_roles",
    "user_roles",
    "user_groups",
    "email",
    "location",
    "os",
    "os_version",
]


def session_detail(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Return each distinct customer session with device and user details, once per user group.

    A null duration is reported as 0 minutes and hours. ``ordered`` sorts each tenant's rows newest first,
    which requires a global sort. ``report_limit`` counts logged close events, including duplicates, before
    groups are exploded, so a limited report can have fewer or more rows than the limit.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source).during(settings.report_period)
    tie_breakers = [
        "handset_id",
        "username",
        "duration_in_millis",
        "cradle_id",
        "event_data",
    ]
    order = [F.desc("event_time"), *map(F.asc_nulls_last, tie_breakers)]
    close_counts = (
        events_of_type(lab.device_events, CLOSE)
        .where(not_failed() & half_open_window("event_time", settings.report_period))
        .groupBy("fqdn", "event_time", *tie_breakers)
        .count()
    )
    customer_sessions = join_known_entities(
        close_counts, lab, is_reported_customer(settings)
    )

    millis = default_zero("duration_in_millis")
    rows = (
        with_details(
            limit_per_tenant(customer_sessions, order, settings, copies="count"), lab
        )
        .withColumn("user_groups", F.explode_outer(F.array_distinct("groups")))
        .withColumn("duration_in_minutes", millis_to_minutes(millis))
        .withColumn("duration_in_hours", millis_to_hours(millis))
        .select(DETAIL_COLUMNS)
    )
    if ordered:
        rows = rows.orderBy("fqdn", *order, F.asc_nulls_last("user_groups"))
    return strip_commas(rows, keep=["cradle_id"])


def last_opened(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each customer's latest device open time in the period, once per user group, oldest first.

    Customers with no open events are included and sorted last.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source).during(settings.report_period)
    last_opens = (
        events_of_type(lab.device_events, OPEN)
        .where(not_failed() & half_open_window("event_time", settings.report_period))
        .groupBy(USER_KEY)
        .agg(F.max("event_time").alias("last_opened"))
    )
    rows = (
        labelled_users(lab)
        .where(is_reported_customer(settings))
        .join(last_opens, USER_KEY, "left")
        .withColumn("user_groups", F.explode_outer("groups"))
        .select("fqdn", "last_opened", "username", "user_groups", *USER_DETAILS)
    )
    order = [
        F.asc_nulls_last(name) for name in ("last_opened", "username", "user_groups")
    ]
    report = limit_per_tenant(rows, order, settings).orderBy("fqdn", *order)
    return strip_commas(report, keep=["user_groups"])
