"""User directory with billing plans and roles, and an audit of role-based device access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.columns import is_true
from labmeter.functions.text import group_list, role_list, wrapped_role_list
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import (
    is_staff,
    labelled_devices,
    labelled_users,
    with_billing_plan,
)
from labmeter.views.events import DEVICE_KEY, USER_KEY, distinct_sessions


def user_directory(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return one row per user, with staff and billing plan flags and the role and group lists used in reports."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return with_billing_plan(labelled_users(lab), lab.accounts).select(
        *USER_KEY,
        "email",
        is_staff(settings).alias("is_staff"),
        "unit_cost",
        "metered",
        role_list("roles").alias("role_list"),
        wrapped_role_list("roles").alias("wrapped_roles"),
        group_list("groups").alias("group_list"),
    )


def role_access_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return directory users who used a role-restricted device but currently have none of its roles."""
    lab = Lab.open(spark, source)
    usage = (
        distinct_sessions(lab.device_events)
        .groupBy("fqdn", "username", "handset_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("duration_in_millis").alias("total_millis"),
            F.max("event_time").alias("last_session"),
        )
    )
    restricted_devices = (
        labelled_devices(lab)
        .where(F.size("role_ids") > 0)
        .select(
            *DEVICE_KEY,
            F.col("role_ids").alias("required"),
            role_list("roles").alias("device_roles"),
        )
    )
    return (
        usage.join(restricted_devices, DEVICE_KEY)
        .join(labelled_users(lab).select(*USER_KEY, "role_ids"), USER_KEY)
        .where(~is_true(F.arrays_overlap("required", "role_ids")))
        .select(*usage.columns, "device_roles")
    )
