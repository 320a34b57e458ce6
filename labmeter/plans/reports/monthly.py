"""Monthly totals of customer sessions.

These reports count close events of any status and duration, exclude staff from both domains, and include
the midnight that ends the period. ``report_reconciliation`` shows how those rules affect the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import closed_window
from labmeter.functions.numbers import rounded_hours, whole_seconds
from labmeter.plans.reports.layout import limit_per_tenant
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import is_staff, join_known_entities, labelled_users
from labmeter.views.events import CLOSE, USER_KEY, DEVICE_USER_KEY, events_of_type


def monthly_hours(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the distinct customer session count and total whole hours per tenant and month."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    return _monthly_totals(
        _monthly_customer_usage(lab, settings), ["year", "month"], settings
    )


def role_monthly_hours(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Aggregate customer sessions and hours by tenant, user role and month.

    A session counts in full under each of its user's roles. System roles are excluded, as are users
    with no other role.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    roles = (
        labelled_users(lab)
        .select(*USER_KEY, F.explode(F.array_distinct("roles")).alias("role"))
        .where(F.isnotnull("role") & ~F.col("role").isin(*settings.system_roles))
    )
    usage_by_role = _monthly_customer_usage(lab, settings).join(roles, USER_KEY)
    return _monthly_totals(usage_by_role, ["role", "year", "month"], settings)


def _monthly_customer_usage(lab: Lab, settings: Settings) -> DataFrame:
    """Aggregate usage by user, device and month. Pre-aggregating avoids join skew from high-volume accounts."""
    seconds = whole_seconds("duration_in_millis").alias("seconds")
    # The free text is only needed for deduplication, so shuffle its hash instead.
    event_data_hash = F.unhex(F.sha2("event_data", 256)).alias("note")
    totals = (
        events_of_type(lab.during(settings.report_period).device_events, CLOSE)
        .where(closed_window("event_time", settings.report_period))
        .select(*DEVICE_USER_KEY, "event_time", event_data_hash, "cradle_id", seconds)
        .distinct()
        .groupBy(
            *DEVICE_USER_KEY,
            F.year("event_time").alias("year"),
            F.month("event_time").alias("month"),
        )
        .agg(F.count("*").alias("count"), F.sum("seconds").alias("seconds"))
    )
    return join_known_entities(totals, lab, ~is_staff(settings))


def _monthly_totals(
    monthly_usage: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    totals = monthly_usage.groupBy("fqdn", *keys).agg(
        F.sum("count").alias("count"),
        rounded_hours(F.sum("seconds")).alias("sum_in_hours"),
    )
    return limit_per_tenant(totals, keys, settings).orderBy("fqdn", *keys)
