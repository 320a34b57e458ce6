"""Tenant health and adoption metrics for customer success teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import half_open_window, month_start
from labmeter.functions.numbers import default_zero, millis_to_hours
from labmeter.functions.text import in_domain
from labmeter.plans.feed.facts import CUSTOMER, UNUSED, feed_facts
from labmeter.settings import Period, Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.automation import try_cast_bigint, latest_totals, download_totals
from labmeter.views.events import distinct_sessions
from labmeter.views.registry import active_hosts


def tenant_health_scorecard(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    days: int = 30,
) -> DataFrame:
    """Return the active user ratio, usage trend and unused hours for each active tenant.

    Metrics cover the last ``days`` days of the feed. Facts are deduplicated so that users in multiple
    groups are not double-counted. ``trend`` is the ratio of recent hours to those of the preceding ``days`` days.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    recent_period = Period.before(settings.run_date, days)
    is_recent = half_open_window("event_time", recent_period)
    is_previous = half_open_window(
        "event_time", Period.before(recent_period.start, days)
    )
    is_customer = F.col("feed_type") == CUSTOMER
    is_unused = F.col("feed_type") == UNUSED
    activity = (
        feed_facts(lab, settings)
        .drop("clock")
        .distinct()
        .groupBy("fqdn")
        .agg(
            F.count_distinct(F.when(is_customer & is_recent, F.col("username"))).alias(
                "active_users"
            ),
            _sum_hours_if(is_customer & is_recent).alias("recent_hours"),
            _sum_hours_if(is_customer & is_previous).alias("previous_hours"),
            _sum_hours_if(is_unused & is_recent).alias("unused_hours"),
            F.max(F.when(is_customer, F.col("event_time"))).alias("last_session"),
        )
    )
    user_counts = (
        lab.lab_users.where(~in_domain("name", settings.staff_domain))
        .groupBy("fqdn")
        .agg(F.count("*").alias("listed_users"))
    )
    metric_cols = [
        "listed_users",
        "active_users",
        "recent_hours",
        "previous_hours",
        "unused_hours",
    ]
    return (
        active_hosts(lab.tenants, settings)
        .join(user_counts, "fqdn", "left")
        .join(activity, "fqdn", "left")
        .fillna(0, metric_cols)
        .select(
            "fqdn",
            *metric_cols,
            F.try_divide("active_users", "listed_users").alias("adoption"),
            F.try_divide("recent_hours", "previous_hours").alias("trend"),
            "last_session",
        )
    )


def _sum_hours_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("duration_hours")))


def automation_adoption(spark: SparkSession, source: Source) -> DataFrame:
    """Return automated test counts, pass rate and device hours per tenant and month.

    A count is null if and only if it overflows a bigint.
    """
    lab = Lab.open(spark, source)
    count_cols = ["executions", "passed", "failed"]
    test_totals = latest_totals(download_totals(lab.automation_downloads)).select(
        "fqdn", month_start("stats_date").alias("month"), *count_cols, "duration_millis"
    )
    session_durations = distinct_sessions(lab.device_events).select(
        "fqdn", month_start("event_time").alias("month"), "duration_in_millis"
    )
    return (
        test_totals.unionByName(session_durations, allowMissingColumns=True)
        .groupBy("fqdn", "month")
        .agg(
            *[try_cast_bigint(F.sum(name)).alias(name) for name in count_cols],
            F.try_divide(F.sum("passed").cast("double"), F.sum("executions")).alias(
                "pass_rate"
            ),
            millis_to_hours(
                default_zero(F.sum("duration_millis")).cast("double")
            ).alias("automation_hours"),
            millis_to_hours(default_zero(F.sum("duration_in_millis"))).alias(
                "session_hours"
            ),
        )
    )
