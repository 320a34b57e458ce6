"""Active user and retention metrics. A user is active on any UTC day they open a device."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, date_range, half_open_window, month_start
from labmeter.settings import Period, Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import USER_KEY, logins

_WINDOW_DAYS = (1, 7, 30)


def rolling_active_users(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return rolling 1-, 7- and 30-day distinct user counts per tenant for each day of the logged period.

    On each date, only a user's most recent active day is counted. This turns distinct counts into sums,
    so users can be pre-aggregated before their active days are exploded into calendar dates.
    """
    settings = settings or default_settings()
    period = settings.logged_period
    lookback_days = max(_WINDOW_DAYS)
    login_events = logins(Lab.open(spark, source).device_events)
    days_to_next = F.datediff(
        F.lead("day").over(Window.partitionBy(USER_KEY).orderBy("day")), "day"
    )
    recency_counts = (
        login_events.where(
            half_open_window(
                "event_time",
                Period(period.start - timedelta(lookback_days), period.end),
            )
        )
        .select(*USER_KEY, day_of("event_time").alias("day"))
        .distinct()
        .withColumn("lasts", F.least(days_to_next, F.lit(lookback_days)))
        .groupBy("fqdn", "day", "lasts")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .withColumn("activity_date", F.date_add("day", "age"))
    )
    dates = date_range(F.lit(period.start), F.lit(period.end))
    date_spine = (
        login_events.select("fqdn")
        .distinct()
        .withColumn("activity_date", F.explode(dates))
    )
    active_user_aggs = [
        F.sum(F.when(F.col("age") < days, F.col("count")).otherwise(0)).alias(
            f"active_{days}d"
        )
        for days in _WINDOW_DAYS
    ]
    return (
        date_spine.join(recency_counts, ["fqdn", "activity_date"], "left")
        .groupBy("fqdn", "activity_date")
        .agg(*active_user_aggs)
        .withColumn("stickiness", F.try_divide("active_1d", "active_30d"))
    )


def user_retention_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention per tenant, with users assigned to cohorts by their first active month."""
    first_month = F.min("month").over(Window.partitionBy(USER_KEY))
    # Every user is active in their first month, so the maximum monthly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("fqdn", "cohort_month"))
    return (
        logins(Lab.open(spark, source).device_events)
        .select(*USER_KEY, month_start("event_time").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("fqdn", "cohort_month", "months_since")
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )
