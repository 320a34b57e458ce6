"""Reconcile the differing counts of the feed, the detail report and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import month_start
from labmeter.functions.columns import is_true
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import devices, is_current_staff, is_staff, users
from labmeter.views.events import (
    CLOSE,
    DEVICE_KEY,
    USER_KEY,
    DEVICE_USER_KEY,
    events_of_type,
    is_session,
    not_failed,
)


def report_reconciliation(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Count the close events per tenant and month that pass the filters of each report, all reports, and none."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    close_counts = (
        events_of_type(lab.device_events, CLOSE)
        .groupBy(
            *DEVICE_USER_KEY,
            month_start("event_time").alias("month"),
            is_true(not_failed()).alias("not_failed"),
            is_true(is_session()).alias("is_session"),
        )
        .count()
        .join(
            devices(lab).select(*DEVICE_KEY, F.lit(True).alias("listed")),
            DEVICE_KEY,
            "left",
        )
        .join(users(lab).select(*USER_KEY, "email"), USER_KEY, "left")
    )
    in_feed = F.col("is_session")
    in_detail = is_true(
        F.col("listed") & ~is_current_staff(settings) & F.col("not_failed")
    )
    in_monthly = is_true(F.col("listed") & ~is_staff(settings))
    predicates = {
        "closes": F.lit(True),
        "in_feed": in_feed,
        "in_detail": in_detail,
        "in_monthly": in_monthly,
        "in_all": in_feed & in_detail & in_monthly,
        "in_none": ~(in_feed | in_detail | in_monthly),
    }
    return close_counts.groupBy("fqdn", "month").agg(
        *[
            F.sum(F.when(predicate, F.col("count")).otherwise(0)).alias(name)
            for name, predicate in predicates.items()
        ]
    )
