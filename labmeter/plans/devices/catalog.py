"""Device inventory and OS version usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import month_start
from labmeter.functions.numbers import default_zero, millis_to_hours
from labmeter.functions.text import os_and_version, os_major_version, role_list
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import devices, labelled_devices
from labmeter.views.events import DEVICE_KEY, distinct_sessions


def device_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per listed device, with its OS labels, roles, and last seen time and cradle."""
    lab = Lab.open(spark, source)
    latest_cradle_event = F.max(
        F.when(F.isnotnull("cradle_id"), F.struct("seen", "cradle_id"))
    )
    device_activity = (
        lab.device_events.dropna(subset="event_time")
        .groupBy(*DEVICE_KEY, "cradle_id")
        .agg(F.max("event_time").alias("seen"))
        .groupBy(DEVICE_KEY)
        .agg(
            F.max("seen").alias("last_seen"),
            latest_cradle_event["cradle_id"].alias("last_cradle"),
            F.count("cradle_id").alias("cradles"),
        )
    )
    return (
        labelled_devices(lab)
        .join(device_activity, DEVICE_KEY, "left")
        .select(
            "fqdn",
            F.col("handset_id").alias("device_id"),
            "manufacturer",
            "model",
            "location",
            os_and_version().alias("os_and_version"),
            os_major_version().alias("os_major_version"),
            role_list("roles").alias("device_roles"),
            "last_seen",
            "last_cradle",
            default_zero("cradles").alias("cradles"),
        )
    )


def os_version_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each major OS version's monthly share of device hours across tenants, with its prior month's share."""
    lab = Lab.open(spark, source)
    versions = (
        devices(lab)
        .select(*DEVICE_KEY, os_major_version().alias("os_major_version"))
        .dropna()
    )
    totals = (
        distinct_sessions(lab.device_events)
        .groupBy(*DEVICE_KEY, month_start("event_time").alias("month"))
        .agg(F.sum("duration_in_millis").alias("millis"))
        .join(versions, DEVICE_KEY)
        .groupBy("month", "os_major_version")
        .agg(F.sum("millis").alias("millis"), F.count_distinct("fqdn").alias("tenants"))
    )
    month_window = Window.partitionBy("month")
    version_window = Window.partitionBy("os_major_version").orderBy("month")
    is_consecutive_month = F.lag("month").over(version_window) == F.add_months(
        "month", -1
    )
    return totals.select(
        "month",
        "os_major_version",
        millis_to_hours("millis").alias("hours"),
        "tenants",
        (F.col("millis") / F.sum("millis").over(month_window)).alias("share"),
        F.row_number()
        .over(month_window.orderBy(F.desc("millis"), "os_major_version"))
        .alias("position"),
    ).withColumn(
        "previous_share",
        F.when(is_consecutive_month, F.lag("share").over(version_window)),
    )
