"""Capacity planning queries for idle and surplus devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros, timestamp_literal, to_epoch_micros
from labmeter.functions.numbers import DAY, default_zero
from labmeter.operators.intervals import flatten, find_gaps, build_timeline
from labmeter.operators.slicing import Slicing
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.directory import devices
from labmeter.views.events import DEVICE_KEY, busy_intervals
from labmeter.views.skew import hot_device_slicing

_FLEET_KEY = ["fqdn", "model"]


def idle_device_spells(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    min_days: int = 14,
) -> DataFrame:
    """Return gaps of at least ``min_days`` in the logged period during which a listed device had no session."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    period_start = to_epoch_micros(timestamp_literal(settings.logged_period.start))
    period_end = to_epoch_micros(timestamp_literal(settings.run_date))
    bounds = devices(lab).select(
        *DEVICE_KEY, period_start.alias("start"), period_end.alias("end")
    )
    return find_gaps(
        bounds, busy_intervals(lab.device_events), DEVICE_KEY, min_days * DAY
    ).select(
        "fqdn",
        F.col("handset_id").alias("device_id"),
        from_micros("start").alias("idle_from"),
        from_micros("end").alias("idle_until"),
        ((F.col("end") - F.col("start")) / DAY).alias("idle_days"),
        (F.col("end") == period_end).alias("ongoing"),
    )


def model_capacity_plan(
    spark: SparkSession, source: Source, shortage_percent: int = 5
) -> DataFrame:
    """Return the device count, peak concurrency and required capacity per tenant and model.

    ``needed`` is the minimum number of devices for which demand would have exceeded capacity for at
    most ``shortage_percent`` of the time the model was in use.
    """
    lab = Lab.open(spark, source)
    fleet = devices(lab).select(*DEVICE_KEY, "model")
    usage = busy_intervals(lab.device_events)
    busy = materialize(
        flatten(usage, DEVICE_KEY, hot_device_slicing(usage))
        .join(fleet, DEVICE_KEY)
        .drop("handset_id")
    )
    concurrency_levels = (
        build_timeline(busy, _FLEET_KEY, Slicing.measure(busy, _FLEET_KEY, "start"))
        .where(F.col("depth") > 0)
        .groupBy(*_FLEET_KEY, "depth")
        .agg(F.sum(F.col("end") - F.col("start")).alias("micros"))
    )
    # The size of each window partition is bounded by the model's peak concurrency.
    model_window = Window.partitionBy(*_FLEET_KEY)
    micros_at_or_above = F.sum("micros").over(model_window.orderBy(F.desc("depth")))
    exceeds_threshold = (
        micros_at_or_above * 100 > F.sum("micros").over(model_window) * shortage_percent
    )

    # Use a union instead of a join so that devices with a null model also form a group.
    return (
        concurrency_levels.withColumn(
            "needed", F.when(exceeds_threshold, F.col("depth"))
        )
        .unionByName(fleet, allowMissingColumns=True)
        .groupBy(_FLEET_KEY)
        .agg(
            F.count("handset_id").alias("devices"),
            default_zero(F.max("depth")).alias("peak_busy"),
            default_zero(F.max("needed")).alias("needed"),
        )
        .withColumn("surplus", F.col("devices") - F.col("needed"))
    )
