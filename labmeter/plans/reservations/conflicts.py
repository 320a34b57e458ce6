"""Detect double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros
from labmeter.functions.numbers import default_zero
from labmeter.operators.intervals import build_timeline
from labmeter.operators.running import before, with_aggregates_at_bounds, up_to
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.events import DEVICE_KEY
from labmeter.views.reservations import RESERVATION_KEY, bookings
from labmeter.views.skew import hot_device_slicing


def reservation_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bookings that overlap others on the same device, with conflict count and overlap duration.

    Running counts avoid a pairwise self-join: a booking conflicts with every booking that started before
    its end, except itself and those that ended at or before its start.
    """
    events = Lab.open(spark, source).reservation_events
    slots = materialize(
        bookings(events).select(*RESERVATION_KEY, "handset_id", "start", "end").dropna()
    )
    slicing = hot_device_slicing(slots)
    segments = build_timeline(slots, DEVICE_KEY, slicing).withColumnRenamed(
        "start", "at"
    )
    aggregates = {
        "begun": before(F.sum, "opened"),
        "over": up_to(F.sum, "closed"),
        "contested": before(
            F.sum, F.when(F.col("depth") > 1, F.col("end") - F.col("at"))
        ),
    }
    return (
        with_aggregates_at_bounds(slots, segments, DEVICE_KEY, aggregates, slicing)
        .select(
            *RESERVATION_KEY,
            "handset_id",
            from_micros("start").alias("start_time"),
            from_micros("end").alias("end_time"),
            (F.col("begun_at_end") - default_zero("over_at_start") - 1).alias(
                "conflicts"
            ),
            (F.col("contested_at_end") - default_zero("contested_at_start")).alias(
                "contested_micros"
            ),
        )
        .where(F.col("conflicts") > 0)
    )
