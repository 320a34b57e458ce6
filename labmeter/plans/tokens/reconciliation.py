"""Reconciliation of device usage against billing to find unpaid and overbilled time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.numbers import default_zero
from labmeter.operators.running import before, with_running_aggregates
from labmeter.plans.tokens.charges import billable_segments
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import DEVICE_KEY, DEVICE_USER_KEY, busy_intervals
from labmeter.views.reservations import bookings, has_slot, with_slot_span
from labmeter.views.skew import hot_device_slicing


def session_billing_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile used and billed time over all dates for each lowercased user and device with a session or charge.

    Overlapping time counts once. ``unpaid_micros`` is time used but neither billed nor booked by that user;
    ``overbilled_micros`` is time billed but not used. A single sweep-line pass counts the active intervals
    of each kind between consecutive endpoints.
    """
    lab = Lab.open(spark, source)
    intervals_by_kind = {
        "used": busy_intervals(lab.device_events),
        "billed": with_slot_span(
            billable_segments(lab.billing_segments).where(has_slot())
        ),
        "booked": bookings(lab.reservation_events).withColumn(
            "username", F.col("reserved_to")
        ),
    }
    endpoints = reduce(
        DataFrame.union,
        [_interval_endpoints(df, kind) for kind, df in intervals_by_kind.items()],
    )
    deltas = endpoints.groupBy(*DEVICE_USER_KEY, "at").agg(
        *[
            F.sum(F.when(F.col("kind") == kind, F.col("step")).otherwise(0)).alias(kind)
            for kind in intervals_by_kind
        ]
    )
    aggregates = {"previous": before(F.max, "at")} | {
        kind: before(F.sum, kind) for kind in intervals_by_kind
    }
    slicing = hot_device_slicing(
        intervals_by_kind["used"],
        intervals_by_kind["billed"],
        with_slot_span(lab.reservation_events),
    )

    used, billed, booked = (F.col(kind) > 0 for kind in intervals_by_kind)
    conditions = {
        "used": used,
        "billed": billed,
        "unpaid": used & ~billed & ~booked,
        "overbilled": billed & ~used,
    }
    duration = F.col("at") - F.col("previous")
    return (
        with_running_aggregates(
            deltas, DEVICE_USER_KEY, "at", aggregates, slicing, ties=[]
        )
        .where(used | billed)
        .groupBy("fqdn", "username", "handset_id")
        .agg(
            *[
                default_zero(F.sum(F.when(cond, duration))).alias(f"{name}_micros")
                for name, cond in conditions.items()
            ]
        )
    )


def _interval_endpoints(intervals: DataFrame, kind: str) -> DataFrame:
    endpoint_by_delta = F.create_map(F.lit(1), "start", F.lit(-1), "end")
    return intervals.dropna(subset=DEVICE_USER_KEY).select(
        *DEVICE_KEY,
        F.lower("username").alias("username"),
        F.lit(kind).alias("kind"),
        F.explode(endpoint_by_delta).alias("step", "at"),
    )
