"""Audit reports for investigating billing disputes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros, to_epoch_micros, month_start
from labmeter.functions.numbers import default_zero, minutes_to_tokens
from labmeter.operators.running import before, with_running_aggregates
from labmeter.operators.slicing import Slicing
from labmeter.plans.tokens.charges import billable_segments, reservation_charges
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.reservations import RESERVATION_KEY

_CHARGE_KEY = ["fqdn", "charging_id"]


def reservation_charge_breakdown(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Break down the ``tokens_used`` calculation for each charged reservation.

    ``first_close`` is the holder's first session close within the slot; ``next_close`` is the first after it.
    ``tokens_used`` is ``inside_micros - head_micros + tail_micros``, rounded up to whole minutes.
    """
    settings = settings or default_settings()
    return reservation_charges(Lab.open(spark, source), settings).select(
        *RESERVATION_KEY,
        *[from_micros(name).alias(name) for name in ("first_close", "next_close")],
        *[F.col(name).alias(f"{name}_micros") for name in ("inside", "head", "tail")],
        "tokens_charged",
        "tokens_used",
    )


def billing_segment_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return billing segment anomaly counts and charged versus expected tokens per tenant and month.

    ``incomplete`` segments lack a charging ID or a timestamp and are not compared with other segments;
    those with no end time have a null month. ``repeated`` counts duplicates of complete segments. Within
    each charge, distinct segments are ordered by start, end and tokens: ``overlapping`` segments start
    before an earlier one ends, and ``after_gap`` segments start after all earlier ones have ended.
    ``mispriced`` segments have both timestamps, but their tokens differ from their rounded-up minutes.
    """
    billed_segments = billable_segments(
        Lab.open(spark, source).billing_segments
    ).select(
        *_CHARGE_KEY,
        to_epoch_micros("start_time").alias("start"),
        to_epoch_micros("end_time").alias("end"),
        "num_of_tokens",
    )
    is_complete = F.isnotnull("charging_id") & F.isnotnull("start") & F.isnotnull("end")
    complete_segments = billed_segments.where(is_complete)
    with_max_end = with_running_aggregates(
        complete_segments.groupBy(complete_segments.columns).count(),
        _CHARGE_KEY,
        "start",
        {"reach": before(F.max, "end")},
        Slicing.measure(complete_segments, _CHARGE_KEY, "start"),
        ties=["end", "num_of_tokens"],
    )
    segments = with_max_end.unionByName(
        billed_segments.where(~is_complete).withColumn("count", F.lit(1)),
        allowMissingColumns=True,
    )
    tokens_due = minutes_to_tokens(F.col("end") - F.col("start"))
    return segments.groupBy("fqdn", month_start(from_micros("end")).alias("month")).agg(
        F.sum("count").alias("segments"),
        F.count_if(~is_complete).alias("incomplete"),
        F.sum(F.col("count") - 1).alias("repeated"),
        F.count_if(F.col("start") < F.col("reach")).alias("overlapping"),
        F.count_if(F.col("start") > F.col("reach")).alias("after_gap"),
        F.count_if(
            tokens_due.isNotNull() & ~tokens_due.eqNullSafe(F.col("num_of_tokens"))
        ).alias("mispriced"),
        default_zero(F.sum(F.col("num_of_tokens") * F.col("count"))).alias(
            "tokens_charged"
        ),
        default_zero(F.sum(tokens_due)).alias("tokens_due"),
    )
