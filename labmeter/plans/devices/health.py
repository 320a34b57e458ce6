"""Device failures and event log consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros, to_epoch_micros
from labmeter.functions.numbers import MILLISECOND
from labmeter.operators.running import after, before, onward, with_running_aggregates
from labmeter.operators.slicing import Slicing
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import (
    CLOSE,
    DEVICE_KEY,
    OPEN,
    DEVICE_USER_KEY,
    events_of_type,
    not_failed,
)


def open_close_pairing(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each open event with the close that directly follows it, and include unmatched opens and closes.

    ``drift_micros`` is the time between the two events minus the duration logged on the close event.
    """
    # Encode as 2 * timestamp, plus 1 for an open, so a close sorts before an open with the same timestamp.
    sort_key = to_epoch_micros("event_time") * 2 + (F.col("event_type") == OPEN).cast(
        "long"
    )
    raw_events = events_of_type(Lab.open(spark, source).device_events, OPEN, CLOSE)
    events = (
        raw_events.where(not_failed())
        .dropna(subset=DEVICE_USER_KEY)
        .groupBy(*DEVICE_USER_KEY, sort_key.alias("tick"))
        .agg(F.max("duration_in_millis").alias("millis"))
    )
    aggregates = {"previous": before(F.max, "tick"), "next": after(F.min, "tick")}
    is_open = {
        name: F.col(name).bitwiseAND(1) == 1 for name in ("previous", "tick", "next")
    }

    # A pair is represented by its close event, so keep an open only if the next event is not a close.
    pairings = with_running_aggregates(
        events,
        DEVICE_USER_KEY,
        "tick",
        aggregates,
        Slicing.measure(raw_events, DEVICE_KEY, sort_key),
    ).where(~is_open["tick"] | is_open["next"] | F.isnull("next"))
    event_micros = F.shiftright("tick", 1)
    previous_micros = F.shiftright("previous", 1)
    open_micros = F.when(is_open["tick"], event_micros).when(
        is_open["previous"], previous_micros
    )
    close_micros = F.when(~is_open["tick"], event_micros)
    outcome = (
        F.when(is_open["tick"], "open_only")
        .when(is_open["previous"], "paired")
        .otherwise("close_only")
    )
    return pairings.select(
        *DEVICE_USER_KEY,
        from_micros(open_micros).alias("opened_at"),
        from_micros(close_micros).alias("closed_at"),
        outcome.alias("outcome"),
        F.when(~is_open["tick"], F.col("millis")).alias("logged_millis"),
        (close_micros - open_micros - F.col("millis") * MILLISECOND).alias(
            "drift_micros"
        ),
    )


def device_failure_streaks(
    spark: SparkSession, source: Source, min_failures: int = 3
) -> DataFrame:
    """Return streaks of consecutive failed opens per device, with the affected user count and recovery time.

    Opens of a device with the same timestamp count as one attempt, which fails only if all of them failed.
    """
    raw_events = events_of_type(Lab.open(spark, source).device_events, OPEN)
    opens = (
        raw_events.dropna(subset=["handset_id", "status"])
        .groupBy(
            *DEVICE_KEY,
            to_epoch_micros("event_time").alias("at"),
            F.lower("username").alias("username"),
        )
        .agg(F.bool_or(not_failed()).alias("worked"))
    )
    # Failures belong to the same streak if they share the same next successful attempt.
    aggregates = {"recovered": onward(F.min, F.when(F.col("worked"), F.col("at")))}
    return (
        with_running_aggregates(
            opens,
            DEVICE_KEY,
            "at",
            aggregates,
            Slicing.measure(raw_events, DEVICE_KEY, to_epoch_micros("event_time")),
        )
        .where(~F.col("at").eqNullSafe(F.col("recovered")))
        .groupBy(*DEVICE_KEY, "recovered")
        .agg(
            from_micros(F.min("at")).alias("first_failure"),
            from_micros(F.max("at")).alias("last_failure"),
            F.count_distinct("at").alias("failures"),
            F.count_distinct("username").alias("users"),
        )
        .where(F.col("failures") >= min_failures)
        .withColumn("recovered_at", from_micros("recovered"))
        .drop("recovered")
    )
