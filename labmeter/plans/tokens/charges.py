"""Token charges and usage for customer sessions and reservations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import from_micros, half_open_window
from labmeter.functions.columns import is_true
from labmeter.functions.numbers import MILLISECOND, default_zero, minutes_to_tokens
from labmeter.operators.running import with_aggregates_at_bounds, onward
from labmeter.operators.slicing import Slicing
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.directory import (
    is_reported_customer,
    join_known_entities,
    users,
    with_billing_plan,
)
from labmeter.views.events import (
    USER_KEY,
    DEVICE_USER_KEY,
    succeeded,
    with_session_span,
)
from labmeter.views.reservations import (
    RESERVATION_KEY,
    closes_since_first_slot,
    is_creation,
    is_modification,
    latest_successful_reservation,
    successful_changes,
    with_slot_span,
)
from labmeter.views.skew import hot_device_slicing

# Trigger types of billing segments that are charged to the user.
BILLABLE_TRIGGERS = ("INTERACTIVE", "ALLOCATION_CONTINUE", "SCRIPT")

CHARGE_COLUMNS = [
    "fqdn",
    "entry_type",
    "start_time",
    "end_time",
    "tokens_charged",
    "tokens_used",
    "username",
    "initiated_by",
    "handset_id",
    "charging_or_reservation_id",
    "initiation_time",
    "modified",
]


def billable_segments(segments: DataFrame) -> DataFrame:
    """Filter to successful, billable segments and rename the device column to match the other logs."""
    billable = segments.where(
        succeeded() & F.col("billing_trigger_type").isin(*BILLABLE_TRIGGERS)
    )
    return billable.withColumnRenamed("handsets", "handset_id")


def token_sessions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Aggregate billing segments into one charge per customer session. All charged tokens count as used.

    The period filter applies to segments, so a session that spans the period end is split across two reports.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    charges = (
        billable_segments(lab.during(settings.report_period).billing_segments)
        .where(half_open_window("end_time", settings.report_period))
        .groupBy(
            *DEVICE_USER_KEY, F.col("charging_id").alias("charging_or_reservation_id")
        )
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("num_of_tokens").alias("tokens_charged"),
        )
    )
    derived_cols = {
        "entry_type": F.lit("Session"),
        "tokens_used": F.col("tokens_charged"),
        "initiated_by": F.col("username"),
        "initiation_time": F.col("start_time"),
        "modified": F.lit(False),
    }
    customer_charges = join_known_entities(charges, lab, is_reported_customer(settings))
    return customer_charges.withColumns(derived_cols).select(CHARGE_COLUMNS)


def token_reservations(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return metered customers' reservation charges: the full slot is charged, occupied minutes count as used.

    ``initiation_time`` is the creation time; a reservation with multiple creation times has one row for each.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    derived_cols = {
        "entry_type": F.lit("Reservation"),
        "start_time": from_micros("start"),
        "end_time": from_micros("end"),
        "charging_or_reservation_id": F.col("reservation_id"),
    }
    charges = _with_history(reservation_charges(lab, settings), lab.reservation_events)
    return charges.withColumns(derived_cols).select(CHARGE_COLUMNS)


def reservation_charges(lab: Lab, settings: Settings) -> DataFrame:
    """Return one row per reservation with ``tokens_charged``, ``tokens_used`` and the holder as ``username``.

    Uses the latest successful record whose end time is in the period, even if that record cancels the
    reservation or a later one moves it to another period.
    """
    period_reservations = lab.reservation_events.where(
        half_open_window("end_time", settings.report_period)
    )
    metered_users = with_billing_plan(
        users(lab).where(is_reported_customer(settings)), lab.accounts
    ).where("metered")
    slots = (
        with_slot_span(latest_successful_reservation(period_reservations))
        .withColumns(
            {"initiated_by": F.col("username"), "username": F.col("reserved_to")}
        )
        .select(*DEVICE_USER_KEY, "reservation_id", "initiated_by", "start", "end")
        .join(metered_users, USER_KEY, "semi")
    )
    close_events = closes_since_first_slot(lab, period_reservations).where(succeeded())
    slicing = hot_device_slicing(
        with_session_span(close_events), with_slot_span(period_reservations)
    )
    return with_occupied_time(slots, close_events, slicing).withColumns(
        {
            "tokens_charged": minutes_to_tokens(F.col("end") - F.col("start")),
            "tokens_used": minutes_to_tokens("occupied"),
        }
    )


def with_occupied_time(
    slots: DataFrame, close_events: DataFrame, slicing: Slicing
) -> DataFrame:
    """Add ``occupied``, the microseconds of each slot that count as used for billing, and its components.

    ``occupied = inside - head + tail``. ``inside`` is the total duration of the holder's sessions that
    close in the slot, and ``head`` is the portion of the first one that precedes the slot. ``tail`` is the
    slot's overlap with the first session to close at or after its end. Ties on close time go to the
    longest session. Overlapping sessions are not merged, so each one counts.
    """
    close_points = with_session_span(
        close_events.dropna(subset=DEVICE_USER_KEY)
    ).withColumnRenamed("end", "at")
    next_close = F.struct("at", F.coalesce("start", "at").alias("opened"))
    aggregates = {
        "remaining": onward(F.sum, "duration_in_millis"),
        "next": onward(F.min, next_close),
    }
    slots_with_aggs = with_aggregates_at_bounds(
        slots, close_points, DEVICE_USER_KEY, aggregates, slicing
    )

    start, end = F.col("start"), F.col("end")
    first_session = F.when(F.col("next_at_start.at") < end, F.col("next_at_start"))
    components = {
        "inside": (
            default_zero("remaining_at_start") - default_zero("remaining_at_end")
        )
        * MILLISECOND,
        "head": _clamp_non_negative(start - first_session["opened"]),
        "tail": F.least(
            _clamp_non_negative(end - F.col("next_at_end.opened")), end - start
        ),
    }
    return slots_with_aggs.select(
        *slots.columns,
        first_session["at"].alias("first_close"),
        F.col("next_at_end.at").alias("next_close"),
        *[
            F.when(start < end, duration).otherwise(0).alias(name)
            for name, duration in components.items()
        ],
    ).withColumn("occupied", F.col("inside") - F.col("head") + F.col("tail"))


def _clamp_non_negative(duration: Column) -> Column:
    return F.greatest(duration, F.lit(0))


def _with_history(charges: DataFrame, reservation_events: DataFrame) -> DataFrame:
    """Add ``initiation_time`` and ``modified`` from the full reservation history, regardless of period."""
    changes = successful_changes(reservation_events).withColumn(
        "added", is_true(is_creation())
    )
    flags = changes.groupBy(RESERVATION_KEY).agg(
        F.bool_or("added").alias("added"),
        F.bool_or(is_modification()).alias("modified"),
    )
    # A reservation with no creation event matches one row with a null timestamp. This allows an inner join,
    # which Spark needs in order to split the skewed partition of a reservation with many creation events.
    created_at = F.when(F.col("added"), F.col("event_time")).alias("initiation_time")
    creation_times = changes.select(*RESERVATION_KEY, "added", created_at).distinct()
    return charges.join(flags, RESERVATION_KEY).join(
        creation_times, [*RESERVATION_KEY, "added"]
    )
