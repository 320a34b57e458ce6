"""Compare bookings with actual sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import timestamp_literal, month_start
from labmeter.functions.columns import is_true
from labmeter.functions.numbers import HOUR
from labmeter.operators.intervals import with_covered_length
from labmeter.operators.running import look_up, up_to
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import (
    DEVICE_KEY,
    busy_intervals,
    distinct_sessions,
    with_session_span,
)
from labmeter.views.reservations import (
    RESERVATION_KEY,
    bookings,
    session_booking_slicing,
    cancelled,
    has_slot,
    latest_successful_reservation,
    with_attendance,
    with_slot_span,
)

_SCOPED_DEVICE_KEY = [*DEVICE_KEY, "person"]


def reservation_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how long each booking's device was used by any user, used by the holder, and idle.

    Time covered by overlapping sessions is counted only once.
    """
    lab = Lab.open(spark, source)
    slots = _explode_person_scopes(bookings(lab.reservation_events), "reserved_to")
    slot_coverage = with_covered_length(
        slots.select(*_SCOPED_DEVICE_KEY, "reservation_id", "start", "end"),
        _explode_person_scopes(busy_intervals(lab.device_events), "username"),
        _SCOPED_DEVICE_KEY,
        session_booking_slicing(lab),
    )
    return (
        slot_coverage.groupBy(
            *RESERVATION_KEY, (F.col("end") - F.col("start")).alias("reserved_micros")
        )
        .agg(
            F.max(F.when(F.isnull("person"), F.col("covered"))).alias(
                "occupied_micros"
            ),
            F.max(F.when(F.isnotnull("person"), F.col("covered")).otherwise(0)).alias(
                "own_micros"
            ),
        )
        .withColumn("idle_micros", F.col("reserved_micros") - F.col("occupied_micros"))
    )


def reservation_outcomes(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Aggregate reservations by tenant, month and outcome: cancelled, used, no-show or upcoming."""
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    is_upcoming = F.col("end_time") > timestamp_literal(settings.run_date)
    outcome_override = F.when(cancelled(), "cancelled").when(is_upcoming, "upcoming")
    slots = with_slot_span(
        latest_successful_reservation(lab.reservation_events).where(has_slot())
    ).select(
        *RESERVATION_KEY,
        "handset_id",
        "reserved_to",
        "start",
        "end",
        month_start("start_time").alias("month"),
        outcome_override.alias("settled"),
        (F.lower("username") != F.lower("reserved_to")).alias("delegated"),
    )
    outcome = F.coalesce(
        "settled", F.when(F.col("attended"), "used").otherwise("no_show")
    )
    # Sum as decimal because a large tenant's total microseconds would overflow a bigint.
    reserved_micros = F.sum((F.col("end") - F.col("start")).cast("decimal(20,0)")).cast(
        "double"
    )
    return (
        with_attendance(slots, lab)
        .groupBy("fqdn", "month", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("reservations"),
            (reserved_micros / HOUR).alias("reserved_hours"),
            F.count_if("delegated").alias("delegated"),
        )
    )


def session_reservation_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions per tenant and month by whether they began in the user's booking, another's, or none."""
    lab = Lab.open(spark, source)
    session_starts = _explode_person_scopes(
        with_session_span(distinct_sessions(lab.device_events)), "username"
    ).withColumns({"at": F.col("start"), "month": month_start("event_time")})
    slots = _explode_person_scopes(
        bookings(lab.reservation_events).dropna(subset="handset_id"), "reserved_to"
    )
    sessions_with_booking_end = look_up(
        session_starts,
        slots.withColumnRenamed("start", "at"),
        _SCOPED_DEVICE_KEY,
        {"held_until": up_to(F.max, "end")},
        session_booking_slicing(lab),
    )

    # A user's own booking also matches the all-users scope. Subtracting it avoids regrouping a session's two rows.
    is_booked = is_true(F.col("held_until") > F.col("at"))
    is_all_users = F.isnull("person")
    in_own = (is_booked & ~is_all_users).cast("long")
    in_any = (is_booked & is_all_users).cast("long")
    weights = {
        "own": in_own,
        "other": in_any - in_own,
        "none": is_all_users.cast("long") - in_any,
    }
    return (
        sessions_with_booking_end.withColumns(weights)
        .unpivot(
            ["fqdn", "month", "duration_in_millis"], list(weights), "cover", "weight"
        )
        .groupBy("fqdn", "month", "cover")
        .agg(
            F.sum("weight").alias("sessions"),
            F.sum(F.col("weight") * F.col("duration_in_millis")).alias("total_millis"),
        )
        .where(F.col("sessions") > 0)
    )


def _explode_person_scopes(df: DataFrame, user_column: str) -> DataFrame:
    """Emit each row with a null ``person`` (the all-users scope) and again with its ``user_column``, if not null.

    This lets a single pass compute both the all-users and the per-user results.
    """
    return df.withColumn(
        "person", F.explode(F.array_distinct(F.array(F.lit(None), user_column)))
    )
