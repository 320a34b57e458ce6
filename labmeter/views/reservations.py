"""Views over the reservation change log. The row with the highest id is a reservation's current state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, to_epoch_micros
from labmeter.functions.columns import is_true
from labmeter.operators.bounds import earliest_day_expr
from labmeter.operators.intervals import with_overlap_flag
from labmeter.operators.ranking import latest_per_key
from labmeter.operators.slicing import Slicing
from labmeter.sources.lab import Lab
from labmeter.views.events import (
    CLOSE,
    DEVICE_KEY,
    busy_intervals,
    events_of_type,
    succeeded,
)
from labmeter.views.skew import hot_device_slicing

# Reservation log event types.
ADD = "RESERVATION_ADD"
UPDATE = "RESERVATION_UPDATE"
DELETE = "RESERVATION_DELETE"

RESERVATION_KEY = ["fqdn", "reservation_id"]


def reservation_partition(num_buckets: int) -> Column:
    """Build the partition key for stored reservations from the tenant and a hash bucket of the reservation id."""
    return F.concat_ws(
        "-", "fqdn", F.pmod(F.xxhash64("reservation_id"), F.lit(num_buckets))
    )


def cancelled() -> Column:
    """Match deletes made before the slot started. A later delete releases a slot that was already held."""
    return (F.col("event_type") == DELETE) & (F.col("event_time") < F.col("start_time"))


def is_live() -> Column:
    """Match successful rows that are not cancellations. Evaluates to false if either condition is null."""
    return is_true(succeeded() & ~cancelled())


def has_slot() -> Column:
    return is_true(F.col("start_time") < F.col("end_time"))


def is_booking() -> Column:
    """Return whether a reservation's latest successful row has a valid slot and is not known to be cancelled."""
    return has_slot() & ~is_true(cancelled())


def is_creation() -> Column:
    return succeeded() & (F.col("event_type") == ADD)


def is_modification() -> Column:
    return is_true(succeeded() & F.col("event_type").isin(UPDATE, DELETE))


def successful_changes(change_log: DataFrame) -> DataFrame:
    """Return successful changes with a non-null ``reservation_id``."""
    return change_log.where(succeeded() & F.isnotnull("reservation_id"))


def latest_reservation_state(change_log: DataFrame) -> DataFrame:
    """Return the latest row per reservation, of any status. Null reservation ids form one group per tenant."""
    return latest_per_key(change_log, RESERVATION_KEY, "id")


def latest_successful_reservation(change_log: DataFrame) -> DataFrame:
    """Return the latest successful change per reservation."""
    return latest_per_key(successful_changes(change_log), RESERVATION_KEY, "id")


def with_slot_span(reservations: DataFrame) -> DataFrame:
    """Add the slot's ``start`` and ``end`` in epoch microseconds."""
    return reservations.withColumns(
        {"start": to_epoch_micros("start_time"), "end": to_epoch_micros("end_time")}
    )


def bookings(change_log: DataFrame) -> DataFrame:
    """Return valid, uncancelled reservations with their holder, device and slot."""
    valid_bookings = latest_successful_reservation(change_log).where(is_booking())
    return with_slot_span(
        valid_bookings.select(
            *RESERVATION_KEY,
            "username",
            "reserved_to",
            "handset_id",
            "start_time",
            "end_time",
        )
    )


def session_booking_slicing(lab: Lab) -> Slicing:
    """Compute the hot-key time slicing for operations that match all sessions against all bookings."""
    return hot_device_slicing(
        busy_intervals(lab.device_events), with_slot_span(lab.reservation_events)
    )


def with_attendance(slots: DataFrame, lab: Lab) -> DataFrame:
    """Add an ``attended`` flag: whether the holder had a session on the device that overlaps the slot."""
    sessions = (
        busy_intervals(lab.device_events)
        .dropna()
        .withColumnRenamed("username", "reserved_to")
    )
    flagged = with_overlap_flag(
        slots, sessions, [*DEVICE_KEY, "reserved_to"], session_booking_slicing(lab)
    )
    return flagged.withColumnRenamed("overlapped", "attended")


def closes_since_first_slot(lab: Lab, change_log: DataFrame) -> DataFrame:
    """Return close events since each tenant's first slot date in ``change_log``, so short periods need few rows."""
    first_day = earliest_day_expr(
        change_log, "fqdn", day_of(F.least("start_time", "end_time"))
    )
    return events_of_type(lab.between(first_day).device_events, CLOSE)
