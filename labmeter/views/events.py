"""Sessions and logins in the device audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.clock import to_epoch_micros
from labmeter.functions.numbers import MILLISECOND

# Event types and statuses of the audit logs.
OPEN = "HS_OPEN"
CLOSE = "HS_CLOSE"
SUCCESS = "Success"
ERROR = "Error"

USER_KEY = ["fqdn", "username"]
DEVICE_KEY = ["fqdn", "handset_id"]
DEVICE_USER_KEY = ["fqdn", "handset_id", "username"]


def succeeded() -> Column:
    return F.col("status") == SUCCESS


def not_failed() -> Column:
    """Any status but an error, such as a warning. A missing status does not pass."""
    return F.col("status") != ERROR


def is_session() -> Column:
    """Whether a close records time that was really spent on the device."""
    return not_failed() & (F.col("duration_in_millis") > 0)


def events_of_type(events: DataFrame, *event_types: str) -> DataFrame:
    """The rows of the given types that have a time, of any status."""
    return events.where(
        F.col("event_type").isin(*event_types) & F.isnotnull("event_time")
    )


def valid_sessions(events: DataFrame) -> DataFrame:
    """The closes that record a session, with all their columns and with repeated rows kept."""
    return events_of_type(events, CLOSE).where(is_session())


def distinct_sessions(events: DataFrame) -> DataFrame:
    """Each session once, however often the log repeats it."""
    return (
        valid_sessions(events)
        .select(*DEVICE_USER_KEY, "event_time", "duration_in_millis")
        .distinct()
    )


def with_session_span(closes: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds. A session ends at its close and lasts its duration."""
    end = to_epoch_micros("event_time")
    return closes.withColumns(
        {"start": end - F.col("duration_in_millis") * MILLISECOND, "end": end}
    )


def busy_intervals(events: DataFrame) -> DataFrame:
    """When each named device was in use, and by whom. Repeats stay, as they add nothing to a union."""
    named = valid_sessions(events).where(F.isnotnull("handset_id"))
    return with_session_span(named).select(*DEVICE_USER_KEY, "start", "end")


def logins(events: DataFrame) -> DataFrame:
    """The times at which a user opened a device, with the name lower-cased."""
    opens = events_of_type(events, OPEN).where(not_failed() & F.isnotnull("username"))
    return opens.select("fqdn", F.lower("username").alias("username"), "event_time")
