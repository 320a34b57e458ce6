"""The reservation change log as a slowly changing dimension (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.columns import is_true
from labmeter.operators.running import after, before, with_running_aggregates, up_to
from labmeter.operators.slicing import Slicing
from labmeter.sources.lab import Lab, Source
from labmeter.views.reservations import DELETE, RESERVATION_KEY, successful_changes


def reservation_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every version of each reservation, with its author and validity period.

    A successful event starts a new version if it changes the holder, device, slot or deleted flag.
    Versions are ordered by id, even when the logged timestamps are out of order.
    """
    is_deleted = is_true(F.col("event_type") == DELETE).alias("deleted")
    changes = successful_changes(Lab.open(spark, source).reservation_events).select(
        *RESERVATION_KEY,
        "id",
        F.struct(
            "reserved_to", "handset_id", "start_time", "end_time", is_deleted
        ).alias("state"),
        F.col("username").alias("changed_by"),
        F.col("event_time").alias("valid_from"),
    )
    slicing = Slicing.measure(changes, RESERVATION_KEY, "id")
    lag_aggregates = {"previous": before(F.max, F.struct("id", "state"))}
    versions = with_running_aggregates(
        changes, RESERVATION_KEY, "id", lag_aggregates, slicing, ties=[]
    ).where(~F.col("state").eqNullSafe(F.col("previous.state")))
    version_aggregates = {
        "version": up_to(F.sum, F.lit(1)),
        "next": after(F.min, F.struct("id", "valid_from")),
    }
    return with_running_aggregates(
        versions, RESERVATION_KEY, "id", version_aggregates, slicing, ties=[]
    ).select(
        *RESERVATION_KEY,
        F.col("version").cast("int"),
        "state.*",
        "changed_by",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
        F.isnull("next").alias("is_current"),
    )
