"""Operators on half-open intervals ``[start, end)``, given in microseconds and grouped by key columns.

Sessions and bookings of a shared device overlap heavily, so an interval-to-interval join would be
quadratic. Every operator here reduces the problem to running aggregates over the endpoints.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmeter.functions.columns import is_true
from labmeter.functions.numbers import default_zero, floor_to
from labmeter.operators.joins import join_aggregate
from labmeter.operators.running import (
    after,
    before,
    look_up,
    with_aggregates_at_bounds,
    with_running_aggregates,
    up_to,
)
from labmeter.operators.slicing import Slicing


def flatten(intervals: DataFrame, keys: Sequence[str], slicing: Slicing) -> DataFrame:
    """Return non-overlapping intervals with the same coverage. Adjacent intervals are not merged."""
    longest_per_start = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    return (
        with_running_aggregates(
            longest_per_start, keys, "start", {"reach": before(F.max, "end")}, slicing
        )
        .select(*keys, F.greatest("start", "reach").alias("start"), "end")
        .where(F.col("start") < F.col("end"))
    )


def build_timeline(
    intervals: DataFrame, keys: Sequence[str], slicing: Slicing
) -> DataFrame:
    """Split time into segments at every endpoint and count the intervals covering each segment.

    ``opened`` and ``closed`` count the intervals that begin and end at the segment's ``start``, and
    ``depth`` counts those that cover it. The last segment of a key has depth 0 and a null ``end``.
    """
    endpoints = intervals.select(
        *keys, F.posexplode(F.array("start", "end")).alias("side", "start")
    )
    changes = endpoints.groupBy(*keys, "start").agg(
        F.count_if(F.col("side") == 0).alias("opened"),
        F.count_if(F.col("side") == 1).alias("closed"),
    )
    depth = up_to(F.sum, F.col("opened") - F.col("closed"))
    return with_running_aggregates(
        changes, keys, "start", {"depth": depth, "end": after(F.min, "start")}, slicing
    )


def with_covered_length(
    slots: DataFrame, intervals: DataFrame, keys: Sequence[str], slicing: Slicing
) -> DataFrame:
    """Add ``covered``: the length of each distinct slot that is covered by at least one interval."""
    segments = flatten(intervals, keys, slicing).withColumnRenamed("start", "at")
    aggregates = {
        "begun": before(F.sum, F.col("end") - F.col("at")),
        "reach": before(F.max, "end"),
    }
    # Total length of the segments starting before a bound, minus the part of the last one that extends past it.
    covered_until = {
        side: default_zero(f"begun_at_{side}")
        - F.greatest(F.col(f"reach_at_{side}") - F.col(side), F.lit(0))
        for side in ("start", "end")
    }
    return with_aggregates_at_bounds(slots, segments, keys, aggregates, slicing).select(
        *slots.columns, (covered_until["end"] - covered_until["start"]).alias("covered")
    )


def with_overlap_flag(
    slots: DataFrame, intervals: DataFrame, keys: Sequence[str], slicing: Slicing
) -> DataFrame:
    """Add ``overlapped``: whether any interval overlaps the slot."""
    slot_ends = slots.withColumn("at", F.col("end"))
    interval_starts = intervals.withColumnRenamed("start", "at")
    with_max_end = look_up(
        slot_ends, interval_starts, keys, {"reach": before(F.max, "end")}, slicing
    )
    return with_max_end.select(
        *slots.columns, is_true(F.col("reach") > F.col("start")).alias("overlapped")
    )


def find_gaps(
    bounds: DataFrame, intervals: DataFrame, keys: Sequence[str], min_length: int
) -> DataFrame:
    """Return the maximal uncovered gaps within each key's bounds that are at least ``min_length`` long.

    ``bounds`` has one row per key. No such gap fits between intervals that start less than
    ``min_length`` apart, so intervals are first merged into one row per key and ``min_length`` time bucket.
    """
    limits = bounds.select(
        *keys, F.col("start").alias("lower"), F.col("end").alias("upper")
    )
    # A zero-length sentinel at the upper bound closes the last gap and exposes the bounds to the key's window.
    sentinels = limits.withColumns({"start": F.col("upper"), "end": F.col("upper")})
    covered = _bounding_intervals(intervals, keys, min_length).unionByName(
        sentinels, allowMissingColumns=True
    )

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lower = F.max("lower").over(key_window)
    upper = F.max("upper").over(key_window)
    return covered.select(
        *keys,
        F.greatest(F.max("end").over(preceding_window), lower).alias("start"),
        F.when(F.col("start") < upper, F.col("start")).otherwise(upper).alias("end"),
    ).where(F.col("end") - F.col("start") >= min_length)


def with_islands(intervals: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add ``island_start`` and ``island_end``, the bounds of each interval's group (gaps and islands).

    A gap longer than ``max_gap`` starts a new island. The windows run over one row per ``max_gap`` time
    bucket, regardless of how many intervals a key has. Keys must not be null.
    """
    bucket_window = Window.partitionBy(*keys).orderBy("_cell")
    previous_max_end = F.max("end").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = (
        _bounding_intervals(intervals, keys, max_gap)
        .withColumn("breaks", ~is_true(F.col("start") <= previous_max_end + max_gap))
        .withColumn(
            "island_start",
            F.max(F.when(F.col("breaks"), F.col("start"))).over(bucket_window),
        )
        .withColumn(
            "island_end", F.max("end").over(Window.partitionBy(*keys, "island_start"))
        )
        .select(*keys, "_cell", "island_start", "island_end")
    )
    bucketed = intervals.withColumn("_cell", floor_to("start", max_gap))
    return join_aggregate(bucketed, islands, [*keys, "_cell"]).drop("_cell")


def _bounding_intervals(
    intervals: DataFrame, keys: Sequence[str], bucket_width: int
) -> DataFrame:
    """Bucket intervals by start time and return one bounding interval per key and bucket."""
    return intervals.groupBy(*keys, floor_to("start", bucket_width).alias("_cell")).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
