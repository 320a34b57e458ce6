"""Tests for running aggregates and lookups against a brute-force reference under each slicing configuration."""

from __future__ import annotations

import operator
import random
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from labmeter.operators.running import (
    after,
    before,
    look_up,
    with_aggregates_at_bounds,
    onward,
    with_running_aggregates,
    up_to,
)
from labmeter.operators.slicing import Slicing
from tests.builders import configured
from tests.compare import sort_rows, collect_sorted

SLICINGS = {
    "uncut": Slicing(),
    "one key": Slicing("key <=> 'a'", [-5, 0, 1, 7]),
    "every position": Slicing("true", range(-12, 13)),
    "crowded positions": Slicing("true", [-10, -10, -4, 0, 0, 0, 1, 1, 5, 5, 8, 8]),
}
FRAME_COMPARATORS = {
    before: operator.lt,
    up_to: operator.le,
    onward: operator.ge,
    after: operator.gt,
}
COMBINERS = {F.sum: sum, F.min: min, F.max: max}
AGGREGATES = {
    f"{frame.__name__}_{agg.__name__}": frame(agg, "value")
    for frame in FRAME_COMPARATORS
    for agg in COMBINERS
}

with_each_slicing = pytest.mark.parametrize("slicing", SLICINGS.values(), ids=SLICINGS)


def random_points(count: int, seed: int) -> list[tuple]:
    choose = random.Random(seed).choice
    keys = ["a", "a", "b", None]
    positions = range(-10, 11)
    values = [None, *range(-3, 9)]
    return [(choose(keys), choose(positions), choose(values)) for _ in range(count)]


def reference_aggregates(points: list[tuple], key: str | None, position: int) -> tuple:
    def get_frame_values(compare) -> list[int]:
        return [
            value
            for k, pos, value in points
            if k == key and compare(pos, position) and value is not None
        ]

    frames = map(get_frame_values, FRAME_COMPARATORS.values())
    return tuple(
        agg(frame) if frame else None for frame in frames for agg in COMBINERS.values()
    )


@with_each_slicing
def test_running_aggregates_match_reference(spark, slicing):
    points = random_points(80, seed=1)
    df = spark.createDataFrame(points, "key string, at long, value long")
    expected = [point + reference_aggregates(points, *point[:2]) for point in points]
    assert collect_sorted(
        with_running_aggregates(df, ["key"], "at", AGGREGATES, slicing)
    ) == sort_rows(expected)


@with_each_slicing
def test_look_up_matches_reference(spark, slicing):
    points = random_points(60, seed=2)
    probes = [*random_points(40, seed=3), ("no points", 0, 0)]
    result_df = look_up(
        spark.createDataFrame(probes, "key string, at long, value long"),
        spark.createDataFrame(points, "key string, at long, value long"),
        ["key"],
        AGGREGATES,
        slicing,
    )
    assert collect_sorted(result_df) == sort_rows(
        probe + reference_aggregates(points, *probe[:2]) for probe in probes
    )


@with_each_slicing
def test_tiebreakers_order_rows_with_equal_position(spark, slicing):
    rows = [("a", 0, "y"), ("a", 0, "x"), ("a", -9, "z")]
    df = spark.createDataFrame(rows, "key string, at long, tie string")
    numbered_df = with_running_aggregates(
        df, ["key"], "at", {"n": up_to(F.sum, F.lit(1))}, slicing, ties=["tie"]
    )
    assert collect_sorted(numbered_df, "n", "tie") == [(1, "z"), (2, "x"), (3, "y")]


@with_each_slicing
def test_interval_with_null_start_still_gets_aggregates_at_end(spark, slicing):
    intervals_df = spark.createDataFrame(
        [("a", None, 5), ("a", -20, 9)], "key string, start long, end long"
    )
    points = [("a", 1, 10), ("a", 8, 20), ("a", None, 40)]
    points_df = spark.createDataFrame(points, "key string, at long, n long")
    result_df = with_aggregates_at_bounds(
        intervals_df, points_df, ["key"], {"sum": onward(F.sum, "n")}, slicing
    )
    assert collect_sorted(result_df, "end", "sum_at_start", "sum_at_end") == [
        (5, None, 20),
        (9, 30, None),
    ]


def test_measured_slicing_splits_hot_key_with_skewed_positions(spark):
    row_count, row_id = 900_000, F.col("id")
    df = spark.range(row_count).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id % 1000).alias("key"),
        F.when(row_id < row_count // 2, row_id).otherwise(row_id * 10**9).alias("at"),
    )
    slicing = Slicing.measure(df, ["key"], "at")
    assert collect_sorted(df.where(slicing.is_hot()).select("key").distinct()) == [
        (-1,)
    ]
    slice_sizes_df = slicing.with_slices(df, "at").groupBy("key", "_slice").count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < row_count / 50


def test_look_up_spreads_hot_position_across_partitions(spark):
    df = spark.range(600_000).selectExpr("'a' AS key", "least(id, 200000) AS at", "id")
    result_df = look_up(
        df,
        df,
        ["key"],
        {"n": up_to(F.sum, F.lit(1))},
        Slicing.measure(df, ["key"], "at"),
    )
    correct_df = result_df.where("n = if(at < 200000, at + 1, 600000)")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            count
            for _, count in collect_sorted(
                correct_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) < 200_000


def test_look_up_scales_to_many_slice_boundaries(spark):
    df = spark.range(5_000).selectExpr("'a' AS key", "id * 13 AS at")
    slicing = Slicing("true", [*range(64_000), *range(0, 64_000, 100)])
    result_df = look_up(df, df, ["key"], {"n": up_to(F.sum, F.lit(1))}, slicing)
    assert collect_sorted(result_df, "at", "n") == [
        (13 * n, n + 1) for n in range(5_000)
    ]


def test_slice_index_counts_boundaries_at_or_before_position(spark):
    boundaries = [2, 3, 7, 8, 15]
    sliced_df = Slicing("true", boundaries).with_slices(spark.range(20), "id")
    assert collect_sorted(sliced_df, "id", "_slice") == [
        (pos, bisect_right(boundaries, pos)) for pos in range(20)
    ]


def test_low_volume_keys_are_not_sliced(spark):
    assert (
        Slicing.measure(spark.range(1000).withColumn("key", F.lit(1)), ["key"], "id")
        == Slicing()
    )
