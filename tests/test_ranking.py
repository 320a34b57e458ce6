from __future__ import annotations

import random

import pytest

from labmeter.operators import ranking
from tests.compare import collect_sorted


def test_latest_per_key_treats_null_as_a_key(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 3), (None, 2), (None, 4)], "key string, id long"
    )
    assert collect_sorted(ranking.latest_per_key(df, ["key"], "id")) == [
        ("a", 3),
        (None, 4),
    ]


@pytest.mark.parametrize("partitions", [1, 8, 600])
def test_top_n_per_key_is_independent_of_partition_count(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(ranking, "shuffle_partitions", lambda _: partitions)
    rows = [("big", value) for value in random.Random(0).sample(range(3000), 3000)] + [
        ("small", 7)
    ]
    top_df = ranking.top_n_per_key(
        spark.createDataFrame(rows, "key string, value int"), ["key"], ["value"], 3
    )
    assert collect_sorted(top_df) == [
        ("big", 0, 1),
        ("big", 1, 2),
        ("big", 2, 3),
        ("small", 7, 1),
    ]


def test_top_n_per_key_positions_account_for_duplicate_counts(spark):
    df = spark.createDataFrame(
        [("a", value, 4) for value in range(50)], "key string, value int, n long"
    )
    top_df = ranking.top_n_per_key(df, ["key"], ["value"], 9, copies="n")
    assert collect_sorted(top_df, "value", "position") == [(0, 1), (1, 5), (2, 9)]
