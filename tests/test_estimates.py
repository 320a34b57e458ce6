"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labmeter import Lab, plans
from labmeter.functions.csv import FEED_TIME, csv_record, record_bytes
from tests.builders import HOST, at, close_event, make_df, make_lab, open_event
from tests.compare import collect_sorted, sql_rows


def make_repeated_lab(spark, row: dict, count: int, **column_exprs: str) -> Lab:
    """Build a lab with ``count`` copies of the event ``row``.

    ``column_exprs`` overrides columns with SQL expressions over the 1-based row number ``n``.
    """
    numbered_df = make_df(spark, "device_events", [row]).selectExpr(
        "*", f"explode(sequence(1, {count})) AS n"
    )
    events = numbered_df.repartition(8).withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )
    return make_lab(spark).with_tables(device_events=events)


def test_active_user_count_is_exact_at_low_cardinality(spark, messy):
    exact_sql = """-- uses: logins
        SELECT fqdn, period, count(DISTINCT event_time::DATE), count(DISTINCT username)
        FROM (SELECT *, unnest([strftime(event_time, '%Y-%m'), 'all']) AS period FROM logins) GROUP BY ALL"""
    assert collect_sorted(plans.approx_active_users(spark, messy)) == sql_rows(
        messy, exact_sql
    )


def test_active_user_count_is_within_tolerance_at_high_cardinality(spark):
    lab = make_repeated_lab(
        spark, open_event(at(0)), 120_000, username="string(n % 60000)"
    )
    expected_users = pytest.approx(60_000, rel=0.03)
    actual = collect_sorted(plans.approx_active_users(spark, lab), "period", "users")
    assert actual == [("2024-02", expected_users), ("all", expected_users)]


def assert_quantiles_within_tolerance(
    durations: list[int], session_count: int, *quantiles: int
) -> None:
    assert (session_count, quantiles[-1]) == (len(durations), durations[-1])
    for probability, value in zip((0.5, 0.9, 0.99), quantiles):
        assert value in durations
        assert (
            bisect_left(durations, value) <= (probability + 0.002) * session_count + 1
        )
        assert (
            bisect_right(durations, value) >= (probability - 0.002) * session_count - 1
        )


def test_quantiles_per_tenant_and_os(spark, messy):
    exact_sql = """-- uses: sessions
        SELECT s.fqdn, os, list_sort(list(duration_in_millis))
        FROM sessions s LEFT JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id GROUP BY ALL"""
    actual = collect_sorted(plans.approx_duration_quantiles(spark, messy))
    for row, (*group_key, durations) in zip(
        actual, sql_rows(messy, exact_sql), strict=True
    ):
        assert list(row[:2]) == group_key
        assert_quantiles_within_tolerance(durations, *row[2:])


def test_quantiles_for_large_group(spark):
    lab = make_repeated_lab(
        spark, close_event(at(0)), 200_000, duration_in_millis="bigint(n) * n"
    )
    (row,) = collect_sorted(plans.approx_duration_quantiles(spark, lab))
    assert_quantiles_within_tolerance([n * n for n in range(1, 200_001)], *row[2:])


def test_heavy_hitters_meet_frequency_threshold(spark, messy):
    log = sql_rows(messy, "SELECT fqdn, lower(username), handset_id FROM device_events")
    counts = Counter(
        key
        for fqdn, user, device in log
        for key in [("user", fqdn, user), ("device", fqdn, device)]
    )
    expected = [
        (*key, n, len(log))
        for key, n in counts.items()
        if None not in key and n * 40 >= len(log)
    ]
    assert collect_sorted(
        plans.approx_heavy_hitters(spark, messy, one_in=40)
    ) == sorted(expected)


def test_heavy_hitter_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    exprs = {
        "username": "if(n % 500 = 0, 'Robot', string(n))",
        "handset_id": "string(n)",
    }
    result = plans.approx_heavy_hitters(
        spark, make_repeated_lab(spark, open_event(at(0)), 100_000, **exprs)
    )
    assert collect_sorted(result) == [("user", HOST, "robot", 200, 100_000)]


def test_export_size_estimate_matches_serialized_feed(spark, messy):
    feed = plans.feed_export(spark, messy).withColumn("duration_hours", F.lit("x" * 18))
    exact = feed.groupBy("fqdn").agg(
        F.count("*"), F.avg(record_bytes(csv_record(feed.columns, FEED_TIME)))
    )
    estimates = collect_sorted(plans.approx_export_size(spark, messy, budget=5000))
    for (fqdn, records, avg_bytes, per_chunk, chunks), expected in zip(
        estimates, collect_sorted(exact), strict=True
    ):
        assert (fqdn, records, pytest.approx(avg_bytes, rel=0.001)) == expected
        assert (per_chunk, chunks) == (
            5000 // avg_bytes,
            math.ceil(records / per_chunk),
        )


def test_export_size_estimate_is_within_tolerance_for_high_volume_account(spark):
    lab = make_repeated_lab(
        spark, close_event(at(0)), 150_000, duration_in_millis="bigint(1 + n % 50000)"
    )
    assert collect_sorted(plans.approx_export_size(spark, lab), "records") == [
        (pytest.approx(50_000, rel=0.03),)
    ]
