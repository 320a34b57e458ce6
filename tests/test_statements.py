"""Tests that every query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import pytest

from labmeter import plans
from labmeter.export.dates import advance_sync_dates
from labmeter.export.feed import hosted_feed_export, incremental_export
from labmeter.export.relay import automation_stats_relay
from labmeter.export.reports import last_opened_csv
from labmeter.loads.automation import automation_stats_load
from labmeter.sql import load_statement, statement_names
from tests.compare import assert_same_table, run_sql

_JOBS = [
    advance_sync_dates,
    automation_stats_load,
    automation_stats_relay,
    hosted_feed_export,
    incremental_export,
    last_opened_csv,
]
_QUERIES = [getattr(plans, name) for name in plans.__all__ if name in statement_names()]


@pytest.mark.usefixtures("small_keys_are_hot")
@pytest.mark.parametrize("query", _QUERIES + _JOBS)
def test_query_matches_sql_on_messy_data_with_hot_keys(spark, messy, query):
    expected = run_sql(messy, load_statement(query.__name__))
    assert expected.num_rows > 0
    assert_same_table(query(spark, messy).toArrow(), expected)


@pytest.mark.parametrize("query", _QUERIES)
def test_query_matches_sql_on_sample_data(spark, samples, query):
    folder = samples / "sf0.001"
    assert_same_table(
        query(spark, folder).toArrow(), run_sql(folder, load_statement(query.__name__))
    )
