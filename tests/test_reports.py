"""Tests for report row limits, sort order and edge cases."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from labmeter import Settings, plans, settings
from labmeter.sql import load_statement
from tests.builders import (
    ANN,
    at,
    close_event,
    device,
    make_lab,
    first_user_access_tables,
    open_event,
    order,
    settings_with,
    user,
)
from tests.compare import assert_matches_sql, collect_sorted


@pytest.mark.parametrize(
    "report", [plans.session_detail, plans.last_opened, plans.token_ledger]
)
def test_per_tenant_report_limit_matches_sql(spark, messy, report):
    limit = 2 if report is plans.last_opened else 25
    sql = load_statement(report.__name__).replace(
        "getvariable('report_limit')", str(limit)
    )
    assert_matches_sql(
        report(spark, messy, settings_with(report_limit=limit)), messy, sql
    )


@pytest.mark.parametrize(
    "limit, minutes", [(2, [3, 3]), (3, [3, 3, 2, 2]), (None, [3, 3, 2, 2, 1, 1])]
)
def test_session_detail_limit_counts_duplicates_but_not_group_fanout(
    spark, limit, minutes
):
    lab = make_lab(
        spark,
        device_events=[close_event(at(minute)) for minute in (1, 3, 2, 3)],
        lab_users=[user()],
        devices=[device()],
        **first_user_access_tables(roles=[], groups=["QA", "Dev"]),
    )
    report_df = plans.session_detail(
        spark, lab, settings_with(report_limit=limit), ordered=True
    )
    assert [row.event_time for row in report_df.collect()] == [
        at(minute) for minute in minutes
    ]


def test_users_without_open_events_are_sorted_last(spark):
    users = [
        user("never@corp.example"),
        user(),
        user("bo@corp.example"),
        user("x@other.example"),
    ]
    events = [open_event(at(9)), open_event(at(5), username="bo@corp.example")]
    lab = make_lab(spark, lab_users=users, device_events=events)
    report_df = plans.last_opened(
        spark, lab, settings_with(email_pattern="%@corp.example")
    )
    assert [row.username for row in report_df.collect()] == [
        "bo@corp.example",
        ANN,
        "never@corp.example",
    ]


def test_monthly_totals_include_period_end_boundary_and_count_once_per_role(spark):
    times = [datetime(2024, 4, 1), datetime(2024, 4, 1, 0, 0, 1)]
    lab = make_lab(
        spark,
        device_events=[close_event(time, 150, status="Error") for time in times],
        lab_users=[user()],
        devices=[device()],
        **first_user_access_tables(roles=["QTP", "a", "a", "b", None], groups=["QA"]),
    )
    columns = ["year", "month", "count", "sum_in_hours"]
    assert collect_sorted(plans.monthly_hours(spark, lab), *columns) == [
        (2024, 4, 1, 3)
    ]
    totals_by_role = collect_sorted(
        plans.role_monthly_hours(spark, lab), "role", *columns
    )
    assert totals_by_role == [("a", 2024, 4, 1, 3), ("b", 2024, 4, 1, 3)]


@pytest.mark.parametrize(
    "report", [plans.session_detail, plans.last_opened, plans.token_ledger]
)
def test_large_tenant_report_is_not_truncated(spark, report):
    names = [f"u{number}@corp.example" for number in range(12_000)]
    lab = make_lab(
        spark,
        lab_users=[user(name, number) for number, name in enumerate(names)],
        devices=[device()],
        device_events=[close_event(at(0), username=name) for name in names],
        billing_admin=[order(at(0), 10, username=name) for name in names],
    )
    assert collect_sorted(report(spark, lab), "username") == sorted(zip(names))


def test_reports_cover_full_history_without_start_date(spark):
    times = [datetime(1969, 7, 20), datetime(2030, 5, 1)]
    events = [
        event for time in times for event in (open_event(time), close_event(time))
    ]
    lab = make_lab(spark, device_events=events, lab_users=[user()], devices=[device()])
    full_history_settings = Settings(run_date=date(2031, 1, 1))
    for report in (plans.session_detail, plans.feed_export):
        assert collect_sorted(
            report(spark, lab, full_history_settings), "event_time"
        ) == list(zip(times))
    assert collect_sorted(
        plans.monthly_hours(spark, lab, full_history_settings), "year"
    ) == [(1969,), (2030,)]
    with pytest.raises(ValueError, match="first day"):
        plans.rolling_active_users(spark, lab, full_history_settings)


def test_run_date_is_required(spark, monkeypatch):
    monkeypatch.setattr(settings, "_defaults", None)
    with pytest.raises(ValueError, match="run date"):
        plans.monthly_hours(spark, make_lab(spark))
