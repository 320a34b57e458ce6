"""Tests for the feed's business rules, with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from labmeter import plans
from labmeter.plans.feed.rows import FEED_COLUMNS
from tests.builders import (
    ANN,
    at,
    close_event,
    device,
    make_lab,
    first_user_access_tables,
    reservation,
    settings_with,
    tenant,
    user,
)
from tests.compare import sort_rows, collect_sorted


def test_session_produces_one_row_per_group(spark):
    lab = make_lab(
        spark,
        device_events=[close_event(at(0), 30)] * 2,
        devices=[
            device(
                location="Lab",
                manufacturer="Acme",
                model="A1",
                os="iOS",
                os_version="10.3.1",
            )
        ],
        lab_users=[user(company_name="Corp")],
        **first_user_access_tables(roles=["b", "B", "a"], groups=["QA", "Dev", "QA"]),
    )
    feed = plans.feed_export(spark, lab)
    assert feed.dtypes == list(FEED_COLUMNS.items())
    session = ("a.lab.example", "Customer", at(0), "07", "Monday", 0.5)
    phone = (
        "Lab",
        "phone",
        "Acme",
        "A1",
        "iOS",
        "10.3.1",
        "iOS 10.3.1",
        "iOS 10",
        None,
    )
    assert collect_sorted(feed) == [
        (*session, *phone, "Corp", group, ANN, "B,a,b") for group in ("Dev", "QA")
    ]


def test_mixed_case_username_has_organization_in_sessions_and_roles_in_unused_time(
    spark,
):
    lab = make_lab(
        spark,
        device_events=[close_event(at(-100), username="Sam")],
        reservation_events=[reservation(1, username="Sam")],
        lab_users=[user("Sam", company_name="Corp")],
        **first_user_access_tables(roles=["tester"], groups=["QA"]),
    )
    columns = [
        "feed_type",
        "username",
        "organization",
        "user_roles",
        "group_name",
        "location",
    ]
    assert collect_sorted(plans.feed_export(spark, lab), *columns) == [
        ("Customer", "sam", "Corp", None, None, None),
        ("Unused", "Sam", None, "tester", "QA", "N/A"),
    ]


def test_staff_are_identified_by_username_domain(spark):
    lab = make_lab(
        spark,
        device_events=[
            close_event(at(0), username=name) for name in ("Bo@HQ.example", None)
        ],
    )
    feed = plans.feed_sessions(
        spark, lab, settings_with(staff_domain="@hq.example", staff_label="Staff")
    )
    assert collect_sorted(feed, "username", "feed_type") == [
        ("bo@hq.example", "Staff"),
        (None, "Customer"),
    ]


def test_unused_time_requires_active_latest_reservation_record(spark):
    latest_events = {
        "updated": {"action": "UPDATE", "end": 30},
        "update failed": {"action": "UPDATE", "status": "Error"},
        "deleted before": {"action": "DELETE", "event_time": at(-1)},
        "deleted at the start": {"action": "DELETE", "event_time": at(0)},
        "deleted at an unknown time": {"action": "DELETE", "event_time": None},
    }
    log = []
    for name, latest_event in latest_events.items():
        key_fields = {"reservation_id": name, "username": name}
        log += [
            reservation(len(log), **key_fields),
            reservation(len(log) + 1, **key_fields, **latest_event),
        ]
    unused = plans.unused_reservations(spark, make_lab(spark, reservation_events=log))
    assert collect_sorted(unused, "username", "duration_hours") == [
        ("deleted at the start", 1.0),
        ("updated", 0.5),
    ]


def test_union_of_adjacent_periods_matches_full_export(spark, messy):
    split_date = date(2024, 2, 1)
    period_settings = [
        settings_with(run_date=split_date),
        settings_with(report_start=split_date),
    ]
    earlier, later = (
        collect_sorted(plans.feed_export(spark, messy, settings))
        for settings in period_settings
    )
    assert earlier and later
    assert sort_rows(earlier + later) == collect_sorted(plans.feed_export(spark, messy))


@pytest.mark.parametrize(
    "zone, hours", [("Asia/Kolkata", ["05"]), ("Office Time", []), (None, [])]
)
def test_export_uses_tenant_last_sync_date_and_time_zone(spark, zone, hours):
    boundary_times = [
        datetime(2024, 1, 31, 23, 59, 59, micros) for micros in (400_000, 600_000)
    ]
    registry = [tenant(last_sync=date(2024, 2, 1), tz=zone)]
    lab = make_lab(
        spark,
        device_events=[close_event(time) for time in boundary_times],
        tenants=registry,
    )
    actual = collect_sorted(
        plans.multi_tenant_export(spark, lab), "event_time", "hour_of_day"
    )
    assert actual == [(datetime(2024, 2, 1), hour) for hour in hours]
