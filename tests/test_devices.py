"""Tests for the device queries, with manually calculated expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

from labmeter import plans
from tests.builders import at, close_event, device, make_lab, open_event
from tests.compare import collect_sorted


def test_close_sorts_before_open_at_same_timestamp(spark):
    events = [
        open_event(at(-5)),
        open_event(at(0)),
        open_event(at(10)),
        close_event(at(10), 8),
        close_event(at(10), 9),
    ]
    events += [close_event(at(20), 10), close_event(at(30))]
    pairs = plans.open_close_pairing(spark, make_lab(spark, device_events=events))
    assert collect_sorted(
        pairs, "opened_at", "closed_at", "outcome", "drift_micros"
    ) == [
        (at(-5), None, "open_only", None),
        (at(0), at(10), "paired", 60_000_000),
        (at(10), at(20), "paired", 0),
        (None, at(30), "close_only", None),
    ]


def test_successful_open_ends_failure_streak(spark):
    events = [open_event(at(minute), status="Error") for minute in range(8)] + [
        open_event(at(3), username="bo")
    ]
    streaks = plans.device_failure_streaks(spark, make_lab(spark, device_events=events))
    columns = ["first_failure", "failures", "users", "recovered_at"]
    assert collect_sorted(streaks, *columns) == [
        (at(0), 3, 1, at(3)),
        (at(4), 4, 1, None),
    ]


def test_idle_period_requires_fourteen_full_days(spark):
    def make_session(start: datetime, name: str) -> dict:
        return close_event(start + timedelta(days=200), 200 * 24 * 60, handset_id=name)

    threshold = datetime(2023, 10, 15)
    events = [
        make_session(threshold, "just"),
        make_session(threshold - timedelta(microseconds=1), "not quite"),
    ]
    devices = [device(name) for name in ("just", "not quite", "never used")]
    idle_periods = plans.idle_device_spells(
        spark, make_lab(spark, device_events=events, devices=devices)
    )
    columns = ["device_id", "idle_days", "ongoing"]
    assert collect_sorted(idle_periods, *columns) == [
        ("just", 14.0, False),
        ("never used", 183.0, True),
    ]


def test_second_device_is_needed_above_five_percent_utilization(spark):
    minutes = {"A1": 100, "A2": 5, "B1": 100, "B2": 5.001}
    events = [
        close_event(at(100), duration, handset_id=name)
        for name, duration in minutes.items()
    ]
    events.append(close_event(at(90), 80, handset_id="A1"))
    devices = [device(name, model=name[0]) for name in minutes] + [device("spare")]
    plan = plans.model_capacity_plan(
        spark, make_lab(spark, device_events=events, devices=devices)
    )
    columns = ["model", "peak_busy", "needed", "surplus"]
    assert collect_sorted(plan, *columns) == [
        ("A", 2, 1, 1),
        ("B", 2, 2, 0),
        (None, 0, 0, 1),
    ]
