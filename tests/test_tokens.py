"""Tests for token billing and the three reservation usage metrics, with hand-calculated expected values."""

from __future__ import annotations

from datetime import datetime

import pytest

from labmeter import plans
from tests.builders import (
    account,
    at,
    billing_tables,
    close_event,
    device,
    make_lab,
    order,
    reservation,
    segment,
    settings_with,
    user,
)
from tests.compare import collect_sorted

# Each case is (sessions, tokens used per billing, unused minutes per the feed, occupied minutes) for a
# reservation from minute 0 to 60. Each session is (close minute, duration in minutes).
OVERLAP_CASES = {
    "idle": ([], 0, 60, 0),
    "inside": ([(30, 20)], 20, 40, 20),
    "over the start": ([(10, 30)], 10, 30, 10),
    "over the end": ([(80, 30)], 10, 60, 10),
    "spanning": ([(90, 120)], 60, 60, 60),
    "closing at the end": ([(60, 15)], 15, 45, 15),
    "closing at the start": ([(0, 15)], 0, 45, 0),
    "start, inside and end": ([(10, 30), (40, 10), (80, 30)], 30, 20, 30),
    "overlapping each other": ([(10, 30), (20, 40)], 50, None, 20),
    "closing together after the end": ([(70, 15), (70, 30)], 20, 60, 20),
}


@pytest.fixture
def overlaps(spark):
    """Build a lab with one reservation and device per overlap case, using the case name as their ID."""
    reservation_events = [
        reservation(n, reservation_id=case, handset_id=case)
        for n, case in enumerate(OVERLAP_CASES)
    ]
    events = [
        close_event(at(close_minute), duration_minutes, handset_id=case)
        for case, (sessions, *_) in OVERLAP_CASES.items()
        for close_minute, duration_minutes in sessions
    ]
    user_tables = {"lab_users": [user()], "accounts": [account()]}
    return make_lab(
        spark,
        reservation_events=reservation_events,
        device_events=events,
        **user_tables,
    )


def test_billing_adjusts_sessions_at_both_reservation_boundaries(spark, overlaps):
    actual = collect_sorted(
        plans.token_reservations(spark, overlaps),
        "handset_id",
        "tokens_charged",
        "tokens_used",
    )
    assert actual == sorted(
        (case, 60, used) for case, (_, used, _, _) in OVERLAP_CASES.items()
    )


def test_feed_attributes_full_session_duration_by_close_time(spark, overlaps):
    actual = dict(
        collect_sorted(
            plans.unused_reservations(spark, overlaps), "device_id", "duration_hours"
        )
    )
    assert actual == {
        case: unused / 60 for case, (_, _, unused, _) in OVERLAP_CASES.items() if unused
    }


def test_occupancy_does_not_double_count_overlapping_sessions(spark, overlaps):
    actual = dict(
        collect_sorted(
            plans.reservation_occupancy(spark, overlaps), "reservation_id", "own_micros"
        )
    )
    assert actual == {
        case: occupied * 60_000_000 for case, (*_, occupied) in OVERLAP_CASES.items()
    }


def test_reservation_charges_use_latest_successful_event(spark):
    reservation_events = [
        reservation(1, reservation_id="failed update"),
        reservation(
            2, "UPDATE", end=90, reservation_id="failed update", status="Error"
        ),
        reservation(3, "DELETE", reservation_id="only cancelled"),
        reservation(4, reservation_id="twice", event_time=at(-20)),
        reservation(5, reservation_id="twice", event_time=at(-10), end=60.5),
        reservation(6, reservation_id="unlimited plan", reserved_to="bo"),
    ]
    user_tables = {
        "lab_users": [user(), user("bo", account_id=2)],
        "accounts": [account(), account(0.99, 2)],
    }
    charges_df = plans.token_reservations(
        spark, make_lab(spark, reservation_events=reservation_events, **user_tables)
    )
    columns = [
        "charging_or_reservation_id",
        "tokens_charged",
        "initiation_time",
        "modified",
    ]
    assert collect_sorted(charges_df, *columns) == [
        ("failed update", 60, at(-24 * 60), False),
        ("only cancelled", 60, None, True),
        ("twice", 61, at(-20), False),
        ("twice", 61, at(-10), False),
    ]


def test_ledger_lists_charges_and_credits_newest_first(spark):
    midnight = datetime(2024, 2, 6)
    lab = make_lab(
        spark,
        **billing_tables(
            segment(690, 705, charging_id="c,1"), segment(705, 720, charging_id="c,1")
        ),
        billing_admin=[order(at(-5), 100)] * 2,
        reservation_events=[reservation(1, "UPDATE")],
        lab_users=[user(last_name="Lee, Jr.")],
        accounts=[account()],
        devices=[device()],
    )
    ledger_df = plans.token_ledger(
        spark, lab, settings_with(run_date=midnight.date()), ordered=True
    )
    columns = [
        "charging_or_reservation_id",
        "tokens_charged",
        "tokens_wasted",
        "modified",
        "last_name",
    ]
    assert ledger_df.select(columns).collect() == [
        ("c,1", 15, 0, "", "Lee Jr."),
        ("r1", 60, 60, "Yes", "Lee Jr."),
        (None, -100, -100, "", "Lee Jr."),
    ]
