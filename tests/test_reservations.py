"""Tests for reservation versioning and booking conflicts, with hand-computed expected results."""

from __future__ import annotations

from labmeter import plans
from tests.builders import at, make_lab, reservation
from tests.compare import collect_sorted

MINUTE = 60_000_000


def test_history_skips_consecutive_duplicates_but_versions_reverted_state(spark):
    events = [
        reservation(-(2**63), event_time=at(-40)),
        reservation(0, event_time=at(-30)),
        reservation(1, "UPDATE", end=90, event_time=None),
        reservation(2, "DELETE", status="Error"),
        reservation(2**63 - 1, "UPDATE", event_time=at(-50)),
    ]
    versions_df = plans.reservation_history(
        spark, make_lab(spark, reservation_events=events)
    )
    assert collect_sorted(
        versions_df, "version", "end_time", "valid_from", "valid_to", "is_current"
    ) == [
        (1, at(60), at(-40), None, False),
        (2, at(90), None, at(-50), False),
        (3, at(60), at(-50), None, True),
    ]


def test_adjacent_bookings_do_not_conflict(spark):
    slots = {"long": (0, 60), "early": (10, 30), "late": (20, 40), "touching": (60, 90)}
    events = [
        reservation(n, "ADD", *slot, reservation_id=name)
        for n, (name, slot) in enumerate(slots.items())
    ]
    conflicts_df = plans.reservation_conflicts(
        spark, make_lab(spark, reservation_events=events)
    )
    assert collect_sorted(
        conflicts_df, "reservation_id", "conflicts", "contested_micros"
    ) == [
        ("early", 2, 20 * MINUTE),
        ("late", 2, 20 * MINUTE),
        ("long", 2, 30 * MINUTE),
    ]
