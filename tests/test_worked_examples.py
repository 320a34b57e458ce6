"""Tests on small datasets with expected results calculated by hand, independently of the SQL statements."""

from __future__ import annotations

from datetime import date, datetime

from labmeter import plans
from labmeter.loads.access import import_access_tables, get_owner_labels
from labmeter.plans.tenants.recent import activity_before
from labmeter.sources.schemas import ACCESS_TABLES, to_ddl
from labmeter.storage.scratch import create_local_df
from tests.builders import (
    ANN,
    HOST,
    PHONE,
    account,
    at,
    billing_tables,
    close_event,
    device,
    download,
    make_lab,
    first_user_access_tables,
    open_event,
    order,
    reservation,
    segment,
    settings_with,
    tenant,
    user,
)
from tests.compare import collect_sorted

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DAY, MINUTE_MICROS = 24 * 60, 60_000_000


def collect_without_tenant(df) -> list[tuple]:
    """Collect sorted rows without the tenant column, which is constant in these tests."""
    return collect_sorted(df.drop("fqdn"))


def test_reports_filter_close_events_differently(spark):
    users = [user(), user("sam@INTERNAL.example"), user("old@legacy.example")]
    events = [close_event(at(0), username=user_row["name"]) for user_row in users]
    events += [
        close_event(at(0), status="Error"),
        close_event(at(0), 0),
        close_event(at(0), 0, handset_id="retired"),
    ]
    lab = make_lab(spark, device_events=events, lab_users=users, devices=[device()])
    assert collect_without_tenant(plans.report_reconciliation(spark, lab)) == [
        (FEBRUARY, 6, 3, 3, 3, 1, 1)
    ]


def test_token_waste_leaders_and_charge_breakdown(spark):
    lab = make_lab(
        spark,
        reservation_events=[
            reservation(1),
            reservation(2, start=200, end=230, reservation_id="r2"),
            reservation(3, end=20, reservation_id="r3", reserved_to="bo"),
        ],
        device_events=[close_event(at(10), 30), close_event(at(70), 30)],
        lab_users=[user(), user("bo")],
        accounts=[account()],
    )
    expected_leaders = [
        (1, ANN, 2, 1, 90, 30, 60, 0.75),
        (2, "bo", 1, 1, 20, 0, 20, 0.25),
    ]
    assert (
        collect_without_tenant(plans.token_waste_leaders(spark, lab))
        == expected_leaders
    )
    assert collect_without_tenant(plans.reservation_charge_breakdown(spark, lab)) == [
        (
            "r1",
            at(10),
            at(70),
            30 * MINUTE_MICROS,
            20 * MINUTE_MICROS,
            20 * MINUTE_MICROS,
            60,
            30,
        ),
        ("r2", None, None, 0, 0, 0, 30, 0),
        ("r3", None, None, 0, 0, 0, 20, 0),
    ]


def test_account_balance_accumulates_across_users_and_months(spark):
    lab = make_lab(
        spark,
        billing_admin=[
            order(at(-30 * DAY), 100),
            order(at(0), 5, username="bo"),
            order(at(0), 9, status="Error"),
        ],
        reservation_events=[reservation(1), reservation(2)],
        lab_users=[user(), user("bo")],
        accounts=[account()],
        devices=[device()],
        **billing_tables(segment(100, 115, username="bo")),
    )
    assert collect_without_tenant(plans.token_balances(spark, lab)) == [
        (1, JANUARY, 100, 0, 100),
        (1, FEBRUARY, 5, 75, 30),
    ]


def test_billing_audit_detects_equal_start_times_and_incomplete_segments(spark):
    segments = [
        segment(0, 15),
        segment(0, 15),
        segment(0, 10),
        segment(15, 20),
        segment(30, 31, num_of_tokens=2),
    ]
    incomplete = [
        segment(0, 4, charging_id=None),
        segment(0, 6, start_time=None),
        segment(0, 7, end_time=None),
    ]
    audit_df = plans.billing_segment_audit(
        spark, make_lab(spark, **billing_tables(*segments, *incomplete))
    )
    assert collect_without_tenant(audit_df) == [
        (FEBRUARY, 7, 2, 1, 1, 1, 1, 57, 35),
        (None, 1, 1, 0, 0, 0, 0, 7, 0),
    ]


def test_billing_reconciliation_reports_unpaid_and_overbilled_time(spark):
    lab = make_lab(
        spark,
        device_events=[
            close_event(at(30), 30),
            close_event(at(50), 30, username=ANN.upper()),
            close_event(at(5), username=None),
        ],
        reservation_events=[
            reservation(1, start=40, end=90),
            reservation(2, reservation_id="r2", reserved_to="bo"),
        ],
        **billing_tables(
            segment(-5, 10), segment(5, 15), segment(60, 62), segment(25, 20)
        ),
    )
    expected = (ANN, PHONE, *(minutes * MINUTE_MICROS for minutes in (50, 22, 25, 7)))
    assert collect_without_tenant(plans.session_billing_reconciliation(spark, lab)) == [
        expected
    ]


def test_reserved_time_balance_counts_full_sessions_from_all_users(spark):
    events = [
        close_event(at(0), 30),
        close_event(at(60), 45, username="bo"),
        close_event(at(61), 9),
        close_event(at(9), status="Error"),
    ]
    lab = make_lab(spark, reservation_events=[reservation(1)], device_events=events)
    assert collect_without_tenant(plans.reserved_time_balance(spark, lab)) == [
        ("r1", PHONE, at(60), 1.0, 1.25)
    ]


def test_late_close_events_and_reservation_updates_produce_corrections(spark):
    midnight = datetime(2024, 2, 6)
    events = [
        close_event(at(10), 5),
        close_event(at(10), 5, received_at=at(3 * DAY)),
        close_event(at(30), 20, received_at=midnight),
        close_event(at(40), 1, received_at=datetime(2300, 1, 1)),
    ]
    tablet_keys = {"reservation_id": "r2", "handset_id": "tablet"}
    reservation_events = [
        reservation(1),
        reservation(2, **tablet_keys),
        reservation(3, "UPDATE", end=30, event_time=midnight, **tablet_keys),
    ]
    corrections_df = plans.feed_corrections(
        spark,
        make_lab(spark, device_events=events, reservation_events=reservation_events),
    )
    assert collect_sorted(
        corrections_df.selectExpr(
            "kind", "handset_id", f"duration_micros div {MINUTE_MICROS}", "action"
        )
    ) == [
        ("Session", PHONE, 1, "add"),
        ("Session", PHONE, 20, "add"),
        ("Unused", PHONE, 29, "add"),
        ("Unused", PHONE, 55, "withdraw"),
        ("Unused", "tablet", 30, "add"),
        ("Unused", "tablet", 60, "withdraw"),
    ]


def test_days_without_accepted_upload_are_coverage_gaps(spark):
    def make_receipt(start: date, end: date, result: str) -> dict:
        window = {
            "run_id": str(start),
            "fqdn": HOST,
            "window_start": start,
            "window_end": end,
        }
        return window | {
            "chunk": 1,
            "records": 1,
            "sent_at": at(0),
            "body": f'{{"result":{result}}}',
        }

    late_march = date(2024, 3, 30)
    windows = [
        (JANUARY, FEBRUARY, "true"),
        (FEBRUARY, MARCH, "false"),
        (MARCH, late_march, "true"),
    ]
    receipts = [make_receipt(*window) for window in windows]
    events = [
        close_event(at(0)),
        close_event(at(0)),
        close_event(datetime(2024, 1, 31, 23, 59, 59, 500_000)),
    ]
    gaps_df = plans.export_coverage_gaps(
        spark, make_lab(spark, upload_receipts=receipts, device_events=events)
    )
    assert collect_without_tenant(gaps_df) == [
        (FEBRUARY, MARCH, 29, 2),
        (late_march, date(2024, 4, 1), 2, 0),
    ]


def test_scorecard_compares_last_30_days_with_previous_period(spark):
    internal_username = "sam@internal.example"
    lab = make_lab(
        spark,
        tenants=[tenant()],
        lab_users=[user(), user("bo"), user(internal_username)],
        device_events=[
            close_event(at(0), 60),
            close_event(at(30 * DAY), 90),
            close_event(at(31 * DAY), username=internal_username),
        ],
        reservation_events=[reservation(1, start=40 * DAY, end=40 * DAY + 30)],
    )
    assert collect_without_tenant(plans.tenant_health_scorecard(spark, lab)) == [
        (2, 1, 1.5, 1.0, 0.5, 0.5, 1.5, at(30 * DAY))
    ]


def test_automation_adoption_uses_latest_download_and_returns_null_on_overflow(spark):
    header = "tenant,project,executions,passed,failed,duration_millis\n"
    downloads = [
        download(1, f"{header}{HOST},p,99,99,0,1"),
        download(2, header + f"{HOST.upper()},p,4,3,1,900000\n" * 2),
        download(3, header + f"{HOST},p,{'9' * 18},0,1,0\n" * 10, day=60),
    ]
    lab = make_lab(
        spark, automation_downloads=downloads, device_events=[close_event(at(0), 30)]
    )
    assert collect_without_tenant(plans.automation_adoption(spark, lab)) == [
        (JANUARY, 8, 6, 2, 0.75, 0.5, 0.0),
        (FEBRUARY, 0, 0, 0, None, 0.0, 0.5),
        (MARCH, None, 0, 10, 0.0, 0.0, 0.0),
    ]


def test_unlisted_names_suggest_normalized_matches(spark):
    events = [
        close_event(at(0), username=f" {ANN.upper()}"),
        *(close_event(at(n), handset_id="retired") for n in (1, 2, 2)),
    ]
    lab = make_lab(spark, device_events=events, lab_users=[user()], devices=[device()])
    expected = [
        ("device", "retired", 2, at(2), None),
        ("user", f" {ANN.upper()}", 1, at(0), ANN),
    ]
    assert collect_without_tenant(plans.unlisted_names(spark, lab)) == expected


def test_classifies_reservation_outcomes_and_session_coverage(spark):
    reservation_events = [
        reservation(1, username="bo"),
        reservation(2, "DELETE", reservation_id="r2", start=100, end=130),
        reservation(3, reservation_id="r3", start=200, end=320, reserved_to="bo"),
        reservation(4, reservation_id="r4", start=60 * DAY, end=60 * DAY + 15),
    ]
    events = [
        close_event(at(70), 11),
        close_event(at(70), 10),
        close_event(at(110), 2),
        close_event(at(205), 5),
    ]
    lab = make_lab(spark, reservation_events=reservation_events, device_events=events)
    assert collect_without_tenant(plans.reservation_outcomes(spark, lab)) == [
        (FEBRUARY, "cancelled", 1, 0.5, 0),
        (FEBRUARY, "no_show", 1, 2.0, 1),
        (FEBRUARY, "used", 1, 1.0, 1),
        (date(2024, 4, 1), "upcoming", 1, 0.25, 0),
    ]
    expected_coverage = [
        (FEBRUARY, "none", 2, 720_000),
        (FEBRUARY, "other", 1, 300_000),
        (FEBRUARY, "own", 1, 660_000),
    ]
    assert (
        collect_without_tenant(plans.session_reservation_cover(spark, lab))
        == expected_coverage
    )


def test_device_catalog_and_os_version_share(spark):
    devices = [
        device(os="iOS", os_version="10.3.1", model="A1"),
        device("tablet", 2, os="Android", os_version="7"),
    ]
    events = [
        close_event(at(-30 * DAY), 60, cradle_id="z"),
        close_event(at(0), 30, cradle_id="a"),
        open_event(at(0), cradle_id="b"),
        open_event(at(5)),
        close_event(at(0), 90, handset_id="tablet"),
    ]
    lab = make_lab(spark, devices=devices, device_events=events)
    assert collect_without_tenant(plans.device_catalog(spark, lab)) == [
        (PHONE, None, "A1", None, "iOS 10.3.1", "iOS 10", None, at(5), "b", 3),
        ("tablet", None, None, None, "Android 7", "Android 7", None, at(0), None, 0),
    ]
    assert collect_sorted(plans.os_version_share(spark, lab)) == [
        (JANUARY, "iOS 10", 1.0, 1, 1.0, 1, None),
        (FEBRUARY, "Android 7", 1.5, 1, 0.75, 1, None),
        (FEBRUARY, "iOS 10", 0.5, 1, 0.25, 2, 1.0),
    ]


def test_user_directory_and_role_access_mismatches(spark):
    access_tables = first_user_access_tables(
        roles=["b", "B", None], groups=["QA", "Dev"]
    )
    access_tables["memberships"].append({"fqdn": HOST, "label_id": 0, "handset_id": 1})
    users = [user(), user("old", 2, email="old@legacy.example", account_id=9)]
    events = [
        close_event(at(0)),
        close_event(at(1), username="old"),
        close_event(at(2), 2, username="old"),
    ]
    lab = make_lab(
        spark,
        lab_users=users,
        accounts=[account()],
        devices=[device()],
        device_events=events,
        **access_tables,
    )
    assert collect_without_tenant(plans.user_directory(spark, lab)) == [
        (ANN, ANN, False, 1.0, True, "B,b", ";B;b;", "Dev;QA"),
        ("old", "old@legacy.example", True, None, False, None, None, None),
    ]
    assert collect_without_tenant(plans.role_access_mismatches(spark, lab)) == [
        ("old", PHONE, 2, 180_000, at(2), "b")
    ]


def test_rolling_active_users_and_retention_cohorts(spark):
    visits = [(ANN, -7), (ANN.upper(), 0), ("bo", -6), ("cy", 0), ("cy", 0)]
    lab = make_lab(
        spark,
        device_events=[
            open_event(at(day * DAY), username=name) for name, day in visits
        ],
    )
    two_day_settings = settings_with(
        logs_start=date(2024, 2, 5), run_date=date(2024, 2, 7)
    )
    assert collect_without_tenant(
        plans.rolling_active_users(spark, lab, two_day_settings)
    ) == [
        (date(2024, 2, 5), 2, 3, 3, 2 / 3),
        (date(2024, 2, 6), 0, 2, 3, 0.0),
    ]
    expected_cohorts = [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 1, 1, 2, 0.5),
        (FEBRUARY, 0, 1, 1, 1.0),
    ]
    assert (
        collect_without_tenant(plans.user_retention_cohorts(spark, lab))
        == expected_cohorts
    )


def test_trailing_day_window_includes_start_and_excludes_end(spark):
    events = [
        close_event(at(-DAY), 5),
        close_event(at(-DAY), 5),
        open_event(at(-1e-7), status="Error"),
        open_event(at(0)),
    ]
    activity_df = activity_before(
        make_lab(spark, device_events=[*events, close_event(at(-DAY - 1e-7))]),
        at(0),
        at(DAY),
    )
    noon_millis = 1_707_134_400_000
    day_millis = 86_400_000
    assert collect_without_tenant(activity_df) == [
        (noon_millis - day_millis, noon_millis, 3, 1, 1, 300_000, 1, 1),
        (noon_millis, noon_millis + day_millis, 1, 0, 0, 0, 0, 0),
    ]


def test_role_and_group_with_same_id_do_not_collide(spark, tmp_path):
    rows_by_table = {
        "roles": [(1, HOST, "tester"), (2**63 - 1, HOST, None)],
        "groups": [(1, HOST, "QA"), (2, HOST, "QA")],
        "user_roles": [(HOST, 1, 1), (HOST, 1, 1), (HOST, 1, 2)],
        "user_groups": [(HOST, 2, 1), (HOST, 2, 2), (HOST, 9, 1)],
        "device_roles": [(HOST, 1, 2**63 - 1)],
    }
    tables = {
        name: create_local_df(spark, rows_by_table[name], to_ddl(columns))
        for name, columns in ACCESS_TABLES.items()
    }
    imported = import_access_tables(str(tmp_path), **tables)
    lab = make_lab(spark, lab_users=[user(), user("bo", 2)], devices=[device()])
    assert collect_without_tenant(get_owner_labels(lab, imported)) == [
        ("device", PHONE, "role", 2**63 - 1, None),
        ("user", ANN, "role", 1, "tester"),
        ("user", "bo", "group", 1, "QA"),
        ("user", "bo", "group", 2, "QA"),
    ]
    directory_df = plans.user_directory(spark, imported.added_to(lab))
    assert collect_sorted(directory_df, "username", "role_list", "group_list") == [
        (ANN, "tester", None),
        ("bo", None, "QA;QA"),
    ]
