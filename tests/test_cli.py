from __future__ import annotations

import json

import pytest

from labmeter.cli import main
from labmeter.loads.reservation_state import ReservationState
from labmeter.streaming import StandingBookings
from tests.builders import (
    HOST,
    at,
    close_event,
    download,
    open_event,
    reservation,
    tenant,
    user,
    write_lab,
)
from tests.compare import collect_sorted

DRY_RUN = "labmeter.export.delivery:dry_run"
# Any callable can be a destination; repr does not return a valid acknowledgement, so uploads count as rejected.
REJECTING_SENDER = "builtins:repr"


@pytest.fixture
def run(spark, tmp_path_factory):
    source = write_lab(
        tmp_path_factory.mktemp("lab"),
        device_events=[open_event(at(0)), close_event(at(1))],
        reservation_events=[reservation(1), reservation(1, fqdn="other.example")],
        lab_users=[user(), user("bo@hq.example", 2), user(fqdn="other.example")],
        tenants=[tenant()],
        automation_downloads=[download(1, "tenant\na\n")],
    )
    return lambda *args: main([*map(str, args), "--source", str(source)])


def test_query_writes_csv_report_with_given_settings(run, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"staff_domain": "@hq.example", "run_date": "2020-01-01"})
    )
    options = [
        "--tenant",
        HOST,
        "--settings",
        settings_path,
        "--run-date",
        "2024-04-01",
    ]
    assert run("query", "last_opened", *options, "--csv", tmp_path / "report") == 0
    (file,) = (tmp_path / "report").glob("*.csv")
    assert file.read_text().splitlines() == [
        "fqdn,last_opened,username,user_groups,first_name,last_name,company_name,email",
        f"{HOST},2024-02-05 12:00:00.000,ann@corp.example,,,,,ann@corp.example",
    ]


def test_query_without_settings_prints_to_stdout(run, capsys):
    assert run("query", "late_sessions") == 0
    assert HOST in capsys.readouterr().out


@pytest.mark.parametrize("command", ["export", "relay"])
def test_rejected_upload_returns_nonzero_exit_code(run, tmp_path, command):
    assert run(command, "--folder", tmp_path, "--destination", REJECTING_SENDER) == 1
    assert run(command, "--folder", tmp_path, "--destination", DRY_RUN) == 0


def test_relay_last_hours_excludes_old_downloads(run, tmp_path):
    assert (
        run(
            "relay",
            "--folder",
            tmp_path,
            "--destination",
            REJECTING_SENDER,
            "--last-hours",
            24,
        )
        == 0
    )


def test_loads_and_streams_write_tables_to_output_folder(spark, run, tmp_path):
    run("load-statistics", "--folder", tmp_path / "statistics")
    run("merge-reservations", "--folder", tmp_path / "state")
    run("stream", "bookings", "--folder", tmp_path / "stream", "--tenant", HOST)
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/statistics/refused")) == [
        (1, "bad_header")
    ]
    assert ReservationState(spark, f"{tmp_path}/state").read().count() == 2
    assert collect_sorted(
        StandingBookings(spark, f"{tmp_path}/stream").read(), "fqdn"
    ) == [(HOST,)]
