from __future__ import annotations

from pyspark.sql import functions as F

from labmeter import Lab
from labmeter.loads.automation import automation_stats_load
from labmeter.loads.reservation_state import ReservationState
from tests.builders import at, download, make_df, make_lab, reservation
from tests.compare import collect_sorted


def test_load_parses_valid_lines_quarantines_invalid_lines_and_records_rejected_files(
    spark, tmp_path
):
    # Synthetic downloads; most lines are deliberately malformed.
    lines = [
        'blocked,"project",tenant,duration_millis,failed,passed,executions',
        'n/a,"the ""big"", suite",A.Example,999999999999999999,0,007,"8"',
        "",
        ",p,a.example,1,1,1",
        ',"p,a.example,1,1,1,1',
        ',p,"",x,1,1,1',
        ",p,a.example,1,1,1, 1",
        ",p,a.example,1,1,1,1\r",
    ]
    downloads = [
        download(1, "\r\n".join(lines)),
        download(2, None),
        download(3, "tenant,project\na,b\n"),
    ]
    loaded_df = automation_stats_load(
        spark, make_lab(spark, automation_downloads=downloads), str(tmp_path)
    )

    valid_row = (1, 2, "ok", "a.example", 'the "big", suite', 8, 7, 0, 10**18 - 1)
    errors = {
        4: "bad_shape",
        5: "bad_shape",
        6: "no_tenant",
        7: "bad_number",
        8: "bad_number",
    }
    assert collect_sorted(loaded_df) == [
        valid_row,
        *((1, n, error, *[None] * 6) for n, error in errors.items()),
    ]

    stats_df, quarantine_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{table}")
        for table in ("stats", "quarantine", "refused")
    )
    assert collect_sorted(stats_df, "line_no", "executions") == [(2, 8)]
    assert collect_sorted(quarantine_df, "line_no", "line") == [
        (n, lines[n - 1]) for n in errors
    ]
    assert collect_sorted(rejected_df) == [(2, "no_body"), (3, "bad_header")]


def test_late_arriving_event_updates_history_without_overwriting_latest_state(
    spark, tmp_path
):
    state = ReservationState(spark, str(tmp_path))
    columns = ["reservation_id", "id", "live", "created_at", "modified"]
    state.merge(
        make_df(spark, "reservation_events", [reservation(3, "UPDATE", status="Error")])
    )
    assert collect_sorted(state.read(), *columns) == [("r1", 3, False, None, False)]

    late_events = [reservation(1, event_time=at(-9)), reservation(2, "UPDATE")]
    other_events = [
        reservation(4, reservation_id="r2", event_time=at(-5)),
        reservation(5, reservation_id=None),
    ]
    state.merge(make_df(spark, "reservation_events", late_events + other_events))
    assert collect_sorted(state.read(), *columns) == [
        ("r1", 3, False, at(-9), True),
        ("r2", 4, True, at(-5), False),
    ]


def test_merged_state_is_independent_of_batching(spark, messy, tmp_path):
    events_df = Lab.open(spark, messy).reservation_events
    full_state, incremental_state = (
        ReservationState(spark, f"{tmp_path}/{name}") for name in ("once", "pieces")
    )
    full_state.merge(events_df)
    for remainder in (2, 0, 2, 1):
        incremental_state.merge(events_df.where(F.col("id") % 3 == remainder))
    assert collect_sorted(incremental_state.read()) == collect_sorted(full_state.read())
