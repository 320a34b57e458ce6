"""Tests for the streaming jobs, restarting each job between micro-batches."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from labmeter.sources.stream import read_stream
from labmeter.storage.tables import AppendTable, KeyedTable
from labmeter.streaming import (
    DailyTestTotals,
    SessionFeed,
    StandingBookings,
    UnclosedOpens,
    UserVisits,
)
from tests.builders import (
    ANN,
    arrow_table,
    at,
    close_event,
    download,
    make_lab,
    open_event,
    reservation,
    user,
)
from tests.compare import collect_sorted

HOUR, DAY = 60, 24 * 60


class MicroBatchRunner:
    """Writes each batch to a file in the input directory and processes it with a new job instance."""

    def __init__(self, spark, folder: Path, kind, **options):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.options = options
        self.inbox = folder / "inbox"
        self.inbox.mkdir(parents=True)

    def job(self):
        return self.kind(self.spark, f"{self.folder}/job", **self.options)

    def feed(self, *rows: dict):
        batch_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            arrow_table(self.kind.table, list(rows)),
            self.inbox / f"{batch_index}.parquet",
        )
        return self.resume()

    def resume(self):
        self.job().catch_up(read_stream(self.spark, str(self.inbox), self.kind.table))
        return self.job().read()


def statistics(*tenants: str) -> str:
    header = "tenant,project,executions,passed,failed,duration_millis"
    return "\n".join([header, *(f"{tenant},p,3,2,1,9" for tenant in tenants)])


def test_booking_changes_apply_in_id_order_regardless_of_arrival(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, StandingBookings)
    columns = ["id", "end_time", "changes"]
    assert collect_sorted(
        runner.feed(reservation(2), reservation(9, status="Error")), *columns
    ) == [(2, at(60), 1)]
    assert collect_sorted(runner.feed(reservation(4, "DELETE"))) == []
    assert collect_sorted(runner.feed(reservation(3, "UPDATE"))) == []
    assert collect_sorted(runner.feed(reservation(5, "UPDATE", end=90)), *columns) == [
        (5, at(90), 4)
    ]


def test_newer_download_replaces_older_unless_invalid(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, DailyTestTotals)
    columns = ["fqdn", "lines", "executions"]
    other_service_download = download(1, statistics("a"), service="other.example")
    initial_df = runner.feed(download(5, statistics("a", "B")), other_service_download)
    assert collect_sorted(initial_df, *columns) == [("a", 2, 6), ("b", 1, 3)]
    assert collect_sorted(runner.feed(download(7, statistics("a", "a"))), *columns) == [
        ("a", 3, 9)
    ]
    ignored_downloads = [
        download(6, statistics("c")),
        download(8, statistics()),
        download(9, None),
    ]
    assert collect_sorted(runner.feed(*ignored_downloads), *columns) == [("a", 3, 9)]


def test_sum_overflow_does_not_fail_stream(spark, tmp_path):
    overflow_csv = statistics(*"a" * 10).replace(",9", "," + "9" * 18)
    totals_df = MicroBatchRunner(spark, tmp_path, DailyTestTotals).feed(
        download(1, overflow_csv)
    )
    assert collect_sorted(totals_df, "executions", "duration_millis") == [(30, None)]


def test_unclosed_open_alert_waits_for_allowed_lateness(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, UnclosedOpens)
    names = [
        "lost",
        "closed too late",
        "closed at the limit",
        "close arrives late",
        "close arrives too late",
    ]
    first_batch = [open_event(at(0), handset_id=name) for name in names] + [
        close_event(
            at(8 * HOUR) + timedelta(microseconds=1), handset_id="closed too late"
        ),
        close_event(at(8 * HOUR), handset_id="closed at the limit", status="Error"),
        close_event(at(5), handset_id="close arrives first"),
        close_event(at(400 * DAY), handset_id="fast clock", received_at=at(0)),
    ]
    second_batch = [
        open_event(at(0), handset_id="lost", received_at=at(6 * DAY)),
        open_event(at(0), handset_id="close arrives first", received_at=at(7 * DAY)),
        close_event(
            at(5), handset_id="close arrives late", received_at=at(7 * DAY + 5)
        ),
        close_event(
            at(5), handset_id="close arrives too late", received_at=at(7 * DAY + 6)
        ),
    ]
    assert runner.feed(*first_batch).isEmpty() and runner.feed(*second_batch).isEmpty()

    expected_alerts = [
        (name, at(8 * HOUR))
        for name in ("close arrives too late", "closed too late", "lost")
    ]
    assert (
        collect_sorted(
            runner.feed(open_event(at(8 * DAY), handset_id="newest")),
            "handset_id",
            "due_at",
        )
        == expected_alerts
    )

    runner.job().finish()
    runner.job().finish()
    expected_alerts.append(("newest", at(8 * DAY + 8 * HOUR)))
    assert (
        collect_sorted(runner.job().read(), "handset_id", "due_at") == expected_alerts
    )
    with pytest.raises(RuntimeError, match="ended"):
        runner.resume()


def test_late_event_merges_visits_and_duplicate_is_ignored(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, UserVisits)
    columns = ["visit_start", "visit_end", "events", "handsets"]
    separate_df = runner.feed(
        open_event(at(0)), open_event(at(60), handset_id="tablet", username=ANN.upper())
    )
    assert collect_sorted(separate_df, *columns) == [
        (at(0), at(0), 1, 1),
        (at(60), at(60), 1, 1),
    ]

    late_arrival = {"received_at": at(7 * DAY)}
    gap_event = open_event(at(30), handset_id=None)
    duplicate_event = open_event(at(0))
    too_late_event = open_event(at(-1))
    merged_df = runner.feed(
        gap_event | late_arrival,
        duplicate_event | late_arrival,
        too_late_event | late_arrival,
    )
    assert collect_sorted(merged_df, *columns) == [(at(0), at(60), 3, 2)]


def test_long_running_visit_keeps_only_recent_events_in_state(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, UserVisits, lateness=timedelta(hours=1))
    for day in range(3):
        visits_df = runner.feed(
            *[open_event(at(day * DAY + minute)) for minute in range(0, DAY, 20)]
        )
    assert collect_sorted(visits_df, "visit_start", "visit_end", "events") == [
        (at(0), at(3 * DAY - 20), 3 * 72)
    ]
    assert spark.read.parquet(str(max((tmp_path / "job/parts").iterdir()))).count() == 5


def test_session_feed_emits_late_sessions_exactly_once(spark, tmp_path):
    directory = make_lab(spark, lab_users=[user(company_name="Corp")])
    runner = MicroBatchRunner(spark, tmp_path, SessionFeed, directory=directory)
    runner.feed(
        close_event(at(0)), close_event(at(0)), close_event(at(1), status="Error")
    )
    late_arrival = {"received_at": at(12 * DAY)}
    feed_df = runner.feed(
        close_event(at(0), **late_arrival), close_event(at(-90 * DAY), **late_arrival)
    )
    assert collect_sorted(feed_df, "event_time", "organization") == [
        (at(-90 * DAY), "Corp"),
        (at(0), "Corp"),
    ]


def test_session_feed_deduplicates_and_backfills_without_reading_other_partitions(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, SessionFeed, directory=make_lab(spark))
    runner.feed(close_event(at(0), username=None), close_event(at(300 * DAY)))
    (other_partition_file,) = tmp_path.glob("job/sent/*/_part=p2024-12-01/*.parquet")
    # Deliberately corrupt the file so that any attempt to read it fails.
    other_partition_file.write_text("not Parquet")
    feed_df = runner.feed(
        close_event(at(0), username=None, received_at=at(400 * DAY)), close_event(at(5))
    )
    assert collect_sorted(feed_df, "event_time") == [
        (at(0),),
        (at(5),),
        (at(300 * DAY),),
    ]


OPEN_BATCHES = [
    [open_event(at(0)), open_event(at(9 * DAY))],
    [open_event(at(9 * DAY + 1)), open_event(at(20 * DAY))],
]
CRASH_CASES = [
    (UserVisits, OPEN_BATCHES, 2),
    (UnclosedOpens, OPEN_BATCHES, 2),
    (
        DailyTestTotals,
        [[download(1, statistics("a", "b"))], [download(2, statistics("a", "a"))]],
        2,
    ),
    (
        StandingBookings,
        [[reservation(2)], [reservation(1), reservation(3, reservation_id="r2")]],
        1,
    ),
    (SessionFeed, [[close_event(at(0))], [close_event(at(0)), close_event(at(1))]], 2),
]


@pytest.mark.parametrize("kind, batches, tables", CRASH_CASES)
def test_batch_is_applied_exactly_once_despite_crash_after_each_write(
    spark, tmp_path, monkeypatch, kind, batches, tables
):
    options = {"directory": make_lab(spark)} if kind is SessionFeed else {}
    runner = MicroBatchRunner(spark, tmp_path / "crashing", kind, **options)
    crashed_paths = set()

    def crash_once_per_table(write):
        def write_and_crash(table, *args, **kwargs):
            result = write(table, *args, **kwargs)
            if table.path not in crashed_paths:
                crashed_paths.add(table.path)
                raise OSError("crashed after a write")
            return result

        return write_and_crash

    runner.feed(*batches[0])
    with monkeypatch.context() as patch:
        patch.setattr(AppendTable, "append", crash_once_per_table(AppendTable.append))
        patch.setattr(KeyedTable, "upsert", crash_once_per_table(KeyedTable.upsert))
        for attempt in (lambda: runner.feed(*batches[1]), runner.resume)[:tables]:
            with pytest.raises(StreamingQueryException, match="crashed"):
                attempt()

    expected = collect_sorted(
        MicroBatchRunner(spark, tmp_path / "undisturbed", kind, **options).feed(
            *batches[0], *batches[1]
        )
    )
    assert expected and collect_sorted(runner.resume()) == expected
