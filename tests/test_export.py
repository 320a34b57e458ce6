"""Tests for delivery failures and retries, using a fake destination with synthetic responses."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from labmeter import plans
from labmeter.export.dates import SyncDates, advance_sync_dates
from labmeter.export.delivery import Destination, Upload, send_uploads
from labmeter.export.feed import FeedExport
from labmeter.export.packing import ByteLimit
from labmeter.export.relay import relay_downloads
from labmeter.plans.feed.rows import FEED_COLUMNS
from tests.builders import (
    HOST,
    at,
    close_event,
    configured,
    download,
    make_df,
    make_lab,
    settings_with,
    tenant,
)
from tests.compare import collect_sorted

JANUARY = date(2024, 1, 1)
MARCH = date(2024, 3, 1)
APRIL = date(2024, 4, 1)
OUTCOME_COLUMNS = ["fqdn", "records_sent", "succeeded", "last_sync"]


def destination(
    inbox: Path, refuse: str = "nothing", crash: str = "nothing"
) -> Destination:
    """Return a fake destination that writes each payload to ``inbox``.

    It rejects uploads whose ID matches the ``refuse`` glob and raises on those matching ``crash``.
    """
    inbox.mkdir()

    def receive(upload: Upload) -> str:
        (inbox / upload.id).write_bytes(upload.payload)
        if Path(upload.id).match(crash):
            raise ConnectionError("connection reset")
        return (
            '{"result":false,"retryable":true}'
            if Path(upload.id).match(refuse)
            else '{"result":true}'
        )

    return receive


def read_inbox(inbox: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in inbox.iterdir()}


def test_only_tenants_with_failed_chunks_are_retried(spark, tmp_path):
    hosts = ["crashed", "fine", "refused"]
    lab = make_lab(
        spark,
        device_events=[
            close_event(at(minute), fqdn=host) for host in hosts for minute in range(12)
        ],
        tenants=[tenant(host, JANUARY) for host in [*hosts, "silent"]]
        + [tenant("skipped", tz=None)],
    )

    def run_export(inbox: str, **failures: str):
        job = FeedExport(
            spark, f"{tmp_path}/export", destination(tmp_path / inbox, **failures)
        )
        return job, collect_sorted(
            job.run_hosted(lab, settings_with(), ByteLimit(500)).outcome,
            *OUTCOME_COLUMNS,
        )

    job, outcome = run_export("first", refuse="refused_*_2", crash="crashed_*_1")
    assert outcome == [
        ("crashed", 12, False, JANUARY),
        ("fine", 12, True, APRIL),
        ("refused", 12, False, JANUARY),
        ("silent", 0, True, APRIL),
    ]
    first_uploads = read_inbox(tmp_path / "first")
    assert len(first_uploads) > 6 and collect_sorted(
        job.receipts.read(), "upload_id"
    ) == sorted(zip(first_uploads))
    error_receipts = job.receipts.read().dropna(subset="error")
    assert collect_sorted(error_receipts, "fqdn", "chunk", "body") == [
        ("crashed", 1, None)
    ]
    updated_lab = job.with_progress(lab)
    assert collect_sorted(
        plans.delivery_run_status(spark, updated_lab).where("succeeded"), "fqdn"
    ) == [("fine",)]
    backlog = plans.export_backlog(spark, updated_lab).where("pending_sessions > 0")
    assert collect_sorted(backlog, "fqdn") == [("crashed",), ("refused",)]

    _, outcome = run_export("second")
    assert [row[:2] for row in outcome] == [
        ("crashed", 12),
        ("fine", 0),
        ("refused", 12),
        ("silent", 0),
    ]
    assert read_inbox(tmp_path / "second") == {
        name: body for name, body in first_uploads.items() if "fine" not in name
    }

    _, outcome = run_export("third")
    assert {row[1:] for row in outcome} == {(0, True, APRIL)}
    assert read_inbox(tmp_path / "third") == {}


def test_on_premises_export_resumes_after_crash_then_sends_only_new_days(
    spark, tmp_path, monkeypatch
):
    events = [
        close_event(datetime(2024, 2, 29, 23, 59, 59), 30),
        close_event(datetime(2024, 3, 1)),
    ]
    lab = make_lab(spark, device_events=events)

    def run_export(inbox: str, run_date: date) -> dict[str, bytes]:
        job = FeedExport(spark, f"{tmp_path}/export", destination(tmp_path / inbox))
        job.run_on_premises(lab, [HOST], settings_with(run_date=run_date))
        return read_inbox(tmp_path / inbox)

    def simulate_crash(*_):
        raise OSError("stopped before the date was stored")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SyncDates, "advance", simulate_crash)
        run_export("crashed", MARCH)

    record = f"{HOST},Customer,2024-02-29 23:59:59+00,18,Thursday,0.5,,phone,,,,,,,,,,ann@corp.example,"
    expected = {
        f"{HOST}_2017-01-01_2024-03-01_1": f"{','.join(FEED_COLUMNS)}\n{record}\n".encode()
    }
    assert run_export("resumed", MARCH) == read_inbox(tmp_path / "crashed") == expected
    assert list(run_export("next", APRIL)) == [f"{HOST}_2024-03-01_2024-04-01_1"]


def test_rejected_window_is_retried_unchanged_before_next_window(spark, tmp_path):
    feb_events = [close_event(at(minute)) for minute in range(12)]
    all_events = [
        *feb_events,
        close_event(at(99), received_at=datetime(2024, 3, 2)),
        close_event(datetime(2024, 3, 1, 9)),
    ]

    def run_export(inbox: str, events: list[dict], day: int, **failures: str):
        job = FeedExport(
            spark, f"{tmp_path}/export", destination(tmp_path / inbox, **failures)
        )
        lab = make_lab(spark, device_events=events, tenants=[tenant(last_sync=JANUARY)])
        outcome = job.run_hosted(
            lab, settings_with(run_date=date(2024, 3, day)), ByteLimit(500)
        ).outcome
        return collect_sorted(outcome, *OUTCOME_COLUMNS), read_inbox(tmp_path / inbox)

    _, first_uploads = run_export("first", feb_events, 1, refuse="*_2")
    assert run_export("second", all_events, 2, refuse="*_1") == (
        [(HOST, 12, False, JANUARY)],
        first_uploads,
    )
    outcome, third_uploads = run_export("third", all_events, 3)
    assert outcome == [(HOST, 13, True, date(2024, 3, 3))]
    assert (
        third_uploads.pop(f"{HOST}_2024-03-01_2024-03-03_1").count(b"\n") == 2
        and third_uploads == first_uploads
    )


def test_reports_duplicate_tenant_entries_and_invalid_time_zones(spark, tmp_path):
    zones_by_host = {
        "twice": ["UTC", "EST"],
        "offset": ["+01:00"],
        "unknown": ["Office Time"],
    }
    registry = [
        tenant(host, tz=zone) for host, zones in zones_by_host.items() for zone in zones
    ]
    lab = make_lab(
        spark, device_events=[close_event(at(0), fqdn="twice")], tenants=registry
    )
    run = FeedExport(
        spark, f"{tmp_path}/export", destination(tmp_path / "inbox")
    ).run_hosted(lab, settings_with())
    assert collect_sorted(run.outcome, "fqdn", "entries", "records_sent") == [
        ("twice", 2, 2)
    ]
    assert collect_sorted(run.skipped, "fqdn") == [("offset",), ("unknown",)]


def test_export_handles_hostname_with_path_unsafe_characters(spark, tmp_path):
    host = "bücher/a b%20:8443"
    lab = make_lab(
        spark, device_events=[close_event(at(0), fqdn=host)], tenants=[tenant(host)]
    )
    run = FeedExport(
        spark, f"{tmp_path}/export", destination(tmp_path / "inbox")
    ).run_hosted(lab, settings_with())
    assert collect_sorted(run.outcome, *OUTCOME_COLUMNS) == [(host, 1, True, APRIL)]


def test_sync_dates_advance_monotonically(spark, tmp_path):
    sync_dates = SyncDates(spark, str(tmp_path))
    for updates in (
        [("a", MARCH), ("b", JANUARY)],
        [("a", JANUARY), ("c", JANUARY), ("c", APRIL)],
    ):
        sync_dates.advance(
            spark.createDataFrame(updates, "fqdn string, last_sync date")
        )
    assert collect_sorted(sync_dates.read()) == [
        ("a", MARCH),
        ("b", JANUARY),
        ("c", APRIL),
    ]


def test_advance_sync_dates_is_idempotent(spark, messy, tmp_path):
    first, second = (
        advance_sync_dates(spark, messy, folder=str(tmp_path)) for _ in range(2)
    )
    assert not first.where("advanced").isEmpty() and second.where("advanced").isEmpty()
    assert collect_sorted(first, "fqdn", "last_sync") == collect_sorted(
        second, "fqdn", "last_sync"
    )


def test_relay_sends_files_with_records_unchanged_and_retries_until_accepted(
    spark, tmp_path
):
    bodies = {
        1: 'h\r\n "é" ,\r\n',
        2: "<html>\nerror\n</html>",
        3: "h\n",
        4: "h\ncut off",
        5: None,
    }
    downloads = make_df(
        spark, "automation_downloads", [download(n, body) for n, body in bodies.items()]
    )

    receipts = relay_downloads(
        downloads, str(tmp_path), destination(tmp_path / "first", refuse="*_1")
    )
    assert read_inbox(tmp_path / "first") == {
        f"automation_{n}": bodies[n].encode() for n in (1, 2)
    }
    assert collect_sorted(receipts, "download_id", "records") == [(1, 1), (2, 1)]

    relay_downloads(downloads, str(tmp_path), destination(tmp_path / "second"))
    assert list(read_inbox(tmp_path / "second")) == ["automation_1"]


def test_payloads_of_any_size_are_delivered_intact_with_metadata(spark):
    payloads = {
        str(size): random.Random(size).randbytes(size)
        for size in (0, 1, 511, 512, 513, 1_024, 5_000)
    }
    rows = [*payloads.items(), ("missing", None)]
    uploads = spark.createDataFrame(rows, "upload_id string, payload binary").coalesce(
        1
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        responses = collect_sorted(
            send_uploads(uploads, lambda upload: repr(tuple(upload))),
            "upload_id",
            "body",
        )
    assert responses == sorted(
        (name, repr((name, payload, {"upload_id": name}))) for name, payload in rows
    )


def test_worker_peak_memory_is_limited_to_one_payload_copy(spark):
    size = 70_000_000

    def report_memory(upload: Upload) -> str:
        peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes()
        (tracemalloc.stop if upload.id == "2" else tracemalloc.start)()
        return f"{peak} {hashlib.sha256(upload.payload).hexdigest()}"

    uploads = spark.range(3, numPartitions=1).selectExpr(
        "string(id) AS upload_id", f"binary(repeat(string(id), {size})) AS payload"
    )
    peaks, digests = zip(
        *(
            body.split()
            for _, body in collect_sorted(
                send_uploads(uploads, report_memory), "upload_id", "body"
            )
        )
    )
    assert digests == tuple(
        hashlib.sha256(digit * size).hexdigest() for digit in (b"0", b"1", b"2")
    )
    assert size <= int(peaks[-1]) < 1.5 * size


def test_task_retry_after_worker_crash_writes_one_receipt_per_upload(spark, tmp_path):
    def crash_on_first_attempt(upload: Upload) -> str:
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return '{"result":true}'

    downloads = make_df(
        spark, "automation_downloads", [download(n, "h\nrecord\n") for n in (1, 2)]
    )
    receipts = relay_downloads(downloads, str(tmp_path), crash_on_first_attempt)
    assert collect_sorted(receipts, "download_id", "body") == [
        (n, '{"result":true}') for n in (1, 2)
    ]
