"""Tests for the chunk files written to disk."""

from __future__ import annotations

import csv
import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from labmeter import Lab
from labmeter.export.chunks import chunk_by_bytes, chunk_by_rows, write_chunks
from labmeter.export.packing import ByteLimit, RecordTooLarge, RowLimit
from labmeter.views.events import valid_sessions
from tests.builders import at, close_event, configured, make_lab
from tests.compare import explain_plan, collect_sorted

MAX_BYTES = 100


def list_chunk_files(folder: Path) -> dict[tuple[str, int], Path]:
    """Map each (series, chunk) partition to its single CSV file."""
    files = {}
    for chunk in folder.glob("files/series=*/chunk=*"):
        (
            files[
                chunk.parent.name.partition("=")[2], int(chunk.name.partition("=")[2])
            ],
        ) = chunk.glob("*.csv")
    return files


def csv_field(value) -> str:
    if value is None:
        return ""
    text = (
        value.isoformat(" ", "microseconds")
        if isinstance(value, datetime)
        else str(value)
    )
    return (
        '"' + text.replace('"', '""') + '"'
        if not text or set(text) & set(',"\r\n')
        else text
    )


def sized_records() -> dict[str, list[str]]:
    """Return records per series whose sizes, including the newline, are edge cases for the byte limit."""
    choose = random.Random(0).choice
    sizes = {
        "fits": [60, 40],
        "just-over": [60, 41],
        "at-the-cap": [MAX_BYTES] * 3 + [4],
        "just-over-half": [51] * 7 + [4],
        "half": [50] * 7 + [4],
        **{
            f"mixed{n}": [choose([4, 9, 33, 49, 50, 51, 99]) for _ in range(5 * n)]
            for n in range(1, 6)
        },
    }
    records = {
        name: [str(n).ljust(size - 1, "x") for n, size in enumerate(row_sizes)]
        for name, row_sizes in sizes.items()
    }
    return records | {"copies": ["same"] * 150 + ["other", "x" * 70] * 2}


def write_sized(spark, folder: Path, num_partitions: int):
    rows = [
        (series, text) for series, texts in sized_records().items() for text in texts
    ]
    df = spark.createDataFrame(rows, "series string, text string").repartition(
        num_partitions
    )
    return write_chunks(df, str(folder), ByteLimit(MAX_BYTES))


def test_chunks_preserve_all_records_within_size_and_count_bounds(spark, tmp_path):
    manifest = write_sized(spark, tmp_path, 3).manifest
    files = list_chunk_files(tmp_path)
    chunks = defaultdict(dict)
    for (series, chunk_id), file in files.items():
        header, *chunks[series][chunk_id] = file.read_text().splitlines()
        assert header == "text" and file.stat().st_size - len("text\n") <= MAX_BYTES

    for series, texts in sized_records().items():
        total_bytes = sum(len(text) + 1 for text in texts)
        assert Counter(
            line for lines in chunks[series].values() for line in lines
        ) == Counter(texts)
        assert sorted(chunks[series]) == list(range(1, len(chunks[series]) + 1))
        assert len(chunks[series]) <= (
            1 if total_bytes <= MAX_BYTES else math.ceil(2 * total_bytes / MAX_BYTES)
        )

    manifest_rows = collect_sorted(
        manifest, "series", "chunk", "records", "record_bytes"
    )
    sizes = {key: file.stat().st_size - len("text\n") for key, file in files.items()}
    assert manifest_rows == sorted(
        (series, n, len(chunks[series][n]), sizes[series, n]) for series, n in files
    )


def test_output_is_deterministic_across_partition_counts(spark, tmp_path):
    contents = []
    for num_partitions in (1, 5):
        folder = tmp_path / str(num_partitions)
        write_sized(spark, folder, num_partitions)
        contents.append(
            {key: file.read_bytes() for key, file in list_chunk_files(folder).items()}
        )
    assert contents[0] == contents[1]


@pytest.mark.parametrize("packing", [ByteLimit(MAX_BYTES), RowLimit(12 * 725)])
def test_chunk_assignment_does_not_shuffle_records(spark, packing):
    rows = [
        (series, at(minute), f"{minute:09d}") for series in "ab" for minute in range(25)
    ]
    df = spark.createDataFrame(
        rows, "series string, event_time timestamp_ntz, text string"
    )
    chunked_df = packing.pack(df, F.col("text"))
    assert "Exchange hashpartitioning" not in explain_plan(chunked_df)
    actual = collect_sorted(chunked_df, *df.columns, "chunk")
    assert [row[:3] for row in actual] == rows
    assert {(row[0], row[3]) for row in actual} == {
        (series, chunk) for series in "ab" for chunk in (1, 2, 3)
    }


@pytest.mark.usefixtures("small_keys_are_hot")
def test_hot_key_duplicates_span_chunks_in_sort_order(spark, tmp_path):
    minutes = [*range(7), *[7] * 26, *range(8, 15)]
    lab = make_lab(spark, device_events=[close_event(at(minute)) for minute in minutes])
    manifest = chunk_by_rows(spark, lab, str(tmp_path), budget_bytes=12 * 725)
    assert collect_sorted(manifest, "chunk", "records", "first_time", "last_time") == [
        (index + 1, 10, at(minutes[10 * index]), at(minutes[10 * index + 9]))
        for index in range(4)
    ]
    assert [
        len(file.read_text().splitlines())
        for file in list_chunk_files(tmp_path).values()
    ] == [11] * 4


@pytest.mark.parametrize(
    "job, limit", [(chunk_by_bytes, 1_000), (chunk_by_rows, 12 * 725)]
)
def test_write_shuffles_records_once_without_sort_keys(
    spark, tmp_path, monkeypatch, job, limit
):
    plans, original_csv = [], DataFrameWriter.csv

    def explain_and_write(writer: DataFrameWriter, path: str):
        plans.append(explain_plan(writer._df, "formatted"))
        original_csv(writer, path)

    monkeypatch.setattr(DataFrameWriter, "csv", explain_and_write)
    job(
        spark,
        make_lab(
            spark, device_events=[close_event(at(minute)) for minute in range(30)]
        ),
        str(tmp_path),
        limit,
    )
    (shuffle,) = [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange" in node
    ]
    assert len(list_chunk_files(tmp_path)) > 1
    assert "event_data" in shuffle and not re.search(
        r"\b_(hash|position|id|order)", shuffle
    )


@pytest.mark.parametrize("partitions, most", [(1, 3), (12, 2)])
def test_each_task_writes_bounded_number_of_consecutive_files(
    spark, tmp_path, partitions, most
):
    rows = [(series, at(minute)) for series in "ab" for minute in range(24)]
    df = spark.createDataFrame(rows, "series string, event_time timestamp_ntz")
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        write_chunks(df, str(tmp_path), RowLimit(80_000_000, row_bytes=20_000_000))
    task_ids = [
        int(file.name.split("-")[1])
        for _, file in sorted(list_chunk_files(tmp_path).items())
    ]
    assert task_ids == [index // most for index in range(24)]


def test_audit_log_chunks_match_source_records(spark, messy, tmp_path):
    actual = collect_sorted(
        chunk_by_bytes(spark, messy, str(tmp_path), max_bytes=20_000)
    )
    events = Lab.open(spark, messy).device_events.drop("received_at")
    expected = Counter(",".join(map(csv_field, row)) for row in collect_sorted(events))
    assert Counter(record for _, record, _ in actual) == expected

    header = (",".join(events.columns) + "\n").encode()
    for (_, chunk_id), file in list_chunk_files(tmp_path).items():
        content, records = file.read_bytes(), [
            (text, size) for chunk, text, size in actual if chunk == chunk_id
        ]
        assert content.startswith(header)
        assert len(content) - len(header) == sum(size for _, size in records) <= 20_000
        assert all(f"\n{text}\n".encode() in content for text, _ in records)


def test_oversized_record_fails_before_any_file_is_written(spark, tmp_path):
    lab = make_lab(
        spark,
        device_events=[close_event(at(0)), close_event(at(1), event_data="é" * 300)],
    )
    with pytest.raises(RecordTooLarge):
        chunk_by_bytes(spark, lab, str(tmp_path), max_bytes=500)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("job", [chunk_by_bytes, chunk_by_rows])
@pytest.mark.parametrize("records", [0, 1])
def test_file_count_for_empty_and_single_record_input(spark, tmp_path, job, records):
    result = job(
        spark,
        make_lab(spark, device_events=[close_event(at(0))] * records),
        str(tmp_path),
    )
    assert result.count() == len(list_chunk_files(tmp_path)) == records


def test_extreme_timestamps_sort_chronologically(spark, tmp_path):
    times = [
        datetime(year, 1, 1, 0, 0, 0, micro)
        for year in (1, 1700, 1969, 2024, 9999)
        for micro in (0, 1)
    ]
    lab = make_lab(spark, device_events=[close_event(time) for time in reversed(times)])
    single_row_chunks = chunk_by_rows(spark, lab, str(tmp_path), budget_bytes=3 * 725)
    assert collect_sorted(single_row_chunks, "chunk", "first_time") == list(
        enumerate(times, start=1)
    )


def test_rows_per_chunk():
    assert RowLimit().rows_per_chunk == 108_964
    assert RowLimit(1_000_000).rows_per_chunk == 1_377
    with pytest.raises(ValueError, match="no room"):
        RowLimit(1_000)


@pytest.mark.usefixtures("small_keys_are_hot")
def test_sessions_are_written_to_numbered_files_in_time_order(spark, messy, tmp_path):
    manifest = collect_sorted(
        chunk_by_rows(spark, messy, str(tmp_path), budget_bytes=42 * 725)
    )
    sessions = valid_sessions(Lab.open(spark, messy).device_events)
    files = list_chunk_files(tmp_path)
    times_by_tenant = defaultdict(list)
    for fqdn, time in collect_sorted(sessions, "fqdn", "event_time"):
        times_by_tenant[fqdn].append(time)

    expected = []
    for fqdn, times in times_by_tenant.items():
        for chunk_id, offset in enumerate(range(0, len(times), 40), start=1):
            chunk_times = times[offset : offset + 40]
            file = files[f"sessions_{fqdn}", chunk_id]
            with file.open(newline="", encoding="utf-8") as lines:
                header, *records = csv.reader(lines)
            assert header == sessions.columns
            assert [
                datetime.fromisoformat(record[1]) for record in records
            ] == chunk_times
            expected.append(
                (
                    fqdn,
                    chunk_id,
                    len(chunk_times),
                    chunk_times[0],
                    chunk_times[-1],
                    file.stat().st_size,
                )
            )
    assert manifest == expected
