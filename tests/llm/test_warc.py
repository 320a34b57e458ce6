"""WARC tests. All pages and archives are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest
from pyspark import TaskContext

from labmeter.llm import queries
from labmeter.llm.warc import Archives, WarcLayout
from labmeter.llm.warc_records import pack, read_records
from labmeter.storage.scratch import create_local_df
from tests.builders import configured
from tests.compare import assert_same_table, sort_rows, collect_sorted
from tests.llm.corpus import LONG_TEXT, run_statement, with_clashing_columns

PAGE = "é" * 50
RECORD_LIKE_PAYLOAD = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5


def make_pages(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "page_id long, html string, url string")
    )


def read_folder_records(archive_dir) -> list:
    return [
        record
        for file in archive_dir.glob("*.warc.gz")
        for record in read_records(io.BytesIO(file.read_bytes()))
    ]


def test_edge_case_pages_match_reference_sql(spark, tmp_path):
    bodies = [None, "", PAGE, PAGE[:-1] + "x", LONG_TEXT, RECORD_LIKE_PAYLOAD]
    urls = [None, "", "https://a.example/ü b\r\nWARC-Type: x"]
    rows = [(5 - i, bodies[i % 6], urls[i % 3]) for i in range(17)]
    skewed_rows = [(page_id, "hot" * 40, None) for page_id in range(100, 600)]
    make_pages(spark, rows + skewed_rows).toPandas().to_parquet(
        tmp_path / "pages.parquet"
    )
    actual = queries.archived_pages(spark, tmp_path).toArrow()
    assert_same_table(actual, run_statement(tmp_path, "archived_pages", "pages"))


def test_sample_pages_match_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_same_table(
        queries.archived_pages(spark, data_dir).toArrow(),
        run_statement(data_dir, "archived_pages", "pages"),
    )


def test_revisit_records_have_new_headers_and_no_payload(spark, tmp_path):
    rows = [(None, PAGE, "https://c.example"), *[(1, PAGE, "https://a.example")] * 2]
    captures_df = make_pages(spark, rows).selectExpr(
        "*", "timestamp '2024-03-10 02:30:00Z' AS seen"
    )
    archives = Archives.write(captures_df, f"{tmp_path}/a crawl", captured_at="seen")
    archives.deduplicate(f"{tmp_path}/lean")

    records = [
        record
        for record in read_folder_records(tmp_path / "lean")
        if record.fields["warc-type"] != "warcinfo"
    ]
    response, *revisits = sorted(records, key=lambda record: record.fields["warc-type"])
    assert (response.payload.decode(), response.fields["warc-date"]) == (
        PAGE,
        "2024-03-10T02:30:00Z",
    )
    assert (
        len({record.fields["warc-record-id"] for record in records}) == 3
        and len(revisits) == 2
    )
    for revisit in revisits:
        assert revisit.block == response.http_head
        assert (
            revisit.fields["warc-block-digest"]
            == f"sha256:{hashlib.sha256(revisit.block).hexdigest()}"
        )
        assert revisit.fields["warc-refers-to"] == response.fields["warc-record-id"]
        assert revisit.fields["warc-refers-to-target-uri"] == "https://a.example"
        assert (
            revisit.fields["warc-payload-digest"]
            == response.fields["warc-payload-digest"]
        )


def test_resolves_external_archives_and_updates_revisit_references(spark, tmp_path):
    def make_record(
        record_type: str,
        record_id: str,
        day: int,
        digest: str | None,
        payload: str = "",
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": f"2024-01-0{day}T00:00:00Z",
        }
        fields |= {
            "WARC-Target-URI": record_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http",
        }
        return pack(fields, b"HTTP/1.1 200 OK\r\n\r\n" + payload.encode(), 1)

    plain_file_records = [
        make_record("response", "later", 2, "sha1:A", PAGE),
        make_record("request", "asked", 2, None),
    ]
    gzip_file_records = [
        make_record("response", "first", 1, "sha1:A", PAGE),
        make_record("revisit", "again", 3, "sha1:A"),
    ]
    (tmp_path / "plain one.warc").write_bytes(
        gzip.decompress(b"".join(plain_file_records))
    )
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join([*gzip_file_records, make_record("revisit", "orphan", 3, "sha1:B")])
    )

    deduplicated = (
        Archives.scan(spark, f"{tmp_path}/*.warc*")
        .deduplicate(f"{tmp_path}/lean")
        .rescan()
    )
    assert collect_sorted(
        deduplicated.resolve(),
        "url",
        "record_type",
        "refers_to",
        "original.payload_bytes",
    ) == [
        ("again", "revisit", "first", 100),
        ("first", "response", None, 100),
        ("later", "revisit", "first", 100),
        ("orphan", "revisit", None, None),
    ]
    assert collect_sorted(
        deduplicated.headers.where("record_type = 'request'"), "record_id"
    ) == [("asked",)]


def test_files_roll_over_and_failed_task_output_is_ignored(spark, tmp_path):
    def crash_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    rows = [(page_id, os.urandom(3_000).hex(), None) for page_id in range(200)]
    captures_df = create_local_df(
        spark, rows, "page_id long, html string, url string"
    ).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        Archives.write(
            captures_df.mapInArrow(crash_at_end_of_first_attempt, captures_df.schema),
            str(tmp_path),
            layout=WarcLayout(50_000),
        )
    archives = Archives.open(spark, str(tmp_path))
    assert archives.headers.select("file").distinct().count() > 10
    assert collect_sorted(archives.records(), "capture_id", "payload") == sort_rows(
        (page_id, html.encode()) for page_id, html, _ in rows
    )
    assert collect_sorted(archives.rescan().headers) == collect_sorted(archives.headers)


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda member: member[:-9], "cut off"),
        (lambda member: gzip.decompress(member)[:-6], "cut off"),
        (lambda member: gzip.compress(gzip.decompress(member) * 2), "more than one"),
        (lambda member: b"<html>", "not a WARC record"),
    ],
)
def test_malformed_archive_raises_value_error(damage, message):
    with pytest.raises(ValueError, match=message):
        list(
            read_records(
                io.BytesIO(damage(pack({"WARC-Type": "resource"}, b"content", 1)))
            )
        )


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    deduplicated = Archives.write(
        make_pages(spark, []), f"{tmp_path}/crawl"
    ).deduplicate(f"{tmp_path}/lean")
    assert deduplicated.rescan().resolve().collect() == [] and not list(
        tmp_path.rglob("*.warc.gz")
    )
