"""Write, read and deduplicate web archives (WARC).

A *revisit* record represents a capture whose payload is already stored in an earlier *response* record.
Both duplicate detection and revisit resolution shuffle only record headers, keyed by payload digest.
Payloads are never shuffled: a single task copies each archive, dropping the payloads of new revisits.

Tasks write archives directly to any file system that PyArrow supports. Each task attempt uses unique
file names, and Spark commits the list of written records as the folder's ``_index``. Orphan files from
failed attempts are not indexed and are never read.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.llm.batches import limit_batch_bytes
from labmeter.llm.warc_records import (
    WarcRecord,
    to_gzip_member,
    escape_uri,
    pack,
    read_records,
)
from labmeter.operators.joins import salted_join
from labmeter.session import shuffle_partitions
from labmeter.storage.files import qualified_uri
from labmeter.storage.scratch import materialize, write_and_reload

_HEADER_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "capture_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "digest": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
    }
)
_RECORD_SCHEMA = _HEADER_SCHEMA.append(pa.field("payload", pa.binary()))
_ORIGINAL_COLUMNS = [
    "record_id",
    "capture_id",
    "url",
    "date",
    "file",
    "offset",
    "payload_bytes",
    "payload_sha256",
]

_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_UNKNOWN_URL = "about:blank"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 1 << 23


@dataclass(frozen=True)
class WarcLayout:
    """WARC output options. Files roll over at ``max_file_bytes``; ``level`` is the gzip level, from 1 to 9."""

    max_file_bytes: int = 1_000_000_000
    level: int = 3


@dataclass(frozen=True)
class Archives:
    """A set of WARC files, indexed by their record ``headers``.

    ``headers`` contains each record's location (``file``, ``offset``, ``length``), ``record_type``,
    ``record_id``, ``capture_id``, ``url``, ``date``, declared payload ``digest`` and ``refers_to``.
    Responses also have computed ``payload_bytes`` and ``payload_sha256``. ``warcinfo`` records are excluded.
    """

    headers: DataFrame

    @classmethod
    def write(
        cls,
        captures_df: DataFrame,
        folder: str,
        capture_id: ColumnLike = "page_id",
        url: ColumnLike = "url",
        payload: ColumnLike = "html",
        captured_at: ColumnLike | None = None,
        media_type: str = "text/html; charset=utf-8",
        layout: WarcLayout = WarcLayout(),
    ) -> Archives:
        """Write one response record per row to a new ``folder``, without deduplicating.

        Text is encoded as UTF-8 and null payloads are stored as empty. Null ids are omitted, null or empty
        URLs default to ``about:blank``, and missing timestamps to the Unix epoch. Other columns are ignored.
        """
        limit_batch_bytes(captures_df.sparkSession)
        capture_ts = (
            F.lit(None).cast("timestamp")
            if captured_at is None
            else as_column(captured_at)
        )
        utc_ts = F.timestamp_add(
            "SECOND",
            F.unix_seconds(capture_ts),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
        warc_date = F.concat(
            F.replace(utc_ts.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
        )
        normalized_df = captures_df.select(
            as_column(capture_id).cast("long").alias("capture_id"),
            F.make_valid_utf8(as_column(url)).alias("url"),
            F.coalesce(warc_date, F.lit(_UNKNOWN_DATE)).alias("date"),
            F.coalesce(as_column(payload).cast("binary"), F.lit(b"")).alias("payload"),
        )
        return cls._commit(
            normalized_df, partial(_write_responses, media_type, layout), folder
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Archives:
        """Load archives that this class wrote to ``folder`` from their index."""
        return cls(
            spark.read.schema(from_arrow_schema(_HEADER_SCHEMA)).parquet(
                f"{folder}/_index/headers"
            )
        )

    @classmethod
    def scan(cls, spark: SparkSession, pattern: str) -> Archives:
        """Index the WARC files matching a path or glob in one pass. Files may be uncompressed or gzipped per record."""
        return cls._scan(
            spark.read.format("binaryFile")
            .load(pattern)
            .select(F.col("path").alias("file"))
        )

    def rescan(self) -> Archives:
        """Return the same archives with headers re-read from the files instead of the index."""
        return self._scan(self._files())

    def records(self) -> DataFrame:
        """Read each record's headers and ``payload`` from the files, without resolving revisits."""
        return _read_files(self._files(), _RECORD_SCHEMA)

    def resolve(self) -> DataFrame:
        """Return the headers with an ``original`` struct describing the response that stores the payload.

        A response resolves to itself. A revisit resolves to the first response with the same digest,
        ordered by ``capture_id`` (nulls last) and then date, or to null if these archives have no match.
        """
        responses_df = self.headers.where("record_type = 'response'").withColumn(
            "original", F.struct(*_ORIGINAL_COLUMNS)
        )
        revisits_df = self._with_first_response(
            self.headers.where("record_type = 'revisit'")
        )
        return responses_df.unionByName(revisits_df)

    def deduplicate(
        self, folder: str, min_bytes: int = 100, layout: WarcLayout = WarcLayout()
    ) -> Archives:
        """Copy the archives to a new ``folder``, deduplicating payloads of at least ``min_bytes``.

        The first response per payload is kept, using the ordering of :meth:`resolve`. The rest, including
        exact duplicates of the first, become revisits with new headers. Existing revisits are updated to
        reference the retained response. All other records are copied byte for byte.
        """
        original = F.col("original")
        is_other_record = (original["file"] != F.col("file")) | (
            original["offset"] != F.col("offset")
        )
        is_duplicate = is_other_record & (
            F.col("payload_sha256") == original["payload_sha256"]
        )
        is_revisit = (is_duplicate & (F.col("payload_bytes") >= min_bytes)) | (
            F.col("record_type") == "revisit"
        )
        # Repartition so each file is handled by one task. File size bounds the skew.
        rewrite_plan_df = (
            self._with_first_response(self.headers)
            .withColumn("original", F.when(is_revisit, original))
            .repartition(shuffle_partitions(self.headers.sparkSession), "file")
            .sortWithinPartitions("file", "offset")
        )
        return self._commit(rewrite_plan_df, partial(_rewrite_files, layout), folder)

    def _with_first_response(self, headers_df: DataFrame) -> DataFrame:
        sort_keys = [
            F.col("capture_id").isNull().alias("unnamed"),
            "capture_id",
            "date",
            "url",
            "file",
            "offset",
        ]
        first_responses_df = (
            self.headers.where("record_type = 'response'")
            .groupBy("digest")
            .agg(
                F.min_by(F.struct(*_ORIGINAL_COLUMNS), F.struct(*sort_keys)).alias(
                    "original"
                )
            )
        )
        return salted_join(
            headers_df,
            first_responses_df,
            ["digest"],
            spread_by=["file", "offset"],
            how="left",
        )

    def _files(self) -> DataFrame:
        return self.headers.select("file").distinct()

    @classmethod
    def _scan(cls, files_df: DataFrame) -> Archives:
        return cls(materialize(_read_files(files_df, _HEADER_SCHEMA)))

    @classmethod
    def _commit(
        cls,
        df: DataFrame,
        write_fn: Callable[..., Iterator[pa.RecordBatch]],
        folder: str,
    ) -> Archives:
        headers_df = df.mapInArrow(
            partial(write_fn, qualified_uri(df.sparkSession, folder)),
            from_arrow_schema(_HEADER_SCHEMA),
        )
        return cls(write_and_reload(headers_df, f"{folder}/_index/headers"))


def _read_files(files_df: DataFrame, schema: pa.Schema) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (row["file"] for row in _rows(batches))
        return _to_record_batches(chain.from_iterable(map(_read_file, paths)), schema)

    repartitioned_df = files_df.repartition(
        shuffle_partitions(files_df.sparkSession), "file"
    )
    return repartitioned_df.mapInArrow(read_partition, from_arrow_schema(schema))


def _read_file(path: str) -> Iterator[dict]:
    with _open(path) as file:
        for record in read_records(file):
            if record.fields.get("warc-type") != "warcinfo":
                payload = record.payload
                location = {
                    "file": path,
                    "offset": record.offset,
                    "length": record.length,
                }
                yield _parse_header(record.fields, payload) | location | {
                    "payload": payload
                }


def _parse_header(fields: dict[str, str], payload: bytes) -> dict:
    """Build a record's header columns, except its location, from fields keyed by lower-case name."""
    is_response = fields.get("warc-type") == "response"
    sha256 = hashlib.sha256(payload).hexdigest() if is_response else None
    capture_id = fields.get("capture-id")
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "capture_id": None if capture_id is None else int(capture_id),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "digest": fields.get("warc-payload-digest", sha256 and f"sha256:{sha256}"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": len(payload) if is_response else None,
        "payload_sha256": sha256,
    }


def _build_record(
    record_type: str, fields: dict, http_head: bytes, payload: bytes, level: int
) -> tuple[dict, bytes]:
    """Build a record with a new id and return its header columns and serialized bytes."""
    block = http_head + payload
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    return _parse_header(
        {name.lower(): value for name, value in fields.items()}, payload
    ), pack(fields, block, level)


def _write_responses(
    media_type: str, layout: WarcLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_response(row: dict) -> tuple[dict, bytes]:
        payload = row["payload"]
        http_head = f"HTTP/1.1 200 OK\r\nContent-Type: {media_type}\r\nContent-Length: {len(payload)}\r\n\r\n"
        fields = {
            "WARC-Date": row["date"],
            "WARC-Target-URI": escape_uri(row["url"] or _UNKNOWN_URL),
            "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
            "Capture-ID": row["capture_id"],
            "Content-Type": _HTTP_RESPONSE,
        }
        return _build_record(
            "response", fields, http_head.encode(), payload, layout.level
        )

    return _to_record_batches(
        _write_files(map(build_response, _rows(batches)), folder, layout),
        _HEADER_SCHEMA,
    )


def _rewrite_files(
    layout: WarcLayout, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def rewrite_records() -> Iterator[tuple[dict, bytes]]:
        for path, rows in groupby(_rows(batches), key=itemgetter("file")):
            with _open(path) as file:
                for row in rows:
                    file.seek(row["offset"])
                    if row["original"] is None:
                        yield row, to_gzip_member(
                            file.read(row["length"]), layout.level
                        )
                    else:
                        yield _build_revisit_record(
                            row, next(read_records(file)), layout.level
                        )

    return _to_record_batches(
        _write_files(rewrite_records(), folder, layout), _HEADER_SCHEMA
    )


def _build_revisit_record(
    row: dict, record: WarcRecord, level: int
) -> tuple[dict, bytes]:
    """Build a revisit record that keeps the capture's HTTP headers and references the original's payload."""
    fields = {
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": record.fields.get("warc-ip-address"),
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": row["original"]["record_id"],
        "WARC-Refers-To-Target-URI": row["original"]["url"],
        "WARC-Refers-To-Date": row["original"]["date"],
        "WARC-Payload-Digest": row["digest"],
        "WARC-Truncated": "length",
        "Capture-ID": row["capture_id"],
        "Content-Type": record.fields.get("content-type"),
    }
    return _build_record("revisit", fields, record.http_head, b"", level)


def _write_files(
    records: Iterator[tuple[dict, bytes]], folder: str, layout: WarcLayout
) -> Iterator[dict]:
    """Write records, rolling over files at the size limit, and yield each header with its new location."""
    for first_record in records:
        filename = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        )
        path = f"{folder}/{filename}"
        filesystem, fs_path = _resolve_filesystem(path)
        filesystem.create_dir(fs_path.rpartition("/")[0])
        fields = {
            "WARC-Date": first_record[0]["date"],
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        _, warcinfo = _build_record(
            "warcinfo", fields, b"", b"format: WARC File Format 1.1\r\n", layout.level
        )
        with filesystem.open_output_stream(
            fs_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            offset = file.write(warcinfo)
            for header, record_bytes in chain([first_record], records):
                yield header | {
                    "file": path,
                    "offset": offset,
                    "length": len(record_bytes),
                }
                offset += file.write(record_bytes)
                if offset >= layout.max_file_bytes:
                    break


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlsplit(uri).path)
    # Hadoop uses the s3a:// scheme, while Arrow expects s3://.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(path: str) -> io.BufferedReader:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += row["length"] + len(row.get("payload", b""))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
