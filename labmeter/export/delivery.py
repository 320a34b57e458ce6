"""Upload payloads to a destination from the executors and capture its responses."""

from __future__ import annotations

import hashlib
import io
import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REPLY_COLUMNS = "sent_at timestamp_ntz, body string, error string"

# Keeps Spark's default Arrow batch of 10,000 rows at about 5 MB.
_PIECE_BYTES = 512


class Upload(NamedTuple):
    """A single payload to send to the destination.

    Attributes:
        id: Idempotency key, stable across later runs and task retries.
            Delivery is at-least-once, so the destination should upsert by id.
        payload: The bytes to deliver.
        details: Payload metadata, such as its tenant, window and chunk number.
    """

    id: str
    payload: bytes
    details: dict[str, Any]


# Takes an upload and returns the raw response. It runs on the executors, so it must be picklable.
Destination = Callable[[Upload], str | None]


def dry_run(upload: Upload) -> str:
    """Acknowledge an upload without sending it, reporting the payload's size and SHA-256 digest."""
    digest = hashlib.sha256(upload.payload).hexdigest()
    return json.dumps({"result": True, "bytes": len(upload.payload), "sha256": digest})


def send_uploads(uploads_df: DataFrame, destination: Destination) -> DataFrame:
    """Send each row's ``payload`` under its ``upload_id``, and replace the payload with the response columns.

    If the destination raises, ``body`` is null, ``error`` describes the exception, and other uploads continue.
    Every action on the result resends the uploads, so materialize it once and use the stored rows downstream.

    Payloads are streamed to Python in small fragments, so a worker holds only one copy of the current payload.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = [
            ("sent_at", pa.timestamp("us")),
            ("body", pa.string()),
            ("error", pa.string()),
        ]
        buffer = io.BytesIO()
        for batch in batches:
            receipts = []
            for metadata, fragment in zip(batch["details"].to_pylist(), batch["piece"]):
                buffer.write(fragment.as_py() or b"")
                if metadata is not None:
                    receipts.append(
                        _try_upload(
                            destination,
                            buffer.getvalue() if fragment.is_valid else None,
                            metadata,
                        )
                    )
                    buffer = io.BytesIO()
            yield pa.RecordBatch.from_pylist(
                receipts, pa.schema([*batch["details"].type, *response_fields])
            )

    schema = StructType(
        [*uploads_df.drop("payload").schema, *StructType.fromDDL(REPLY_COLUMNS)]
    )
    return _split_payloads(uploads_df).mapInArrow(send_partition, schema)


def _split_payloads(uploads_df: DataFrame) -> DataFrame:
    """Explode each payload into consecutive ``piece`` rows. Only the last has the other columns, in ``details``."""
    last_index = F.greatest(
        F.ceil(F.octet_length("payload") / _PIECE_BYTES).cast("int") - 1, F.lit(0)
    )

    def split_into_fragments(payload: Column) -> Column:
        indexes = F.sequence(F.lit(0), "last")
        return F.transform(
            indexes, lambda i: F.substring(payload, i * _PIECE_BYTES + 1, _PIECE_BYTES)
        )

    # Bind the payload as a lambda argument to read it once; a column reference would copy it in full per fragment.
    fragments = F.transform(F.array("payload"), split_into_fragments)[0]
    return (
        uploads_df.select(
            F.struct(uploads_df.drop("payload").columns).alias("details"),
            "payload",
            last_index.alias("last"),
        )
        .select("details", "last", F.posexplode(fragments).alias("place", "piece"))
        .select(
            F.when(F.col("place") == F.col("last"), F.col("details")).alias("details"),
            "piece",
        )
    )


def _try_upload(
    destination: Destination, payload: bytes | None, metadata: dict[str, Any]
) -> dict[str, Any]:
    upload = Upload(metadata["upload_id"], payload, dict(metadata))
    sent_at = datetime.now(timezone.utc).replace(tzinfo=None)
    try:
        return metadata | {"sent_at": sent_at, "body": destination(upload)}
    except Exception as error:
        return metadata | {"sent_at": sent_at, "error": repr(error)}
