"""Relay downloaded test statistics to the destination, byte for byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.export.delivery import REPLY_COLUMNS, Destination, send_uploads, dry_run
from labmeter.functions.clock import from_millis
from labmeter.functions.replies import parse_acknowledgement
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import new_scratch_path
from labmeter.storage.tables import AppendTable

_RECEIPT_COLUMNS = (
    f"download_id bigint, upload_id string, records bigint, {REPLY_COLUMNS}"
)


def relay_downloads(
    downloads: DataFrame, folder: str, destination: Destination
) -> DataFrame:
    """Upload each download that has records and is not yet acknowledged, and return this run's receipts.

    Payloads are not validated. Every response is appended to the table ``<folder>/receipts``.
    """
    receipts = AppendTable(
        downloads.sparkSession, f"{folder}/receipts", _RECEIPT_COLUMNS
    )
    acknowledged_df = receipts.read().where(parse_acknowledgement("body"))
    uploads = (
        downloads.where(_count_records() > 0)
        .join(acknowledged_df, "download_id", "anti")
        .withColumns(
            {
                "upload_id": F.format_string("automation_%d", "download_id"),
                "records": _count_records(),
                "payload": F.col("body").cast("binary"),
            }
        )
        .drop("body")
    )
    return receipts.append(send_uploads(uploads, destination))


def automation_stats_relay(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the relay and report each download's send status, delivered size and checksum."""
    downloads = Lab.open(spark, source).automation_downloads
    receipts = relay_downloads(
        downloads, new_scratch_path(spark, "relay"), dry_run
    ).select(
        "download_id",
        "upload_id",
        F.from_json("body", "bytes bigint, sha256 string").alias("reply"),
    )
    metadata_df = downloads.select(
        "download_id",
        "service",
        from_millis("start_millis").alias("window_start"),
        from_millis("end_millis").alias("window_end"),
        _count_records().alias("records"),
    )
    return metadata_df.join(receipts, "download_id", "left").select(
        *metadata_df.columns,
        F.isnotnull("upload_id").alias("sent"),
        F.col("reply.bytes").alias("delivered_bytes"),
        F.col("reply.sha256").alias("delivered_sha256"),
    )


def _count_records() -> Column:
    """Count the newline-terminated lines in a download, excluding the header."""
    newline_count = F.octet_length("body") - F.octet_length(
        F.replace("body", F.lit("\n"))
    )
    return F.greatest(newline_count - 1, F.lit(0)).cast("long")
