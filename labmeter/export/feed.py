"""Incremental feed export."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import reduce
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.export.chunks import Chunks, read_manifest, read_payloads, write_chunks
from labmeter.export.dates import SyncDates
from labmeter.export.delivery import Destination, send_uploads, dry_run
from labmeter.export.packing import ByteLimit, ChunkingStrategy, RowLimit
from labmeter.functions.csv import FEED_TIME
from labmeter.functions.replies import parse_acknowledgement
from labmeter.plans.feed.rows import FEED_COLUMNS, feed_for_entries
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.sources.schemas import TABLES, to_ddl
from labmeter.storage.scratch import create_local_df, new_scratch_path
from labmeter.storage.tables import AppendTable
from labmeter.views.registry import exportable_entries, skipped_entries

_RECEIPT_COLUMNS = {
    **TABLES["upload_receipts"],
    "upload_id": "string",
    "error": "string",
}
_ENTRY_COLUMNS = "entry int, fqdn string, tz string, since date"
_WINDOW_COLUMNS = "fqdn string, window_start date, window_end date"
_EXPORT_BATCH_COLUMNS = (
    f"{_WINDOW_COLUMNS}, series string, folder string, chunks bigint, records bigint"
)
_OUTCOME_COLUMNS = f"{_WINDOW_COLUMNS}, entries int, records_sent bigint, succeeded boolean, last_sync date"


@dataclass(frozen=True)
class ExportBatch:
    """The files for one tenant's export window, identified by ``folder`` and ``series``."""

    fqdn: str
    window_start: date
    window_end: date
    series: str
    folder: str
    chunks: int = 0
    records: int = 0


@dataclass(frozen=True)
class ExportRun:
    """The result of an export run.

    Attributes:
        outcome: One row per tenant: its window, ``records_sent``, ``succeeded`` and ``last_sync`` after the run.
            ``entries`` above 1 means the tenant has multiple registry entries and each was exported.
        chunks: The files written by this run, excluding retried files from earlier runs.
        skipped: Active registry entries skipped because they lack a host name or time zone.
    """

    run_id: str
    outcome: DataFrame
    chunks: Chunks
    skipped: DataFrame | None = None


class FeedExport:
    """Exports each tenant's feed from its last sync date up to the run date.

    A tenant's files are logged as an :class:`ExportBatch` before any upload. Its sync date advances only after
    the responses are stored, and only if every file was accepted. After a failed upload or a crash, the next
    run, regardless of its date, first retries the same files with the same ids, and starts a new window only
    once they are accepted. A destination that upserts by id therefore stores every row exactly once.

    ``folder`` holds the ``dates``, ``shipments`` (batch log) and ``receipts`` tables, and the files under ``runs``.
    The driver keeps one record per tenant; rows and file contents stay on the executors.
    """

    def __init__(self, spark: SparkSession, folder: str, destination: Destination):
        self.spark = spark
        self.folder = folder
        self.destination = destination
        self.dates = SyncDates(spark, f"{folder}/dates")
        self.receipts = AppendTable(
            spark, f"{folder}/receipts", to_ddl(_RECEIPT_COLUMNS)
        )
        self._shipments = AppendTable(
            spark, f"{folder}/shipments", _EXPORT_BATCH_COLUMNS
        )

    def run_hosted(
        self,
        source: Source,
        settings: Settings,
        strategy: ChunkingStrategy = ByteLimit(),
    ) -> ExportRun:
        """Export every active registry entry, each in its own time zone."""
        lab = Lab.open(self.spark, source)
        entries = (
            exportable_entries(lab.tenants, settings)
            .select("fqdn", "tz", "since")
            .collect()
        )
        return replace(
            self._run(lab, entries, settings, strategy),
            skipped=skipped_entries(lab.tenants, settings),
        )

    def run_on_premises(
        self,
        source: Source,
        sites: Iterable[str],
        settings: Settings,
        strategy: ChunkingStrategy = RowLimit(),
    ) -> ExportRun:
        """Export the sites with the given host names, in the configured time zone. No registry is needed."""
        entries = [(site, settings.zone, settings.first_sync) for site in set(sites)]
        return self._run(Lab.open(self.spark, source), entries, settings, strategy)

    def with_progress(self, source: Source) -> Lab:
        """Return the lab with its registry sync dates and receipts updated from this export, for monitoring queries."""
        lab = Lab.open(self.spark, source)
        sync_dates_df = self.dates.read().toDF("fqdn", "reached")
        registry_df = lab.tenants.join(
            sync_dates_df, F.lower("url") == F.col("fqdn"), "left"
        )
        return lab.with_tables(
            tenants=registry_df.withColumn(
                "last_sync", F.greatest("last_sync", "reached")
            ),
            upload_receipts=self.receipts.read(),
        )

    def _run(
        self,
        lab: Lab,
        entries: Sequence[tuple[str, str, date]],
        settings: Settings,
        strategy: ChunkingStrategy,
    ) -> ExportRun:
        run_id = f"run-{settings.run_date:%Y%m%d}-{uuid.uuid4().hex[:12]}"
        sync_dates = dict(self.dates.read().collect())
        window_starts = _get_window_starts(entries, sync_dates)

        logged_batches = (
            ExportBatch(*row) for row in self._shipments.read_last().collect()
        )
        pending_batches = [
            batch
            for batch in logged_batches
            if batch.window_end > sync_dates.get(batch.fqdn, date.min)
        ]
        retry_batches = [
            batch for batch in pending_batches if batch.fqdn in window_starts
        ]
        sync_dates |= self._deliver(retry_batches, run_id)
        pending_batches = [
            batch
            for batch in pending_batches
            if batch.window_end > sync_dates.get(batch.fqdn, date.min)
        ]
        blocked_tenants = {batch.fqdn for batch in pending_batches}

        ready_entries = [
            (fqdn, tz, max(since, sync_dates.get(fqdn, since)))
            for fqdn, tz, since in entries
            if fqdn not in blocked_tenants
        ]
        chunks, new_batches = self._write(
            lab, ready_entries, settings, strategy, run_id
        )
        self._shipments.append(self._frame(pending_batches + new_batches), run_id)
        new_sync_dates = self._deliver(new_batches, run_id)

        failed_tenants = blocked_tenants | {
            batch.fqdn for batch in new_batches if batch.fqdn not in new_sync_dates
        }
        final_sync_dates = _get_window_starts(entries, sync_dates | new_sync_dates)
        entry_counts = Counter(row[0] for row in entries)
        records_sent = Counter()
        for batch in retry_batches + new_batches:
            records_sent[batch.fqdn] += batch.records
        outcome_rows = [
            (
                fqdn,
                start,
                settings.run_date,
                entry_counts[fqdn],
                records_sent[fqdn],
                fqdn not in failed_tenants,
                final_sync_dates[fqdn],
            )
            for fqdn, start in window_starts.items()
        ]
        return ExportRun(
            run_id, create_local_df(self.spark, outcome_rows, _OUTCOME_COLUMNS), chunks
        )

    def _write(
        self,
        lab: Lab,
        entries: Sequence[tuple[str, str, date]],
        settings: Settings,
        strategy: ChunkingStrategy,
        run_id: str,
    ) -> tuple[Chunks, list[ExportBatch]]:
        """Write the chunk files for the new windows. A tenant with no rows gets an empty batch."""
        folder = f"{self.folder}/runs/{run_id}"
        end = settings.run_date
        batches = [
            ExportBatch(fqdn, start, end, f"{quote_plus(fqdn)}_{start}_{end}", folder)
            for fqdn, start in _get_window_starts(entries, {}).items()
            if start < end
        ]
        entries_df = create_local_df(
            self.spark, [(i, *entry) for i, entry in enumerate(entries)], _ENTRY_COLUMNS
        )
        feed_df = feed_for_entries(lab, entries_df, settings).join(
            self._frame(batches), "fqdn"
        )
        chunks = write_chunks(
            feed_df.select(*FEED_COLUMNS, "series"), folder, strategy, FEED_TIME
        )
        totals = (
            chunks.manifest.groupBy("series")
            .agg(F.count("*"), F.sum("records"))
            .collect()
        )
        counts_by_series = {
            series: {"chunks": file_count, "records": record_count}
            for series, file_count, record_count in totals
        }
        return chunks, [
            replace(batch, **counts_by_series.get(batch.series, {}))
            for batch in batches
        ]

    def _deliver(self, batches: Sequence[ExportBatch], run_id: str) -> dict[str, date]:
        """Upload all files, store the responses, then advance and return the sync dates of fully accepted batches."""
        if not batches:
            return {}
        folders = {batch.folder for batch in batches}
        payloads_df = reduce(
            DataFrame.union,
            (
                read_payloads(
                    self.spark,
                    folder,
                    [batch.series for batch in batches if batch.folder == folder],
                )
                for folder in folders
            ),
        )
        uploads_df = payloads_df.join(
            self._frame(batches).drop("folder", "records"), "series"
        ).withColumns(
            {
                "run_id": F.lit(run_id),
                "upload_id": F.format_string("%s_%d", "series", "chunk"),
            }
        )
        manifests_df = reduce(
            DataFrame.union, (read_manifest(self.spark, folder) for folder in folders)
        )
        responses_df = send_uploads(uploads_df, self.destination).join(
            manifests_df, ["folder", "series", "chunk"], "left"
        )
        receipts_df = self.receipts.append(responses_df, run_id)

        ack_counts = dict(
            receipts_df.where(parse_acknowledgement("body"))
            .groupBy("fqdn")
            .count()
            .collect()
        )
        new_sync_dates = {
            batch.fqdn: batch.window_end
            for batch in batches
            if ack_counts.get(batch.fqdn, 0) == batch.chunks
        }
        self.dates.advance(
            create_local_df(
                self.spark, new_sync_dates.items(), "fqdn string, last_sync date"
            )
        )
        return new_sync_dates

    def _frame(self, batches: Iterable[ExportBatch]) -> DataFrame:
        return create_local_df(self.spark, map(asdict, batches), _EXPORT_BATCH_COLUMNS)


def _get_window_starts(
    entries: Iterable[tuple[str, str, date]], sync_dates: dict[str, date]
) -> dict[str, date]:
    """Return each tenant's earliest unexported date across its entries."""
    window_starts = {}
    for fqdn, _, since in entries:
        window_starts[fqdn] = min(
            window_starts.get(fqdn, date.max), max(since, sync_dates.get(fqdn, since))
        )
    return window_starts


def hosted_feed_export(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Dry-run the hosted export in a scratch folder, and return the written rows with their ``chunk``."""
    job = FeedExport(spark, new_scratch_path(spark, "export"), dry_run)
    return job.run_hosted(source, settings or default_settings()).chunks.records.select(
        *FEED_COLUMNS, "chunk"
    )


def incremental_export(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Dry-run the initial on-premises export of every site in the logs, and return the rows it would send."""
    lab = Lab.open(spark, source)
    job = FeedExport(spark, new_scratch_path(spark, "export"), dry_run)
    sites = (
        lab.device_events.select("fqdn")
        .union(lab.reservation_events.select("fqdn"))
        .distinct()
        .collect()
    )
    run = job.run_on_premises(
        lab, [site.fqdn for site in sites], settings or default_settings()
    )
    return run.chunks.records.select(*FEED_COLUMNS)
