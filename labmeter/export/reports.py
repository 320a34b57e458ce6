"""Export reports as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmeter.functions.csv import REPORT_TIME
from labmeter.plans.reports.detail import last_opened
from labmeter.settings import Settings, default_settings
from labmeter.sources.csv import read_written_csv, write_csv
from labmeter.sources.lab import Source
from labmeter.storage.scratch import new_scratch_path


def publish_report(report: DataFrame, folder: str) -> DataFrame:
    """Write a report as CSV with a header and millisecond timestamps, and return the written text."""
    write_csv(report, folder, REPORT_TIME)
    return read_written_csv(report.sparkSession, folder)


def last_opened_csv(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the report of customers and their most recent usage for administrators to review."""
    settings = settings or default_settings()
    return publish_report(
        last_opened(spark, source, settings),
        folder or new_scratch_path(spark, "report"),
    )
