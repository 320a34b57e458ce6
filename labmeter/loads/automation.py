"""Load downloaded test statistics into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize, new_scratch_path, write_and_reload
from labmeter.views.automation import (
    METRIC_COLUMNS,
    OK,
    rejected_downloads,
    parse_stats_lines,
)


def automation_stats_load(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Parse all downloads and return each line's validation status, with parsed values for valid lines.

    Writes three tables under ``folder``, which defaults to a scratch folder: ``stats`` for valid
    lines, ``quarantine`` for the raw text of invalid lines, and ``refused`` for unreadable files.
    """
    folder = folder or new_scratch_path(spark, "automation")
    downloads_df = Lab.open(spark, source).automation_downloads
    parsed_df = materialize(parse_stats_lines(downloads_df))
    is_valid = F.col("verdict") == OK

    stats_df = write_and_reload(
        parsed_df.where(is_valid).drop("line", "verdict"), f"{folder}/stats"
    )
    quarantine_df = write_and_reload(
        parsed_df.where(~is_valid).select("download_id", "line_no", "verdict", "line"),
        f"{folder}/quarantine",
    )
    write_and_reload(rejected_downloads(downloads_df), f"{folder}/refused")
    return (
        stats_df.withColumn("verdict", F.lit(OK))
        .unionByName(quarantine_df, allowMissingColumns=True)
        .select("download_id", "line_no", "verdict", "fqdn", "project", *METRIC_COLUMNS)
    )
