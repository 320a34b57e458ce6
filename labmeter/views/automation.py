"""Parse test statistics from downloaded CSV files, handling header drift and malformed lines."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, from_millis
from labmeter.functions.columns import is_true
from labmeter.functions.csv import split_record, unquoted
from labmeter.functions.numbers import default_zero
from labmeter.operators.joins import join_aggregate
from labmeter.session import shuffle_partitions

METRIC_COLUMNS = ["executions", "passed", "failed", "duration_millis"]
REQUIRED_FIELDS = ["tenant", "project", *METRIC_COLUMNS]
REQUEST_KEY = ["service", "start_millis", "end_millis"]
OK = "ok"

_LINE_END_PATTERN = r"\r?\n"
_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
# Target bytes of text per parse task. Aggregating it takes roughly 20x as much memory.
_BYTES_PER_TASK = 8 * 2**20


def rejected_downloads(downloads: DataFrame) -> DataFrame:
    """Return downloads with a missing body or invalid header, along with the rejection ``reason``."""
    reason = F.when(F.isnull("body"), "no_body").otherwise("bad_header")
    return (
        _with_header(downloads)
        .where(~_has_required_fields())
        .select("download_id", reason.alias("reason"))
    )


def parse_stats_lines(downloads: DataFrame) -> DataFrame:
    """Parse and validate each non-empty data line of the downloads that have a valid header.

    ``verdict`` is the first match among ``bad_shape``, ``no_tenant``, ``bad_number`` and ``ok``. ``fqdn``,
    ``project`` and the metrics are populated only for ``ok`` lines; ``line`` always holds the raw text.

    Eagerly computes the input size so that task count, rather than task size, grows with the input.
    """
    field_positions = {
        name: F.array_position("header", name).cast("int") for name in REQUIRED_FIELDS
    }
    # Text compresses so well that a single input split can be far too large for one task to parse.
    # Without an explicit partition count, Spark would coalesce the partitions by their compressed size.
    repartitioned = downloads.repartition(_num_parse_tasks(downloads), "download_id")
    files = (
        _with_header(repartitioned)
        .where(_has_required_fields())
        .withColumns({**field_positions, "width": F.size("header")})
    )
    lines = (
        files.select(
            "*", F.posexplode(F.split("body", _LINE_END_PATTERN)).alias("index", "line")
        )
        .where((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("fields", split_record("line"))
        .withColumns(
            {
                name: unquoted(F.try_element_at("fields", name))
                for name in REQUIRED_FIELDS
            }
        )
        .withColumn("verdict", _validation_status())
    )
    parsed_columns = {"fqdn": F.lower("tenant"), "project": F.col("project")}
    parsed_columns |= {name: F.col(name).try_cast("long") for name in METRIC_COLUMNS}
    is_ok = F.col("verdict") == OK
    return lines.select(
        "download_id",
        *REQUEST_KEY,
        (F.col("index") + 1).alias("line_no"),
        "line",
        "verdict",
        *[F.when(is_ok, value).alias(name) for name, value in parsed_columns.items()],
    )


def download_totals(downloads: DataFrame) -> DataFrame:
    """Sum the metrics of valid lines per download and tenant, dated by the start of the requested day."""
    # Sum as decimal because a few 18-digit counts would overflow a bigint.
    metric_sums = [
        F.sum(F.col(name).cast("decimal(18,0)")).alias(name) for name in METRIC_COLUMNS
    ]
    return (
        parse_stats_lines(downloads)
        .groupBy("download_id", *REQUEST_KEY, "fqdn")
        .agg(F.count("fqdn").alias("lines"), *metric_sums)
        .where(F.col("lines") > 0)
        .withColumn("stats_date", day_of(from_millis("start_millis")))
    )


def latest_totals(totals: DataFrame) -> DataFrame:
    """Keep the latest download per request. A download with no valid lines never supersedes an earlier one."""
    latest_downloads = totals.groupBy(*REQUEST_KEY).agg(
        F.max("download_id").alias("download_id")
    )
    return join_aggregate(
        totals, latest_downloads.select("download_id"), ["download_id"], "semi"
    )


def try_cast_bigint(total: Column) -> Column:
    """Cast an exact total to bigint. Null input becomes zero, so a null result always means overflow.

    Only implausibly large counts in a download can overflow, and they must not fail the job for other tenants.
    """
    return default_zero(total).try_cast("long")


def _num_parse_tasks(downloads: DataFrame) -> int:
    min_tasks = shuffle_partitions(downloads.sparkSession)
    if downloads.isStreaming:
        return min_tasks
    text_bytes = downloads.agg(default_zero(F.sum(F.octet_length("body")))).first()[0]
    return max(min_tasks, math.ceil(text_bytes / _BYTES_PER_TASK))


def _with_header(downloads: DataFrame) -> DataFrame:
    first_line = F.split("body", _LINE_END_PATTERN, 2)[0]
    return downloads.withColumn(
        "header", F.transform(split_record(first_line), unquoted)
    )


def _has_required_fields() -> Column:
    return is_true(F.array_size(F.array_except(F.lit(REQUIRED_FIELDS), "header")) == 0)


def _validation_status() -> Column:
    all_numeric = reduce(
        and_, [F.col(name).rlike(_NUMBER_PATTERN) for name in METRIC_COLUMNS]
    )
    return (
        F.when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
        .when(F.isnull("tenant"), "no_tenant")
        .when(all_numeric, OK)
        .otherwise("bad_number")
    )
