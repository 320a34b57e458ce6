"""Incrementally extract data from each tenant's source, isolating failures per tenant."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, half_open_window
from labmeter.settings import Period, Settings
from labmeter.sources.schemas import (
    DATE_PARTITION,
    PARTITION_TIME_COLUMNS,
    ID_ORDERED_TABLE,
    TABLES,
    conform_to_schema,
    to_ddl,
)
from labmeter.storage.files import is_write_complete, list_dir
from labmeter.storage.scratch import create_local_df
from labmeter.storage.tables import AppendTable, create_empty_df
from labmeter.views.registry import active_entries, sync_start

# Returns a tenant's rows given its host name, database address and, for time-based logs, the date range to extract.
TenantSource = Callable[[str, str | None, Period | None], DataFrame]

_RUN_COLUMNS = "fqdn string, run_date date, reached boolean, rows_added bigint, last_sync date, error string"
_EXTRACT_DIR_PREFIX = "until="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class IncrementalExtract:
    """Incremental extract of one table from all active tenants, up to each run's date.

    Device and billing logs use a date watermark, and the reservation log uses the highest id extracted
    so far. Reference tables have no history, so only each tenant's latest full snapshot is read.

    Each tenant's new rows go to ``rows/fqdn=<tenant>/until=<run date>_<random>`` in one Spark write, and
    its watermark is the date of its latest completed folder. Data and watermark thus commit atomically:
    a failed tenant or interrupted run updates neither. Up to ``parallel_tenants`` are read concurrently.
    ``by_date`` also partitions each write by ``event_date``, enabling partition pruning on multi-day extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: str = "device_events",
        by_date: bool = True,
        parallel_tenants: int = 8,
    ):
        self.spark = spark
        self.table = table
        self.by_date = by_date and table in PARTITION_TIME_COLUMNS
        self.parallel_tenants = parallel_tenants
        self.runs = AppendTable(spark, f"{folder}/{table}/runs", _RUN_COLUMNS)
        self._rows = f"{folder}/{table}/rows"

    def run(
        self, tenants_df: DataFrame, source: TenantSource, settings: Settings
    ) -> DataFrame:
        """Extract new rows, append each tenant's result to the ``runs`` table and return the results.

        A tenant's initial load starts at the earliest date of its active entries. On failure, ``reached``
        is false, the ``error`` is recorded and the watermark is unchanged, so a later run catches up.
        Tenants that are already up to date only get a connectivity check.
        """
        entries_by_host = (
            active_entries(tenants_df, settings).dropna(subset="fqdn").groupBy("fqdn")
        )
        # Safe to collect: one row of connection details per tenant in the manually maintained registry.
        hosts = entries_by_host.agg(
            F.min("ip").alias("ip"), F.min(sync_start(settings)).alias("since")
        ).collect()
        with ThreadPoolExecutor(self.parallel_tenants) as pool:
            results = list(
                pool.map(partial(self._pull, source, settings.run_date), hosts)
            )
        return self.runs.append(create_local_df(self.spark, results, _RUN_COLUMNS))

    def read(self) -> DataFrame:
        """Return the rows extracted so far, in the format expected by :meth:`Lab.with_tables`."""
        schema = to_ddl(
            TABLES[self.table] | ({DATE_PARTITION: "date"} if self.by_date else {})
        )
        tenant_dirs = (
            f"{self._rows}/{name}" for name in list_dir(self.spark, self._rows)
        )
        max_extracts = (
            None if self.table in {*PARTITION_TIME_COLUMNS, ID_ORDERED_TABLE} else 1
        )
        extract_paths = [
            f"{folder}/{name}"
            for folder in tenant_dirs
            for name in islice(self._completed(folder), max_extracts)
        ]
        if not extract_paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._rows)
            .parquet(*extract_paths)
        )
        # Spark reads an empty partition value as null. fqdn is never null, so restore the empty string.
        return df.drop("until").fillna("", "fqdn")

    def _pull(self, source: TenantSource, run_date: date, host: Row) -> dict:
        folder = f"{self._rows}/fqdn={_escape_partition_value(host.fqdn)}"
        latest_dir = next(self._completed(folder), None)
        watermark = (
            date.fromisoformat(
                latest_dir.removeprefix(_EXTRACT_DIR_PREFIX).partition("_")[0]
            )
            if latest_dir
            else host.since
        )
        result = {
            "fqdn": host.fqdn,
            "run_date": run_date,
            "reached": True,
            "rows_added": 0,
            "last_sync": watermark,
        }
        period = (
            Period(watermark, max(watermark, run_date))
            if self.table in PARTITION_TIME_COLUMNS
            else None
        )
        path = f"{folder}/{_EXTRACT_DIR_PREFIX}{run_date}_{uuid.uuid4().hex[:8]}"
        partition_cols = (
            {DATE_PARTITION: day_of(PARTITION_TIME_COLUMNS[self.table])}
            if self.by_date
            else {}
        )
        try:
            source_df = conform_to_schema(
                source(host.fqdn, host.ip, period).withColumn("fqdn", F.lit(host.fqdn)),
                self.table,
            )
            if watermark >= run_date:
                return result
            new_rows_df = (
                source_df.where(self._is_new(folder, period))
                .drop("fqdn")
                .withColumns(partition_cols)
            )
            new_rows_df.write.parquet(path, partitionBy=list(partition_cols))
        except Exception as error:
            return result | {
                "reached": False,
                "error": f"{type(error).__name__}: {error}",
            }
        rows_added = self.spark.read.schema(new_rows_df.schema).parquet(path).count()
        return result | {"rows_added": rows_added, "last_sync": run_date}

    def _is_new(self, folder: str, period: Period | None) -> Column:
        """Build the predicate that selects new rows, which Spark pushes down to the source."""
        if period:
            return half_open_window(PARTITION_TIME_COLUMNS[self.table], period)
        for name in self._completed(folder) if self.table == ID_ORDERED_TABLE else ():
            (max_id,) = (
                self.spark.read.schema("id bigint")
                .parquet(f"{folder}/{name}")
                .agg(F.max("id"))
                .first()
            )
            if max_id is not None:
                return F.col("id") > max_id
        return F.lit(True)

    def _completed(self, folder: str) -> Iterator[str]:
        """Return the folder names of a tenant's completed extracts, newest first."""
        return (
            name
            for name in reversed(list_dir(self.spark, folder))
            if is_write_complete(self.spark, f"{folder}/{name}")
        )


def _escape_partition_value(value: str) -> str:
    """Escape a value for a Spark partition path by percent-encoding special ASCII characters."""
    return (
        re.sub(r"(?![\w.-])[\x00-\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
        or _HIVE_DEFAULT_PARTITION
    )
