"""Storage-independent access to the lab's tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cache, lru_cache
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmeter.functions.clock import day_of
from labmeter.settings import Period
from labmeter.sources.schemas import (
    BILLING_SEGMENTS,
    DATE_PARTITION,
    PARTITION_TIME_COLUMNS,
    TABLES,
    conform_to_schema,
)


class Lab:
    """A lab's tables, loaded lazily and validated against their declared schemas.

    Every query accepts either a ``Lab`` or a path to a directory of Parquet tables as its source.
    """

    device_events: DataFrame
    reservation_events: DataFrame
    billing_admin: DataFrame
    lab_users: DataFrame
    accounts: DataFrame
    devices: DataFrame
    access_labels: DataFrame
    memberships: DataFrame
    tenants: DataFrame
    upload_receipts: DataFrame
    automation_downloads: DataFrame

    def __init__(self, read_table: Callable[[str], DataFrame]):
        """``read_table`` returns the DataFrame for a given table name."""
        self._stored = cache(read_table)
        self.table = cache(lambda name: conform_to_schema(self._stored(name), name))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    @property
    def billing_segments(self) -> DataFrame:
        return self.table(BILLING_SEGMENTS)

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Lab:
        """Open a directory of ``<table>.parquet`` tables, or return ``source`` if it is already a ``Lab``.

        Each table is a single file or a directory, optionally partitioned by ``fqdn`` and ``event_date``.
        """
        if isinstance(source, Lab):
            return source
        return cls(lambda name: _read_parquet(spark, f"{source}/{name}.parquet"))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Lab:
        """Open a lab backed by a database in the Spark catalog."""
        return cls(lambda name: spark.table(f"{database}.{name}"))

    def with_tables(self, **tables: DataFrame) -> Lab:
        """Return a copy of this lab with the given tables replaced."""
        return Lab(lambda name: tables[name] if name in tables else self._stored(name))

    def for_tenant(self, fqdn: str) -> Lab:
        """Filter this lab to a single tenant. The predicate is pushed down to every scan."""

        def read_table(name: str) -> DataFrame:
            df = self._stored(name)
            if name == "tenants":
                return df.where(F.lower("url") == fqdn.lower())
            return (
                df.where(F.col("fqdn") == fqdn.lower())
                if "fqdn" in TABLES[name]
                else df
            )

        return Lab(read_table)

    def during(self, period: Period) -> Lab:
        """Filter the device and billing logs to ``period``, including its end date."""
        return self.between(period.start and F.lit(period.start), F.lit(period.end))

    def between(self, start_date: Column | None, end_date: Column | None = None) -> Lab:
        """Filter the device and billing logs to an inclusive date range, which may depend on ``fqdn``.

        Spark does not push ``timestamp_ntz`` predicates down to Parquet, so a short range avoids a full
        scan only if the logs are partitioned by ``event_date``.
        """

        def is_in_range(date_col: Column) -> Column:
            start_condition = (
                F.lit(True) if start_date is None else date_col >= start_date
            )
            return (
                start_condition
                if end_date is None
                else start_condition & (date_col <= end_date)
            )

        return self._of_days(is_in_range)

    def on_days(self, dates: Iterable[date]) -> Lab:
        """Filter the device and billing logs to the given dates."""
        sorted_dates = sorted(dates)
        return self._of_days(lambda date_col: date_col.isin(sorted_dates))

    def _of_days(self, date_predicate: Callable[[Column], Column]) -> Lab:
        def read_table(name: str) -> DataFrame:
            df = self._stored(name)
            if name not in PARTITION_TIME_COLUMNS:
                return df
            if DATE_PARTITION in df.columns:
                return df.where(date_predicate(F.col(DATE_PARTITION)))
            return self.table(name).where(
                date_predicate(day_of(PARTITION_TIME_COLUMNS[name]))
            )

        return Lab(read_table)


Source = Lab | str | PathLike


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_get_cached_schema(spark, path)).parquet(path)


@lru_cache(maxsize=256)
def _get_cached_schema(spark: SparkSession, path: str) -> StructType:
    """Infer a table's schema once per session, since inference triggers a Spark job."""
    return spark.read.parquet(path).schema
