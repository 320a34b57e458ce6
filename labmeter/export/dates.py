"""Per-tenant sync dates, the high-water marks of the incremental export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import new_scratch_path
from labmeter.storage.tables import KeyedTable
from labmeter.views.receipts import deliveries
from labmeter.views.registry import sync_start


class SyncDates:
    """A persistent table of ``(fqdn, last_sync)``, where ``last_sync`` is the first day not yet exported."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, "fqdn string, last_sync date", ["fqdn"])

    def read(self) -> DataFrame:
        return self._table.read()

    def advance(self, updates_df: DataFrame) -> None:
        """Upsert each tenant's latest ``last_sync`` from ``updates_df``. Stored dates never decrease."""
        latest_df = updates_df.groupBy("fqdn").agg(F.max("last_sync").alias("reached"))
        merged_df = latest_df.join(self.read(), "fqdn", "left")
        self._table.upsert(
            merged_df.withColumn("last_sync", F.greatest("last_sync", "reached"))
        )


def advance_sync_dates(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Seed sync dates from the registry, merge in past deliveries, and report which tenants advanced.

    Each tenant advances to the end of its latest fully accepted window, even if other windows failed.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    first_sync = F.lit(settings.first_sync)
    sync_dates = SyncDates(spark, folder or new_scratch_path(spark, "dates"))
    entries_by_tenant = lab.tenants.dropna(subset="url").groupBy(
        F.lower("url").alias("fqdn")
    )
    sync_dates.advance(
        entries_by_tenant.agg(F.min(sync_start(settings)).alias("last_sync"))
    )
    previous_df = sync_dates.read().withColumnRenamed("last_sync", "previous_sync")

    previous_sync = F.coalesce("previous_sync", first_sync)
    delivered_until = F.when(F.col("succeeded"), F.col("window_end"))
    deliveries_df = deliveries(lab.upload_receipts).join(previous_df, "fqdn", "left")
    sync_dates.advance(
        deliveries_df.select(
            "fqdn", F.greatest(previous_sync, delivered_until).alias("last_sync")
        )
    )
    return (
        sync_dates.read()
        .join(previous_df, "fqdn", "left")
        .select("fqdn", previous_sync.alias("previous_sync"), "last_sync")
        .withColumn("advanced", F.col("last_sync") != F.col("previous_sync"))
    )
