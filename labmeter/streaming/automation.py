"""Incremental aggregation of daily test totals from automation downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmeter.functions.clock import month_start
from labmeter.sources.schemas import TABLES, to_ddl
from labmeter.storage.scratch import materialize
from labmeter.storage.tables import KeyedTable
from labmeter.streaming.job import StreamJob
from labmeter.views.automation import (
    METRIC_COLUMNS,
    REQUEST_KEY,
    try_cast_bigint,
    latest_totals,
    download_totals,
)

_DAY_KEY = ["fqdn", "stats_date"]
_SUM_COLUMNS = ["lines", *METRIC_COLUMNS]
_DAY_COLUMNS = {"fqdn": "string", "stats_date": "date"}
_TOTAL_COLUMNS = _DAY_COLUMNS | dict.fromkeys(_SUM_COLUMNS, "bigint")
_DOWNLOAD_COLUMNS = {
    **{
        name: TABLES["automation_downloads"][name]
        for name in ["download_id", *REQUEST_KEY]
    },
    **_DAY_COLUMNS,
    **dict.fromkeys(_SUM_COLUMNS, "decimal(38,0)"),
}


class DailyTestTotals(StreamJob):
    """Maintain daily test totals per tenant from the latest parseable download of each request.

    Downloads may arrive out of order. Each is parsed once and its totals are stored; a batch recomputes
    only the affected days and reads only their monthly partitions. If a newer download omits a tenant,
    that tenant's row is deleted. A total is null if and only if it overflows bigint.
    """

    table = "automation_downloads"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month = month_start("stats_date")
        download_keys = [*_DAY_KEY, "download_id"]
        self._downloads = KeyedTable(
            spark,
            f"{folder}/downloads",
            to_ddl(_DOWNLOAD_COLUMNS),
            download_keys,
            month,
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", to_ddl(_TOTAL_COLUMNS), _DAY_KEY, month
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(download_totals(batch_df), self.spark)
        self._downloads.upsert(updates_df)
        affected_df = self._downloads.look_up(updates_df, ["stats_date"])
        # Include every tenant ever seen on these dates, so those with no remaining lines are deleted.
        totals_df = (
            latest_totals(affected_df)
            .unionByName(affected_df.select(_DAY_KEY), allowMissingColumns=True)
            .groupBy(_DAY_KEY)
            .agg(*[try_cast_bigint(F.sum(name)).alias(name) for name in _SUM_COLUMNS])
        )
        self._totals.upsert(totals_df, delete_where=F.col("lines") == 0)
