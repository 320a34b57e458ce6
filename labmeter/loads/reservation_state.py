"""Maintain the current state of each reservation by merging change log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.sources.schemas import TABLES, to_ddl
from labmeter.storage.scratch import materialize
from labmeter.storage.tables import KeyedTable
from labmeter.views.reservations import (
    RESERVATION_KEY,
    is_creation,
    is_live,
    is_modification,
    reservation_partition,
)

_LOG_SCHEMA = TABLES["reservation_events"]
_VALUE_COLUMNS = [name for name in _LOG_SCHEMA if name not in RESERVATION_KEY]
_STATE_SCHEMA = {
    **{name: _LOG_SCHEMA[name] for name in [*RESERVATION_KEY, *_VALUE_COLUMNS]},
    "live": "boolean",
    "created_at": "timestamp_ntz",
    "modified": "boolean",
}


class ReservationState:
    """The latest record for each reservation, with its creation time and ``live`` and ``modified`` flags.

    A merge keeps the record with the highest id, takes the earliest creation time and ORs the ``modified``
    flags. Merges are therefore idempotent and independent of batch boundaries and order. Each tenant's
    reservations are partitioned into ``num_buckets`` buckets; this cannot change once the table exists.
    """

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 2):
        self._table = KeyedTable(
            spark,
            path,
            to_ddl(_STATE_SCHEMA),
            RESERVATION_KEY,
            reservation_partition(num_buckets),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the reservations in a batch. Other reservations are not shuffled or rewritten."""
        events_df = batch_df.dropna(subset="reservation_id").withColumns(
            {
                "created_at": F.when(is_creation(), F.col("event_time")),
                "modified": is_modification(),
            }
        )
        updates_df = materialize(_merge_state(events_df))
        self._table.upsert(
            _merge_state(updates_df.unionByName(self._table.look_up(updates_df)))
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _merge_state(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(RESERVATION_KEY)
        .agg(
            F.max_by(F.struct(*_VALUE_COLUMNS), "id").alias("last"),
            F.min("created_at").alias("created_at"),
            F.bool_or("modified").alias("modified"),
        )
        .select(*RESERVATION_KEY, "last.*", "created_at", "modified")
        .withColumn("live", is_live())
    )
