"""Streaming job that maintains a table of active bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmeter.storage.scratch import materialize
from labmeter.storage.tables import KeyedTable
from labmeter.streaming.job import StreamJob
from labmeter.views.reservations import (
    RESERVATION_KEY,
    is_booking,
    reservation_partition,
    successful_changes,
)

_STATE_SCHEMA = (
    "fqdn string, reservation_id string, id bigint, reserved_to string, handset_id string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, changes bigint, stands boolean"
)
_LATEST_ROW_COLUMNS = [
    "id",
    "reserved_to",
    "handset_id",
    "start_time",
    "end_time",
    "stands",
]


class StandingBookings(StreamJob):
    """Maintain one row per active booking, with its count of successful ``changes``.

    Events may arrive out of order and arbitrarily late, so the table retains the highest ID of every
    reservation, including canceled ones, to prevent a stale event from reactivating them. The streaming
    query itself is stateless. Each tenant's reservations are split into ``buckets`` partitions; this
    number must not change after the first run.
    """

    table = "reservation_events"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 2):
        super().__init__(spark, folder)
        self._reservations = KeyedTable(
            spark,
            f"{folder}/bookings",
            _STATE_SCHEMA,
            RESERVATION_KEY,
            reservation_partition(buckets),
        )

    def read(self) -> DataFrame:
        return self._reservations.read().where("stands").drop("stands")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if self._reservations.last_commit(label):
            return
        changes_df = successful_changes(batch_df).withColumns(
            {"changes": F.lit(1), "stands": is_booking()}
        )
        updates_df = materialize(_merge_state(changes_df), self.spark)
        self._reservations.upsert(
            _merge_state(
                updates_df.unionByName(self._reservations.look_up(updates_df))
            ),
            label=label,
        )


def _merge_state(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(RESERVATION_KEY)
        .agg(
            F.max(F.struct(*_LATEST_ROW_COLUMNS)).alias("last"),
            F.sum("changes").alias("changes"),
        )
        .select(*RESERVATION_KEY, "last.*", "changes")
    )
