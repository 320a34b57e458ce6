"""Streaming sessionization of user activity into visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmeter.functions.clock import from_micros, duration_to_micros, to_epoch_micros
from labmeter.operators.intervals import with_islands
from labmeter.storage.tables import AppendTable
from labmeter.streaming.job import (
    MAX_LATENESS,
    StreamJob,
    compute_watermark,
    drop_late_events,
)
from labmeter.views.events import DEVICE_KEY, USER_KEY, DEVICE_USER_KEY

_PART_COLUMNS = (
    "fqdn string, handset_id string, username string, event struct<at: bigint, event_type: string>, "
    "start bigint, end bigint, events bigint, settled boolean"
)
_VISIT_COLUMNS = (
    "fqdn string, username string, visit_start timestamp_ntz, visit_end timestamp_ntz, "
    "events bigint, handsets bigint, settled boolean"
)


class UserVisits(StreamJob):
    """Maintain one row per visit: a user's distinct events with at most ``gap`` between consecutive events.

    Events must arrive in ``received_at`` order. A visit is emitted immediately, and late events may extend
    it or merge it with another. It is finalized (``settled``) once the watermark passes its end plus ``gap``.

    Spark's session windows would delay output until then, and process a build account's unbounded visit
    in a single task. Instead, each batch persists the state of unfinalized visits: individual events while
    duplicates can still arrive, and only a count per device after that.
    """

    table = "device_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        lateness: timedelta = MAX_LATENESS,
    ):
        super().__init__(spark, folder)
        self.gap, self.lateness = gap, lateness
        self._parts = AppendTable(spark, f"{folder}/parts", _PART_COLUMNS)
        self._visits = AppendTable(spark, f"{folder}/visits", _VISIT_COLUMNS)

    def read(self) -> DataFrame:
        """Read all visits. Each commit holds newly finalized visits and a snapshot of the unfinalized ones."""
        commits = self._visits.commits()
        finalized_df = self._visits.read(commits[:-1]).where("settled")
        return finalized_df.unionByName(self._visits.read(commits[-1:])).drop("settled")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = compute_watermark(batch_df, self.lateness)
        if watermark is None:
            return
        previous_state_df = self._parts.read_last().where("NOT settled").drop("settled")
        state_df = self._regroup(
            previous_state_df.unionByName(self._new_parts(batch_df)), watermark
        )
        label = f"batch-{batch_id}"
        self._visits.append_once(
            _aggregate_visits(self._parts.append_once(state_df, label)), label
        )

    def _new_parts(self, batch_df: DataFrame) -> DataFrame:
        """Convert each event to a state row representing a single-event visit."""
        event_time = to_epoch_micros("event_time")
        return (
            drop_late_events(batch_df, self.lateness)
            .dropna(subset="username")
            .select(
                *DEVICE_KEY,
                F.lower("username").alias("username"),
                F.struct(event_time.alias("at"), "event_type").alias("event"),
                event_time.alias("start"),
                event_time.alias("end"),
                F.lit(1).alias("events"),
            )
        )

    def _regroup(self, state_df: DataFrame, watermark: int) -> DataFrame:
        """Assign visit bounds, deduplicate state rows and aggregate events before the watermark into counts."""
        gap_micros = duration_to_micros(self.gap)
        # Deduplicate individual events by value, and aggregated counts by the start of their previous visit.
        previous_visit_start = F.when(F.isnull("event"), F.col("start"))
        return (
            with_islands(state_df, USER_KEY, gap_micros)
            .select(
                *DEVICE_USER_KEY,
                "event",
                previous_visit_start,
                "events",
                "island_start",
                "island_end",
            )
            .distinct()
            .groupBy(
                *DEVICE_USER_KEY,
                F.when(F.col("event.at") >= watermark, F.col("event")).alias("event"),
                F.col("island_start").alias("start"),
                F.col("island_end").alias("end"),
            )
            .agg(F.sum("events").alias("events"))
            .withColumn("settled", F.col("end") + gap_micros < watermark)
        )


def _aggregate_visits(state_df: DataFrame) -> DataFrame:
    bounds = [
        from_micros("start").alias("visit_start"),
        from_micros("end").alias("visit_end"),
    ]
    return state_df.groupBy(*USER_KEY, *bounds, "settled").agg(
        F.sum("events").alias("events"),
        F.count_distinct("handset_id").alias("handsets"),
    )
