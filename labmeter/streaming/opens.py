"""Streaming alerts for device open events with no matching close event."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmeter.functions.clock import (
    from_micros,
    duration_to_micros,
    timestamp_literal,
    to_epoch_micros,
)
from labmeter.functions.columns import is_true
from labmeter.operators.running import onward, with_running_aggregates
from labmeter.operators.slicing import Slicing
from labmeter.storage.tables import AppendTable
from labmeter.streaming.job import (
    MAX_LATENESS,
    StreamJob,
    compute_watermark,
    drop_late_events,
)
from labmeter.views.events import CLOSE, OPEN, DEVICE_USER_KEY, not_failed

_KEY_COLUMNS = "fqdn string, handset_id string, username string"
_END_OF_LOG = "end-of-log"


class UnclosedOpens(StreamJob):
    """Emit one alert per open event with no close for the same user and device within ``timeout``.

    Events must arrive in ``received_at`` order. An alert is emitted only after the watermark passes the
    deadline, so alerts are never retracted. Open events on or after ``until`` are ignored.

    A stream-stream join would pair every open of a build account with all of its closes in a single task.
    Instead, each batch persists as state the pending opens and the closes that a late open could match.
    """

    table = "device_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=8),
        lateness: timedelta = MAX_LATENESS,
        until: date = date.max,
    ):
        super().__init__(spark, folder)
        self.patience = timeout
        self.lateness = lateness
        self.until = until
        self._waiting = AppendTable(
            spark,
            f"{folder}/waiting",
            f"{_KEY_COLUMNS}, at bigint, is_open boolean, overdue boolean",
        )
        self._alerts = AppendTable(
            spark,
            f"{folder}/alerts",
            f"{_KEY_COLUMNS}, opened_at timestamp_ntz, due_at timestamp_ntz",
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def finish(self) -> None:
        """Mark the end of the log and emit alerts for all pending opens. No further batches are allowed."""
        self._alert(
            self._waiting.read_last().where("is_open AND NOT overdue"), _END_OF_LOG
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        if any(commit.label == _END_OF_LOG for commit in self._alerts.commits()):
            raise RuntimeError(
                f"the log of the job in {self.folder} was declared ended"
            )
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = compute_watermark(batch_df, self.lateness)
        if watermark is None:
            return
        previous_state_df = (
            self._waiting.read_last().where("NOT overdue").drop("overdue")
        )
        events_df = previous_state_df.unionByName(self._watched(batch_df))

        event_time = F.col("at")
        is_open = F.col("is_open")
        deadline = self._due()
        is_closed = is_true(F.col("next_close") <= deadline)
        next_close = {"next_close": onward(F.min, F.when(~is_open, event_time))}
        slicing = Slicing.measure(events_df, DEVICE_USER_KEY, "at")
        state_df = (
            with_running_aggregates(
                events_df.distinct(), DEVICE_USER_KEY, "at", next_close, slicing
            )
            .where(F.when(is_open, ~is_closed).otherwise(event_time >= watermark))
            .withColumn("overdue", is_open & (deadline < watermark))
        )
        label = f"batch-{batch_id}"
        self._alert(self._waiting.append_once(state_df, label).where("overdue"), label)

    def _watched(self, batch_df: DataFrame) -> DataFrame:
        """Select open events that did not fail and close events of any status."""
        event_type = F.col("event_type")
        is_valid_open = (
            (event_type == OPEN)
            & not_failed()
            & (F.col("event_time") < timestamp_literal(self.until))
        )
        return (
            drop_late_events(batch_df, self.lateness)
            .dropna(subset=DEVICE_USER_KEY)
            .where(is_valid_open | (event_type == CLOSE))
            .select(
                *DEVICE_USER_KEY,
                to_epoch_micros("event_time").alias("at"),
                (event_type == OPEN).alias("is_open"),
            )
        )

    def _due(self) -> Column:
        return F.col("at") + duration_to_micros(self.patience)

    def _alert(self, opens_df: DataFrame, label: str) -> None:
        timestamp_cols = {
            "opened_at": from_micros("at"),
            "due_at": from_micros(self._due()),
        }
        self._alerts.append_once(opens_df.withColumns(timestamp_cols), label)
