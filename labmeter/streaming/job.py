"""Base class and watermark helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from labmeter.functions.clock import duration_to_micros, to_epoch_micros

# Maximum allowed delay between event time and arrival time.
MAX_LATENESS = timedelta(days=7)


class StreamJob(ABC):
    """Base class for jobs that write a stream to a table.

    ``folder`` holds the job's checkpoint and tables. A job created with the same folder resumes from
    that checkpoint, and replaying a batch after a failure is idempotent.
    """

    # Name of the job's input table.
    table: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 hour"``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


def drop_late_events(events_df: DataFrame, lateness: timedelta) -> DataFrame:
    """Keep events received within ``lateness`` of their event time, regardless of batch boundaries."""
    return events_df.where(
        to_epoch_micros("received_at") - to_epoch_micros("event_time")
        <= duration_to_micros(lateness)
    )


def compute_watermark(batch_df: DataFrame, lateness: timedelta) -> int | None:
    """Return the earliest event time, in epoch microseconds, that can still arrive on time after this batch.

    Spark's built-in watermark tracks event time, so one device with a fast clock would cause valid rows
    to be dropped. This watermark tracks arrival time instead. Returns ``None`` for an empty batch.
    """
    return batch_df.agg(
        to_epoch_micros(F.max("received_at")) - duration_to_micros(lateness)
    ).first()[0]
