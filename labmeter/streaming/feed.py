"""Streaming job that produces the feed's session records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labmeter.functions.clock import day_of, timestamp_literal
from labmeter.operators.joins import null_safe_join
from labmeter.plans.feed.facts import FACT_COLUMNS, session_fact_columns
from labmeter.plans.feed.rows import FEED_COLUMNS, enrich_facts, with_local_time
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.sources.schemas import to_ddl
from labmeter.storage.scratch import materialize
from labmeter.storage.tables import AppendTable, KeyedTable
from labmeter.streaming.job import StreamJob
from labmeter.views.events import valid_sessions


class SessionFeed(StreamJob):
    """Emit feed rows for incoming sessions, enriched from the dimension tables in ``directory``.

    Events may be out of order, arbitrarily late or duplicated; each session is emitted exactly once.
    Emitted sessions are partitioned by day, and each batch is deduplicated against only the affected days.
    Unused reservations are left to the batch export because later events can revise them.
    """

    table = "device_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        directory: Source,
        settings: Settings | None = None,
    ):
        super().__init__(spark, folder)
        self.directory = directory
        self.settings = settings or default_settings()
        self._feed = AppendTable(spark, f"{folder}/feed", to_ddl(FEED_COLUMNS))
        self._sent = KeyedTable(
            spark,
            f"{folder}/sent",
            to_ddl(FACT_COLUMNS),
            list(FACT_COLUMNS),
            day_of("event_time"),
        )

    def read(self) -> DataFrame:
        return self._feed.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        facts_df = valid_sessions(stream_df).select(session_fact_columns(self.settings))
        eligible_df = facts_df.where(
            F.col("event_time") >= timestamp_literal(self.settings.first_sync)
        )
        return eligible_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Switch sessions: the streaming session disables AQE, which the lookup joins need for skewed keys.
        facts_df = materialize(batch_df.distinct(), self.spark)
        new_df = materialize(
            null_safe_join(
                facts_df, self._sent.look_up(facts_df), facts_df.columns, "anti"
            )
        )
        if not new_df.isEmpty():
            lab = Lab.open(self.spark, self.directory)
            self._feed.append_once(
                enrich_facts(with_local_time(new_df, F.lit(self.settings.zone)), lab),
                f"batch-{batch_id}",
            )
            self._sent.upsert(new_df)
