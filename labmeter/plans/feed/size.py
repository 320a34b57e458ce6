"""Estimate the size of the feed without building it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.csv import csv_record, record_bytes
from labmeter.functions.numbers import ceil_div
from labmeter.plans.feed.facts import feed_facts
from labmeter.plans.feed.rows import (
    FEED_COLUMNS,
    with_directory_columns,
    with_local_time,
)
from labmeter.settings import CHUNK_BUDGET_BYTES, Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.views.events import DEVICE_USER_KEY

# Fixed-width fields. The duration uses the typical width of a formatted double.
_FIXED_BYTES = {
    "event_time": len("2024-01-31 23:59:59+00"),
    "hour_of_day": 2,
    "duration_hours": 18,
}
# At most 16 KB per sketch, with a standard error of 0.8%. Small sets use four bytes per element and are exact.
_SKETCH_BITS = 14


def approx_export_size(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    budget: int = CHUNK_BUDGET_BYTES,
) -> DataFrame:
    """Estimate each tenant's feed record count, mean CSV record size and number of chunks.

    Facts are not shuffled: each task sketches the distinct facts per user and device, and the text
    columns are then joined and measured once per pair.
    """
    settings = settings or default_settings()
    lab = Lab.open(spark, source)
    facts = with_local_time(feed_facts(lab, settings), F.lit(settings.zone))
    sketch = F.hll_sketch_agg(F.xxhash64(*facts.columns), _SKETCH_BITS)
    device_user_stats = facts.groupBy(*DEVICE_USER_KEY, "feed_type").agg(
        F.hll_sketch_estimate(sketch).alias("records"),
        F.avg(F.length("day")).alias("day_bytes"),
    )

    lookup_columns = [
        name for name in FEED_COLUMNS if name not in {*_FIXED_BYTES, "day"}
    ]
    extra_delimiters = len(FEED_COLUMNS) - len(lookup_columns)
    base_record_bytes = (
        record_bytes(csv_record(lookup_columns))
        + sum(_FIXED_BYTES.values())
        + extra_delimiters
    )
    total_bytes = F.sum(F.col("records") * (base_record_bytes + F.col("day_bytes")))
    return (
        with_directory_columns(device_user_stats, lab)
        .groupBy("fqdn")
        .agg(
            F.sum("records").alias("records"),
            (total_bytes / F.sum("records")).alias("mean_record_bytes"),
        )
        .withColumn(
            "rows_per_chunk",
            F.greatest(F.floor(budget / F.col("mean_record_bytes")), F.lit(1)),
        )
        .withColumn("chunks", ceil_div("records", F.col("rows_per_chunk")))
    )
