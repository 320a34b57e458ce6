"""Approximate aggregations that use bounded-size sketches to avoid a full sort or an exact distinct set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of
from labmeter.session import shuffle_partitions
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.directory import devices
from labmeter.views.events import DEVICE_KEY, logins, distinct_sessions

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_PERCENTILES = (50, 90, 99)


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each tenant's distinct users per month and overall from materialized daily sketches."""
    return active_users_from_sketches(
        materialize(daily_user_sketches(Lab.open(spark, source).device_events))
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per tenant and day."""
    # Hash the usernames because sketches ignore the empty string, which is a valid login.
    sketch = F.hll_sketch_agg(F.xxhash64("username"), _SKETCH_BITS)
    return (
        logins(events)
        .groupBy("fqdn", day_of("event_time").alias("day"))
        .agg(sketch.alias("sketch"))
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into monthly and ``all`` estimates. A day may have several, e.g. from late data."""
    periods = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("fqdn", "period")
        .agg(
            F.count_distinct("day").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def approx_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate session duration percentiles per tenant and operating system. Count and maximum are exact."""
    lab = Lab.open(spark, source)
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = F.percentile_approx(
        "duration_in_millis", probabilities, _QUANTILE_ACCURACY
    )
    return (
        distinct_sessions(lab.device_events)
        .join(devices(lab).select(*DEVICE_KEY, "os"), DEVICE_KEY, "left")
        .groupBy("fqdn", "os")
        .agg(
            F.count("*").alias("sessions"),
            *[
                quantiles[index].alias(f"p{percentile}_millis")
                for index, percentile in enumerate(_PERCENTILES)
            ],
            F.max("duration_in_millis").alias("max_millis"),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find the users and devices that account for at least ``1 / one_in`` of the audit log rows.

    The first pass keeps a fixed number of counters per task and yields candidates with no false
    negatives. The number of counters bounds the candidate set, so the second pass can broadcast it and
    compute exact counts. Neither pass shuffles the log.
    """
    events = Lab.open(spark, source).device_events
    total_events = events.count()
    item_columns = {"user": F.lower("username"), "device": F.col("handset_id")}
    items = (
        events.withColumns(item_columns)
        .unpivot("fqdn", list(item_columns), "kind", "name")
        .dropna(subset="name")
    )

    # Each row yields two items, which halves the support threshold; halve it again as a safety margin.
    num_counters = 4 * one_in
    candidates = (
        items.select(F.struct("kind", "fqdn", "name").alias("item"))
        # A single task merges all counters, so the partition count must not grow with the number of files.
        .coalesce(shuffle_partitions(spark))
        .freqItems(["item"], 1 / num_counters)
        .select(F.inline("item_freqItems"))
    )
    return (
        items.join(F.broadcast(candidates), candidates.columns, "semi")
        .groupBy(candidates.columns)
        .agg(
            F.count("*").alias("events"),
            F.lit(total_events).cast("long").alias("total_events"),
        )
        .where(F.col("events") * one_in >= total_events)
    )
