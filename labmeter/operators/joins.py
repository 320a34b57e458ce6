"""Joins that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.session import shuffle_partitions


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its keys and is not reshuffled, so a rebalance hint forces one.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``semi`` or ``anti`` join using null-safe equality on the join keys."""
    other_df = other_df.select(*[F.col(key).alias(f"_{key}") for key in keys])
    return df.join(
        other_df, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table of any size, salting every key regardless of session settings.

    The salt is a hash of ``spread_by`` modulo the shuffle partition count. A lookup row is replicated
    only for the salts that occur with its key, so rare keys need a single copy. ``df`` is read twice.
    """
    num_salts = shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast a file-backed ``lookup_df`` if it fits the broadcast threshold; otherwise use a salted join."""
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_in_bytes = int(
        str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if size_in_bytes <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, spread_by, how)
