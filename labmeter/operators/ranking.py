"""Per-key deduplication and top-N ranking."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike
from labmeter.session import shuffle_partitions

_MERGE_FAN_IN = 16


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null is treated as a regular key.

    Spark applies the window group limit both before and after the shuffle, so a key with many
    versions shuffles only one row per task.
    """
    version_window = Window.partitionBy(*keys).orderBy(F.desc(version))
    return (
        df.withColumn("_age", F.row_number().over(version_window))
        .where("_age = 1")
        .drop("_age")
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    limit: int,
    copies: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows for each key, with their 1-based rank in the ``position`` column.

    Each key's rows are first ranked within hash buckets, one per shuffle partition. The top rows are then
    merged into progressively fewer buckets, so after the first round no task ranks more than a fixed
    multiple of ``limit``. If ``copies`` names a column, each row occupies that many positions.
    """
    row_hash = F.xxhash64(*df.columns)
    num_buckets = shuffle_partitions(df.sparkSession)
    while num_buckets > 1:
        df = _rank_and_limit(
            df, [*keys, F.pmod(row_hash, F.lit(num_buckets))], order, limit, copies
        )
        num_buckets = math.ceil(num_buckets / _MERGE_FAN_IN)
    return _rank_and_limit(df, keys, order, limit, copies)


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    order: Sequence[ColumnLike],
    limit: int,
    copies: str | None,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        F.sum(copies).over(window) - F.col(copies) + 1
        if copies
        else F.row_number().over(window)
    )
    return df.withColumn("position", position).where(F.col("position") <= limit)
