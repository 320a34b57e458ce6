"""Detect hot keys that are too large for one task and compute range boundaries to split them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.session import shuffle_partitions

# Spark config key for the row count below which a key is not worth splitting.
HOT_KEY_ROWS = "spark.labmeter.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 1_000
_SLICES_PER_PARTITION = 8
_POSITIONS_PER_SLICE = 20
_MIN_BIGINT = -(2**63)


@dataclass(frozen=True)
class Slicing:
    """A hot-key predicate and the boundaries at which hot keys are range-partitioned into slices.

    It only affects how work is distributed across tasks. Every slicing gives the same results, so it can
    be estimated from the raw table and from a prefix of the key columns. The default splits nothing.

    Attributes:
        hot: A SQL predicate that is never null and is the same for all rows of a key.
        cuts: Start positions of the slices. A repeated value marks a hot position (see :meth:`is_crowded`),
            which gets its own slice, salted across one task per occurrence.
    """

    hot: str = "false"
    cuts: Sequence[int] = ()

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], position: ColumnLike
    ) -> Slicing:
        """Estimate a slicing from a sample, as Spark does for a sort. Triggers one scan of the given columns.

        The largest keys are marked hot, up to two per shuffle partition, so any other key fills less than
        half a partition or is below the threshold. Boundaries are quantiles, so they are denser in bursts.
        """
        spark = df.sparkSession
        hot_key_threshold = int(
            spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
        )
        sample_threshold = min(hot_key_threshold, _SAMPLED_ROWS_PER_HOT_KEY)
        key_hash = f"xxhash64({', '.join(keys)})"
        sample = df.sample(sample_threshold / hot_key_threshold, seed=0)
        sample = sample.select(
            F.expr(key_hash).alias("key"), as_column(position).alias("position")
        ).persist()
        try:
            candidate_keys = (
                sample.groupBy("key").count().where(F.col("count") >= sample_threshold)
            )
            hot_keys = candidate_keys.orderBy(F.desc("count")).take(
                2 * shuffle_partitions(spark)
            )
            if not hot_keys:
                return cls()
            in_clause = f"IN ({_to_sql_list(row.key for row in hot_keys)})"
            positions = sample.where(f"key {in_clause}").select("position").dropna()
            return cls(
                f"{key_hash} {in_clause}",
                _quantiles(positions, sum(row["count"] for row in hot_keys)),
            )
        finally:
            sample.unpersist()

    @classmethod
    def even(
        cls, spark: SparkSession, hot: str, lower_bound: int, upper_bound: int
    ) -> Slicing:
        """Create equal-width slices for uniformly distributed positions, such as hashes."""
        num_slices = _num_slices(spark)
        return cls(
            hot,
            [
                lower_bound + (upper_bound - lower_bound) * i // num_slices
                for i in range(1, num_slices)
            ],
        )

    def is_hot(self) -> Column:
        return F.expr(self.hot)

    def is_crowded(self, position: str) -> Column:
        hot_positions = self._crowded()
        return (
            self.is_hot() & F.expr(f"{position} IN ({_to_sql_list(hot_positions)})")
            if hot_positions
            else F.lit(False)
        )

    def _crowded(self) -> dict[int, int]:
        return {
            boundary: count
            for boundary, count in Counter(self.cuts).items()
            if count > 1
        }

    def with_slices(self, df: DataFrame, position: str) -> DataFrame:
        """Add ``_slice``, the row's slice index (0 unless its key is hot), and ``_ways``, its number of salts.

        Uses a binary search with one projection per step, which keeps it within generated code.
        Never filter on these columns: predicate pushdown would double the expression size at every step.
        """
        salt_counts = self._crowded()
        starts = sorted({*self.cuts, *(boundary + 1 for boundary in salt_counts)})
        df = df.withColumns(
            {"_slice": F.lit(0), "_sought": F.when(self.is_hot(), F.col(position))}
        )
        for power in reversed(range(len(starts).bit_length())):
            midpoints = _to_sql_array(starts[2**power - 1 :: 2 ** (power + 1)])
            in_upper_half = f"_sought >= get({midpoints}, _slice)"
            df = df.withColumn(
                "_slice", F.expr(f"2 * _slice + if({in_upper_half}, 1, 0)")
            )

        salt_count_sql = f"get({_to_sql_array(salt_counts.get(start, 1) for start in [None, *starts])}, _slice)"
        return df.withColumn(
            "_ways", F.expr(salt_count_sql if salt_counts else "1")
        ).drop("_sought")


def with_bucket_index(
    df: DataFrame, keys: Sequence[str], bounds: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Add ``_below``: the number of sorted ``bounds`` that are less than the row's bigint ``keys``.

    Uses a binary search like :meth:`Slicing.with_slices`, so never filter on its result either.
    Keys are encoded as order-preserving hex strings, so the bounds for each step form one constant array.
    """
    hex_keys = [
        F.lpad(F.hex(F.col(key).bitwiseXOR(_MIN_BIGINT)), 16, "0") for key in keys
    ]
    hex_bounds = [
        "".join(f"{part - _MIN_BIGINT:016X}" for part in bound) for bound in bounds
    ]
    df = df.withColumns({"_below": F.lit(0), "_sought": F.concat(*hex_keys)})
    for power in reversed(range(len(hex_bounds).bit_length())):
        midpoints = ",".join(hex_bounds[2**power - 1 :: 2 ** (power + 1)])
        in_upper_half = f"_sought > get(split('{midpoints}', ','), _below)"
        df = df.withColumn("_below", F.expr(f"2 * _below + if({in_upper_half}, 1, 0)"))
    return df.drop("_sought")


def _num_slices(spark: SparkSession) -> int:
    return _SLICES_PER_PARTITION * shuffle_partitions(spark)


def _quantiles(positions: DataFrame, row_count: int) -> list[int]:
    """Estimate boundaries for slices with equal row counts, sampling a fixed number of positions per slice."""
    num_slices = _num_slices(positions.sparkSession)
    fraction = min(1.0, _POSITIONS_PER_SLICE * num_slices / row_count)
    sorted_positions = sorted(
        row.position for row in positions.sample(fraction, seed=1).collect()
    )
    return sorted_positions[:: max(1, len(sorted_positions) // num_slices)]


def _to_sql_list(numbers: Iterable[int]) -> str:
    """Format numbers as a SQL list, which is sent to the JVM in one call regardless of its length."""
    return ", ".join(map(str, numbers))


def _to_sql_array(numbers: Iterable[int]) -> str:
    """Build a constant SQL array from one string literal, so that long arrays do not slow down planning."""
    return f"CAST(split('{_to_sql_list(numbers)}', ', ') AS array<bigint>)"
