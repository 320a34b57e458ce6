"""Assign records to chunks without processing all records in a single task.

A running sum of weights gives each record a start offset within its series. Dividing that offset by the
chunk capacity (``_stretch``) gives its chunk. Assignment is deterministic regardless of input
partitioning, so a retried chunk has the same content. Series, one per tenant, are sized once, and the
running sum is computed only for those that need multiple chunks.

The running sum operates on sort keys rather than full records. It yields one upper boundary key per chunk,
as in range partitioning, and each record looks up its chunk in those boundaries without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.clock import to_epoch_micros
from labmeter.functions.csv import record_bytes
from labmeter.functions.numbers import ceil_div, default_zero, div
from labmeter.operators.running import with_running_aggregates, up_to
from labmeter.operators.slicing import Slicing, with_bucket_index
from labmeter.settings import ASSUMED_ROW_BYTES, CHUNK_BUDGET_BYTES, MAX_CHUNK_BYTES
from labmeter.storage.scratch import create_local_df, materialize

# Sort key for the records within a series.
_SORT_KEY = ["_position", "_hash", "_id"]
_POSITIONS = 2**62
_SPREAD = 2**10


class RecordTooLarge(ValueError):
    """Raised when a single record exceeds the chunk size limit."""


@dataclass(frozen=True)
class ByteLimit:
    """Chunking strategy that limits each chunk to ``max_bytes``, excluding the header.

    A series within the limit becomes a single chunk. A larger one uses at most twice the number of chunks
    its total size requires, and close to that minimum when records are small relative to the limit.
    """

    max_bytes: int = MAX_CHUNK_BYTES

    @property
    def chunk_bytes(self) -> int:
        """Expected size of a full chunk, in bytes."""
        return self.max_bytes

    def pack(self, df: DataFrame, record_text: Column) -> DataFrame:
        """Add each row's ``chunk`` within its ``series``, and ``_copies``, its occurrence count in that chunk."""
        staged_df = _stage_with_sort_keys(df, _bytes=record_bytes(record_text))
        series_stats = self._measure_series(staged_df).collect()
        if (
            max_record_bytes := max(
                (row["_longest"] for row in series_stats), default=0
            )
        ) > self.max_bytes:
            raise RecordTooLarge(
                f"a record of {max_record_bytes} bytes exceeds {self.max_bytes}"
            )

        # Large records sort first and, in a multi-chunk series, each take up a whole chunk.
        hash_position = F.pmod("_hash", F.lit(_POSITIONS))
        return _assign_chunks(
            staged_df.withColumn(
                "_position",
                F.when(self._is_large(), hash_position - _POSITIONS).otherwise(
                    hash_position
                ),
            ),
            {
                row["series"]: row["_stretch"]
                for row in series_stats
                if row["_is_split"]
            },
            F.when(self._is_large(), F.col("_stretch")).otherwise(F.col("_bytes")),
            lambda _: Slicing.even(df.sparkSession, "true", -_POSITIONS, _POSITIONS),
        )

    def order(self, columns: Sequence[str]) -> list[Column]:
        """Return the sort keys for records within a chunk, computed from the ``columns`` of the input to :meth:`pack`."""
        row_hash = F.xxhash64(*columns)
        return [F.pmod(row_hash, F.lit(_POSITIONS)), row_hash]

    def _is_large(self) -> Column:
        return F.col("_bytes") * 2 > self.max_bytes

    def _measure_series(self, df: DataFrame) -> DataFrame:
        """Compute size statistics per series. Chunk capacity is the limit minus headroom for a final non-large record."""
        is_split = F.sum("_bytes") > self.max_bytes
        headroom = F.when(
            is_split, F.max(F.when(~self._is_large(), F.col("_bytes") - 1))
        )
        return df.groupBy("series").agg(
            is_split.alias("_is_split"),
            (self.max_bytes - default_zero(headroom)).alias("_stretch"),
            F.max("_bytes").alias("_longest"),
        )


@dataclass(frozen=True)
class RowLimit:
    """Chunking strategy that orders by ``time`` and derives a fixed row count per chunk from an assumed row size.

    Every chunk except the last in a series is full. Rows longer than assumed can make a file exceed the budget.
    """

    budget_bytes: int = CHUNK_BUDGET_BYTES
    row_bytes: int = ASSUMED_ROW_BYTES
    time: str = "event_time"

    def __post_init__(self):
        if self.rows_per_chunk < 1:
            raise ValueError(
                f"{self.budget_bytes} bytes leave no room for a row of {self.row_bytes}"
            )

    @property
    def chunk_bytes(self) -> int:
        """Expected size of a full chunk, in bytes."""
        return self.budget_bytes

    @property
    def rows_per_chunk(self) -> int:
        """Number of rows that fit in the budget, reserving one line for the header and one as a safety margin."""
        return round(self.budget_bytes / self.row_bytes) - 2

    def pack(self, df: DataFrame, record_text: Column) -> DataFrame:
        """Assign chunks like :meth:`ByteLimit.pack`, but by row count. ``record_text`` is unused."""
        staged_df = _stage_with_sort_keys(df).withColumn(
            "_position", self._position(F.col("_hash"))
        )
        multi_chunk_series = (
            staged_df.groupBy("series")
            .count()
            .where(F.col("count") > self.rows_per_chunk)
            .collect()
        )
        capacities = {row["series"]: self.rows_per_chunk for row in multi_chunk_series}
        return _assign_chunks(
            staged_df,
            capacities,
            F.lit(1),
            lambda multi_chunk_df: Slicing.measure(
                multi_chunk_df, ["series"], "_position"
            ),
        )

    def order(self, columns: Sequence[str]) -> list[Column]:
        """Return sort keys like :meth:`ByteLimit.order`, but ordering by time first."""
        row_hash = F.xxhash64(*columns)
        return [self._position(row_hash), row_hash]

    def _position(self, row_hash: Column) -> Column:
        """Return the timestamp salted with the row hash, so records in the same microsecond can span slices.

        Timestamps too far from the epoch to salt without bigint overflow keep their order but are not salted.
        """
        micros = default_zero(to_epoch_micros(self.time))
        limit = _POSITIONS // _SPREAD
        clamped = F.least(F.greatest(micros, F.lit(-limit)), F.lit(limit))
        return clamped * _SPREAD + F.when(
            F.abs(micros) < limit, F.pmod(row_hash, _SPREAD)
        ).otherwise(micros - clamped)


ChunkingStrategy = ByteLimit | RowLimit


def _stage_with_sort_keys(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Materialize ``df`` with a ``_hash`` for deterministic ordering and an ``_id`` as a tiebreaker."""
    sort_keys = {
        "_hash": F.xxhash64(*df.columns),
        "_id": F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(sort_keys | extra_columns))


def _assign_chunks(
    df: DataFrame,
    capacities: Mapping[str, int],
    weight: Column,
    build_slicing: Callable[[DataFrame], Slicing],
) -> DataFrame:
    """Split each series in ``capacities`` into chunks of that capacity. Any other series becomes a single chunk."""
    spark = df.sparkSession
    one = F.lit(1).cast("long")
    single_chunk_df = df.where(~F.col("series").isin(*capacities)).withColumns(
        {"chunk": one, "_copies": one}
    )
    if not capacities:
        return single_chunk_df
    multi_chunk_df = df.where(F.col("series").isin(*capacities))
    is_hot_key = Slicing.measure(multi_chunk_df, ["_hash"], "_hash").is_hot()
    regular_df = multi_chunk_df.where(~is_hot_key).withColumn("_copies", one)
    collapsed_df = _collapse_duplicates(multi_chunk_df.where(is_hot_key))

    capacities_df = create_local_df(
        spark, capacities.items(), "series string, _stretch bigint"
    )
    with_capacity_df = regular_df.unionByName(collapsed_df).join(
        F.broadcast(capacities_df), "series"
    )
    keys_df = with_capacity_df.select(
        "series", *_SORT_KEY, "_copies", "_stretch", weight.alias("_weight")
    )
    is_last = F.col("_end") >= F.col("chunk") * F.col("_stretch")
    assignments = (
        _number_chunks(keys_df, build_slicing(multi_chunk_df))
        .select(
            "series",
            *_SORT_KEY,
            "chunk",
            "_copies",
            is_last.alias("is_last"),
            is_hot_key.alias("is_folded"),
        )
        .where("is_last OR is_folded")
        .collect()
    )
    boundary_keys = [
        tuple(row[name] for name in ["series", *_SORT_KEY])
        for row in assignments
        if row.is_last
    ]
    copies_per_chunk = [
        (row["_id"], row["chunk"], row["_copies"])
        for row in assignments
        if row.is_folded
    ]
    assigned_duplicates_df = collapsed_df.drop("_copies").join(
        create_local_df(
            spark, copies_per_chunk, "_id bigint, chunk bigint, _copies bigint"
        ),
        "_id",
    )
    return single_chunk_df.unionByName(
        _assign_chunks_by_boundaries(regular_df, boundary_keys)
    ).unionByName(assigned_duplicates_df)


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse identical records into one row with a ``_copies`` count, so they do not overload a single task."""
    return df.groupBy(df.drop("_id").columns).agg(
        F.min("_id").alias("_id"), F.count("*").alias("_copies")
    )


def _assign_chunks_by_boundaries(
    df: DataFrame, boundary_keys: Iterable[tuple]
) -> DataFrame:
    """Add each record's ``chunk``, given the series and sort key of the last record in each full chunk."""
    series_offsets, bounds = {}, []
    for series, *key in sorted(boundary_keys):
        # The series offset (the number of boundaries in earlier series) also serves as its numeric id.
        bounds.append((series_offsets.setdefault(series, len(bounds)), *key))
    offsets_df = create_local_df(
        df.sparkSession, series_offsets.items(), "series string, _earlier bigint"
    )
    bucketed_df = with_bucket_index(
        df.join(F.broadcast(offsets_df), "series"), ["_earlier", *_SORT_KEY], bounds
    )
    return bucketed_df.withColumn(
        "chunk", F.col("_below") - F.col("_earlier") + 1
    ).drop("_below", "_earlier")


def _number_chunks(df: DataFrame, slicing: Slicing) -> DataFrame:
    """Assign chunk numbers from 1. Collapsed duplicates that span multiple chunks produce one row per chunk."""
    copies, weight, capacity, offset = map(
        F.col, ("_copies", "_weight", "_stretch", "_offset")
    )
    aggregates = {"_end": up_to(F.sum, copies * weight)}
    cumulative_df = with_running_aggregates(
        df, ["series"], "_position", aggregates, slicing, ties=["_hash", "_id"]
    )
    chunk_indexes = F.sequence(
        div(offset, capacity), div(F.col("_end") - weight, capacity)
    )

    def count_copies_before(index: Column) -> Column:
        return F.least(
            copies, F.greatest(F.lit(0), ceil_div(index * capacity - offset, weight))
        )

    index = F.col("_index")
    return (
        cumulative_df.withColumn("_offset", F.col("_end") - copies * weight)
        .withColumn("_index", F.explode(chunk_indexes))
        .withColumns(
            {
                "chunk": index + 1,
                "_copies": count_copies_before(index + 1) - count_copies_before(index),
            }
        )
    )
