"""Skew-resistant running aggregates, and the range and as-of lookups built on them.

A window partitioned by device would send every row of the busiest device to one task. Instead, the rows
of a hot key are range-partitioned into slices by position. Each slice is pre-aggregated, a window over
the partial aggregates computes each slice's offset (the contribution of the other slices), and the offset
is added to the slice as one extra row. Other keys are a single slice and cost no more than a plain window.

Range partitioning cannot split rows with the same position. These rows all get the same result, so for a
hot position the full result is stored in the offset row, and the rows are salted with one copy per salt.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike, as_column
from labmeter.operators.slicing import Slicing

AggregateFunction = Callable[[ColumnLike], Column]
TieBreakers = Sequence[str] | None


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a key that precede or follow the current position.

    ``combine`` is also used to merge partial aggregates, so it must be ``F.sum``, ``F.min`` or ``F.max``.
    The result is null if the window frame has no non-null value.
    """

    combine: AggregateFunction
    value: ColumnLike
    looks_back: bool
    inclusive: bool

    def over(
        self, column: str, keys: Sequence[str], position: str, ties: TieBreakers = None
    ) -> Column:
        """Return the aggregate of ``column`` as a window expression, with nulls first in either direction."""
        sort_order = F.asc_nulls_first if self.looks_back else F.desc_nulls_first
        window = Window.partitionBy(*keys).orderBy(
            *map(sort_order, [position, *(ties or ())])
        )
        frame_between = window.rangeBetween if ties is None else window.rowsBetween
        return self.combine(column).over(
            frame_between(Window.unboundedPreceding, 0 if self.inclusive else -1)
        )


def before(combine: AggregateFunction, value: ColumnLike) -> RunningAggregate:
    """Aggregate the rows strictly before the current position."""
    return RunningAggregate(combine, value, looks_back=True, inclusive=False)


def up_to(combine: AggregateFunction, value: ColumnLike) -> RunningAggregate:
    """Aggregate the rows at or before the current position."""
    return RunningAggregate(combine, value, looks_back=True, inclusive=True)


def onward(combine: AggregateFunction, value: ColumnLike) -> RunningAggregate:
    """Aggregate the rows at or after the current position."""
    return RunningAggregate(combine, value, looks_back=False, inclusive=True)


def after(combine: AggregateFunction, value: ColumnLike) -> RunningAggregate:
    """Aggregate the rows strictly after the current position."""
    return RunningAggregate(combine, value, looks_back=False, inclusive=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    slicing: Slicing,
    ties: TieBreakers = None,
) -> DataFrame:
    """Add one column per running aggregate.

    Args:
        keys: Columns to partition by. Null is treated as a regular key.
        position: The bigint column to order by. Rows with a null position are dropped.
        slicing: How hot keys are split. Its condition must be the same for all rows of a key.
        ties: Tie-breaker columns, or an empty list if positions are unique. If given, rows are
            aggregated one at a time. By default, rows with the same position are aggregated together.
    """
    values = {
        name: as_column(aggregate.value) for name, aggregate in aggregates.items()
    }
    with_values = df.withColumns({**values, "_wanted": F.lit(True)})
    return _scan(with_values, keys, position, aggregates, slicing, ties)


def look_up(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slicing: Slicing,
) -> DataFrame:
    """Add the running aggregates of ``points`` to each probe row, as of that row's position.

    Both sides store their position in the ``at`` column. With ``F.min`` or ``F.max`` of a struct whose
    first field is ``at``, this is an as-of join. The cost is linear, as probes are never paired with points.
    """
    values = points.select(
        *keys,
        "at",
        *[
            as_column(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        ],
    )
    combined = probes.withColumn("_wanted", F.lit(True)).unionByName(
        values, allowMissingColumns=True
    )
    return _scan(combined, keys, "at", aggregates, slicing)


def with_aggregates_at_bounds(
    slots: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    slicing: Slicing,
) -> DataFrame:
    """Add the running aggregates of ``points`` at the ``start`` and ``end`` of each distinct slot.

    An aggregate ``x`` is returned as ``x_at_start`` and ``x_at_end``. For a running sum, their
    difference gives the total within the slot without a range join.
    """
    endpoints = slots.select(
        "*", F.posexplode(F.array("start", "end")).alias("_side", "at")
    )
    sides = {"start": F.col("_side") == 0, "end": F.col("_side") == 1}
    return (
        look_up(endpoints, points, keys, aggregates, slicing)
        .groupBy(*slots.columns)
        .agg(
            *[
                F.max(F.when(is_side, F.col(name))).alias(f"{name}_at_{side}")
                for name in aggregates
                for side, is_side in sides.items()
            ]
        )
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    slicing: Slicing,
    ties: TieBreakers = None,
) -> DataFrame:
    """Replace each aggregate's input column with its running result, and keep the rows flagged ``_wanted``."""
    df, partition_cols = df.where(F.isnotnull(position)), keys
    if slicing.cuts:
        is_hot_position = slicing.is_crowded(position) if ties is None else F.lit(False)
        salt = F.when(
            is_hot_position, F.pmod(F.xxhash64(*df.columns), "_ways")
        ).otherwise(0)
        sliced = (
            slicing.with_slices(df, position).withColumn("_salt", salt).drop("_ways")
        )
        offsets = _compute_slice_offsets(
            sliced.where(slicing.is_hot()), keys, aggregates, is_hot_position
        )
        # Values at hot positions are already included in the offsets, so null them to avoid double counting.
        data_rows = sliced.where(~is_hot_position | F.col("_wanted")).withColumns(
            {name: F.when(~is_hot_position, F.col(name)) for name in aggregates}
        )
        df, partition_cols = data_rows.unionByName(offsets, allowMissingColumns=True), [
            *keys,
            "_slice",
            "_salt",
        ]

    results = {
        name: aggregate.over(name, partition_cols, position, ties)
        for name, aggregate in aggregates.items()
    }
    return df.withColumns(results).where("_wanted").drop("_wanted", "_slice", "_salt")


def _compute_slice_offsets(
    hot_rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    is_hot_position: Column,
) -> DataFrame:
    """Return one offset row per key, slice and salt. Its position will be null, so it sorts first."""
    partial_aggregates = hot_rows.groupBy(
        *keys, "_slice", "_salt", is_hot_position.alias("_crowded")
    ).agg(
        *[aggregate.combine(name).alias(name) for name, aggregate in aggregates.items()]
    )
    offsets = {}
    for name, aggregate in aggregates.items():
        full_result = aggregate.over(name, keys, "_slice")
        exclusive_result = replace(aggregate, inclusive=False).over(
            name, keys, "_slice"
        )
        offsets[name] = F.when(F.col("_crowded"), full_result).otherwise(
            exclusive_result
        )
    return partial_aggregates.withColumns(offsets).drop("_crowded")
