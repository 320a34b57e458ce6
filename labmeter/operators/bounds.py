"""Convert a small table of per-key bounds into a filter that can be pushed down to the scan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike


def earliest_day_expr(df: DataFrame, key_col: str, date_col: ColumnLike) -> Column:
    """Build an expression that maps ``key_col`` to its earliest date in ``df``, or null if it has none.

    Unlike a join, this allows partition pruning per key. Every key is inlined as a literal, so use it
    for low-cardinality keys such as tenants, which the registry bounds, and not for users or devices.
    """
    return day_lookup_expr(collect_earliest_days(df, key_col, date_col), key_col)


def collect_earliest_days(
    df: DataFrame, key_col: str, date_col: ColumnLike
) -> dict[str, date]:
    return dict(
        df.groupBy(key_col).agg(F.min(date_col).alias("day")).dropna().collect()
    )


def day_lookup_expr(day_by_key: Mapping[str, date], key_col: str) -> Column:
    keys_by_day = defaultdict(list)
    for key, first_day in day_by_key.items():
        keys_by_day[first_day].append(key)
    when_exprs = [
        F.when(F.col(key_col).isin(keys), first_day)
        for first_day, keys in keys_by_day.items()
    ]
    return F.coalesce(*when_exprs, F.lit(None).cast("date"))
