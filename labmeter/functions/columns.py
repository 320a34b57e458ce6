"""Helpers for column arguments and null-safe conditions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false, so that it is safe to negate or to return."""
    return condition.eqNullSafe(True)
