"""Shared report formatting: an optional per-tenant row limit and comma removal from string columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from labmeter.functions.columns import ColumnLike
from labmeter.functions.text import remove_commas
from labmeter.operators.ranking import top_n_per_key
from labmeter.settings import Settings


def limit_per_tenant(
    df: DataFrame,
    order: Sequence[ColumnLike],
    settings: Settings,
    copies: str | None = None,
) -> DataFrame:
    """Return each tenant's first ``settings.report_limit`` rows, or all rows if no limit is set."""
    if settings.report_limit is None:
        return df
    return top_n_per_key(df, ["fqdn"], order, settings.report_limit, copies).drop(
        "position"
    )


def strip_commas(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Remove commas from all string columns except ``fqdn`` and those in ``keep``."""
    columns_to_clean = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and name not in {"fqdn", *keep}
    ]
    return df.withColumns({name: remove_commas(name) for name in columns_to_clean})
