"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labmeter.sources.schemas import TABLES
from labmeter.sql import with_subqueries


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the lab tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: Path | str, sql: str) -> list[tuple]:
    """Run ``sql``, which may reference the library's statements, and sort the rows like :func:`collect_sorted`."""
    return sort_rows(
        tuple(row.values())
        for row in run_sql(data_dir, with_subqueries(sql)).to_pylist()
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_matches_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    assert_same_table(df.toArrow(), run_sql(data_dir, with_subqueries(sql)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Floats use a tolerance, as summation order varies."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row
    for name in float_cols:
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, err_msg=name
        )
