"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.sql import load_statement
from labmeter.storage.scratch import create_local_df

# Column names that the operators use internally.
CLASHING_COLUMNS = [
    *(
        "document",
        "row",
        "name",
        "order",
        "position",
        "content",
        "repeat",
        "precedence",
        "fingerprint",
    ),
    *(
        "score",
        "label",
        "draw",
        "origin",
        "size",
        "target",
        "threshold",
        "passes",
        "spans",
        "seed",
        "shard",
    ),
    *("key", "vector", "id", "spare", "payload", "date", "file", "_salt"),
]

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def random_text(
    seed: object, num_words: int = 60, syllables: str = "ka ro mi te su na lo ve di pu"
) -> str:
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


LONG_TEXT = random_text("long", 60_000)

# Covers nulls, empty and long texts, ties, a duplicate row, and duplicate or boundary-value ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One two"),
    (4, "One two"),
    (5, "One two"),
    (5, "same id, other text"),
    (None, "without an id"),
    (None, "One two"),
    (6, "Émile's 品川 😀 é ▁marker\x00  nbsp\r\n<|endoftext|>"),
    (2**63 - 1, LONG_TEXT),
    (-(2**63), LONG_TEXT + " more"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit(f"extra {name}").alias(name) for name in CLASHING_COLUMNS],
        F.lit(1).alias("a.b"),
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text, ...)`` rows, with extra columns to test operators for name collisions."""
    return with_clashing_columns(
        create_local_df(spark, rows, f"doc_id long, text string{extra_ddl}")
    )


def run_statement(data_dir: Path, name: str, table: str) -> pa.Table:
    """Run one of the package's SQL statements in DuckDB against a table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table()
