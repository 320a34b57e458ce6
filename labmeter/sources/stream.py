"""Streaming source for a directory of incoming Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labmeter.sources.schemas import TABLES, to_ddl


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``table`` with its declared schema, processing the oldest files first."""
    reader = spark.readStream.schema(to_ddl(TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
