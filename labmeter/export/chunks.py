"""Write and read numbered CSV chunk files, each small enough to upload."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.export.packing import ByteLimit, ChunkingStrategy, RowLimit
from labmeter.functions.csv import EXACT_TIME, csv_record, record_bytes, write_options
from labmeter.functions.numbers import div
from labmeter.session import shuffle_partitions
from labmeter.sources.csv import read_written_csv
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import (
    create_local_df,
    materialize,
    new_scratch_path,
    write_and_reload,
)
from labmeter.storage.tables import create_empty_df
from labmeter.views.events import valid_sessions

# Default chunk size for audit log dumps. Pass a larger size for a large log to avoid many small files.
_SMALL_CHUNK_BYTES = 1_000_000
# Maximum CSV bytes written per task, unless a single file is larger. Sorting needs about twice as much memory.
_TASK_BYTES = 240_000_000


@dataclass(frozen=True)
class Chunks:
    """The result of a chunked write.

    Attributes:
        manifest: One row per file: ``series``, ``chunk``, ``path``, ``records``, ``record_bytes``, ``file_bytes``.
        records: The rows in the files, with their ``series`` and ``chunk``. Parsed lazily.
    """

    manifest: DataFrame
    records: DataFrame


def write_chunks(
    df: DataFrame,
    folder: str,
    strategy: ChunkingStrategy,
    time_format: str = EXACT_TIME,
    summaries: Sequence[Column] = (),
) -> Chunks:
    """Write ``df`` as one CSV file with a header per chunk, plus a manifest of record counts and sizes.

    The string column ``series`` is a partition column and is omitted from the CSV. Different series never share
    a file, and each numbers its chunks from 1. Files are written to ``<folder>/files/series=<s>/chunk=<n>/``
    and always contain at least one record. ``summaries`` are additional aggregates for the manifest.
    """
    spark = df.sparkSession
    files_path = f"{folder}/files"
    columns = df.drop("series").columns
    chunked_df = strategy.pack(df, csv_record(columns, time_format))
    counts_df = materialize(
        chunked_df.groupBy("series", "chunk").agg(
            F.sum("_copies").alias("records"), *summaries
        )
    )
    # Hashes do not compress, so recompute the sort keys after the shuffle instead of shuffling them.
    sort_keys = {f"_order{i}": key for i, key in enumerate(strategy.order(df.columns))}
    output_df = (
        _partition_for_write(chunked_df, counts_df, strategy.chunk_bytes)
        .withColumns(sort_keys)
        .withColumn(
            "_copy",
            F.explode(F.array_repeat(F.lit(True), F.col("_copies").cast("int"))),
        )
        .sortWithinPartitions("series", "chunk", *sort_keys)
        .select(*columns, "series", "chunk")
    )
    options = {**write_options(time_format), "header": True, "maxRecordsPerFile": 0}
    output_df.write.options(**options).partitionBy("series", "chunk").csv(files_path)

    header_bytes = len(",".join(columns).encode()) + 1
    sizes_df = _files(spark, folder).selectExpr(
        "series",
        "chunk",
        "path",
        f"length - {header_bytes} AS record_bytes",
        "length AS file_bytes",
    )
    manifest_df = write_and_reload(
        counts_df.join(sizes_df, ["series", "chunk"], "left"), f"{folder}/manifest"
    )
    return Chunks(
        manifest_df, read_written_csv(spark, files_path, output_df.schema, time_format)
    )


def _partition_for_write(
    chunked_df: DataFrame, files_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Repartition so each task writes a contiguous range of files, small enough to sort without spilling.

    Task size is capped, so the task count scales with the data. Adjacent files hold similar rows, which compress well together.
    """
    spark = chunked_df.sparkSession
    files_per_series = dict(sorted(files_df.groupBy("series").count().collect()))
    total_files = sum(files_per_series.values())
    files_per_task = max(
        1,
        min(
            _TASK_BYTES // chunk_bytes,
            math.ceil(total_files / shuffle_partitions(spark)),
        ),
    )
    series_offsets = zip(
        files_per_series, accumulate(files_per_series.values(), initial=0)
    )
    with_offsets_df = chunked_df.join(
        F.broadcast(
            create_local_df(spark, series_offsets, "series string, _first bigint")
        ),
        "series",
    )
    partition_id = div(F.col("_first") + F.col("chunk") - 1, files_per_task).cast("int")
    return with_offsets_df.repartitionById(
        max(1, math.ceil(total_files / files_per_task)), partition_id
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``records`` count of each ``series`` and ``chunk`` written to ``folder``."""
    counts_df = spark.read.schema(
        "series string, chunk bigint, records bigint"
    ).parquet(f"{folder}/manifest")
    return counts_df.withColumn("folder", F.lit(folder))


def read_payloads(spark: SparkSession, folder: str, series: Sequence[str]) -> DataFrame:
    """Read each file of the given series as a binary ``payload``. Files of other series are not opened."""
    files_df = _files(spark, folder).where(F.col("series").isin(*series))
    return files_df.select(
        F.lit(folder).alias("folder"),
        "series",
        "chunk",
        F.col("content").alias("payload"),
    )


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per chunk file. Files are only listed, not read, unless ``content`` is selected."""
    files_df = spark.read.load(f"{folder}/files", "binaryFile")
    if "chunk" not in files_df.columns:
        return create_empty_df(
            spark,
            "series string, chunk bigint, path string, length bigint, content binary",
        )
    return files_df.withColumns(
        {"series": F.col("series").cast("string"), "chunk": F.col("chunk").cast("long")}
    )


def chunk_by_bytes(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    max_bytes: int = _SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Write the full audit log in byte-limited chunks, and return each record's CSV text, size and chunk."""
    events_df = Lab.open(spark, source).device_events.drop("received_at")
    folder = folder or new_scratch_path(spark, "chunks")
    chunks = write_chunks(
        events_df.withColumn("series", F.lit("device_events")),
        folder,
        ByteLimit(max_bytes),
    )
    csv_records_df = chunks.records.select(
        "chunk", csv_record(events_df.columns).alias("record")
    )
    return csv_records_df.withColumn("record_bytes", record_bytes("record"))


def chunk_by_rows(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    budget_bytes: int = _SMALL_CHUNK_BYTES,
) -> DataFrame:
    """Write each tenant's sessions in time-ordered, row-limited chunks, and return per-file statistics."""
    sessions_df = valid_sessions(Lab.open(spark, source).device_events)
    chunks = write_chunks(
        sessions_df.withColumn(
            "series", F.concat(F.lit("sessions_"), F.url_encode("fqdn"))
        ),
        folder or new_scratch_path(spark, "chunks"),
        RowLimit(budget_bytes),
        summaries=[
            F.min("fqdn").alias("fqdn"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        ],
    )
    return chunks.manifest.select(
        "fqdn", "chunk", "records", "first_time", "last_time", "file_bytes"
    )
