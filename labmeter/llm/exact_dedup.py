"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer content
id. Adjacent ids are then paired and assigned ids in the same way, level by level, until a single id
represents the whole text (Karp, Miller and Rosenberg, STOC 1972). Two texts get the same identity if and
only if their bytes are equal: ids are assigned by comparing content, so they cannot collide.

The text is shuffled only once. Each later level shuffles two integers per pair, with half as many pairs
as the previous level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmeter.llm.batches import limit_batch_bytes
from labmeter.llm.documents import document_key, select_documents_by_key, text_or_empty
from labmeter.operators.joins import salted_join
from labmeter.storage.scratch import materialize

BLOCK_BYTES = 4096

# A content id is the partition id followed by this many bits for the content's dense rank in that partition.
_RANK_BITS = 40
_NO_PARTNER = -1


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group rows with identical text and report, for each row, which document to keep.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size`` (its row count), ``kept`` and
    ``text_sha256``. The digest is provided for downstream use and is not used in the comparison.

    Null text is treated as an empty string, and a null id sorts before all others. Repeated rows of a
    document each count towards ``group_size`` and get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    return _find_duplicate_groups(docs, id_col, text_col, block_bytes).drop("document")


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per distinct text, the one with the largest id, preserving all columns of ``docs``."""
    return select_documents_by_key(
        docs,
        _find_duplicate_groups(docs, id_col, text_col, block_bytes).where("kept"),
        id_col,
        text_col,
    )


def _find_duplicate_groups(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    content_ids_df = _compute_content_ids(
        _split_into_blocks(docs, id_col, text_col, block_bytes)
    )
    groups_df = content_ids_df.groupBy("identity").agg(
        F.max("document.doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    return (
        salted_join(content_ids_df, groups_df, ["identity"], spread_by=["document"])
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
        .select(
            "document",
            "document.doc_id",
            "keep_id",
            "group_size",
            F.col("document.doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def _split_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> DataFrame:
    """Split each text into blocks, with the digest and row count on the first. Empty text yields one empty block."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    texts_df = docs.select(
        document_key(id_col, text_col),
        text_or_empty(text_col).cast("binary").alias("bytes"),
    )
    last_index = F.floor(
        F.greatest(F.octet_length("bytes") - 1, F.lit(0)) / block_bytes
    ).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), last_index),
        lambda index: F.substring("bytes", index * block_bytes + 1, block_bytes),
    )
    return texts_df.select(
        "document",
        last_index.alias("last"),
        F.sha2("bytes", 256).alias("text_sha256"),
        F.lit(1).cast("long").alias("rows"),
        F.posexplode(blocks).alias("position", "content"),
    ).withColumns(
        {
            name: F.when(F.col("position") == 0, F.col(name))
            for name in ("text_sha256", "rows")
        }
    )


def _compute_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Reduce each document to one row whose ``identity`` holds its final level and content id."""
    completed_dfs = []
    for level in count():
        content_ids_df = _assign_content_ids(blocks_df)
        identity = F.struct(F.lit(level).alias("level"), "name").alias("identity")
        completed_dfs.append(
            content_ids_df.where("last = 0").select(
                "document", identity, "text_sha256", "rows"
            )
        )
        pending_df = content_ids_df.where("last > 0")
        if pending_df.select("last").isEmpty():
            return materialize(reduce(DataFrame.union, completed_dfs))
        blocks_df = _pair_adjacent_ids(pending_df)


def _pair_adjacent_ids(content_ids_df: DataFrame) -> DataFrame:
    """Combine each pair of adjacent content ids into one block for the next level."""
    left_id, right_id = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    parent_cols = [F.shiftright(name, 1).alias(name) for name in ("position", "last")]
    return content_ids_df.groupBy("document", *parent_cols).agg(
        F.max("text_sha256").alias("text_sha256"),
        F.sum("rows").alias("rows"),
        F.concat_ws(" ", left_id, F.coalesce(right_id, F.lit(_NO_PARTNER)))
        .cast("binary")
        .alias("content"),
    )


def _assign_content_ids(blocks_df: DataFrame) -> DataFrame:
    """Replace ``content`` with an integer id, ``name``, that rows share if and only if their content is equal.

    Rows are sorted by content hash and then by content, which keeps the range bounds small and resolves
    most comparisons on the hash alone. To avoid skew, the partition key also includes the document, which
    spreads a very common block across adjacent partitions. Its per-partition ids are then merged into one.
    """
    sorted_df = (
        blocks_df.withColumn("order", F.xxhash64("content"))
        .repartitionByRange("order", F.xxhash64("document", "position"))
        .sortWithinPartitions("order", "content")
    )
    passthrough_schema = blocks_df.drop("content").schema
    output_schema = (
        StructType([*passthrough_schema])
        .add("name", "long")
        .add("border_content", "binary")
    )
    local_ids_df = materialize(
        sorted_df.mapInArrow(_assign_partition_ids, output_schema)
    )
    boundary_df = local_ids_df.where("border_content IS NOT NULL")
    id_mapping_df = boundary_df.select(
        "name", F.min("name").over(Window.partitionBy("border_content")).alias("shared")
    )
    # Each partition has two boundary values, so the broadcast size does not grow with the row count.
    return (
        local_ids_df.where("border_content IS NULL")
        .join(F.broadcast(id_mapping_df), "name", "left")
        .select(*passthrough_schema.names, F.coalesce("shared", "name").alias("name"))
    )


def _assign_partition_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal content, then emit an extra row for each run that may span partitions."""
    last_id = TaskContext.get().partitionId() << _RANK_BITS
    prev_content, boundary_runs = None, None
    for batch in filter(len, batches):
        content = batch["content"]
        is_run_start = np.empty(len(batch), dtype=bool)
        is_run_start[0] = content[0].as_py() != prev_content
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1])
        content_ids = last_id + np.cumsum(is_run_start)
        last_id = content_ids[-1]
        prev_content = content[-1].as_py()

        batch = batch.append_column("name", pa.array(content_ids))
        runs = _get_boundary_runs(batch.filter(is_run_start))
        boundary_runs = (
            runs
            if boundary_runs is None
            else _get_boundary_runs(pa.concat_batches([boundary_runs, runs]))
        )
        yield _drop_content(batch, pa.nulls(len(batch), pa.binary()))
    if boundary_runs is not None:
        yield _drop_content(boundary_runs, boundary_runs["content"])


def _get_boundary_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    hashes = runs["order"].to_numpy()
    return runs.filter((hashes == hashes[:1]) | (hashes == hashes[-1:]))


def _drop_content(batch: pa.RecordBatch, border_content: pa.Array) -> pa.RecordBatch:
    return batch.drop_columns(["content", "order"]).append_column(
        "border_content", border_content
    )
