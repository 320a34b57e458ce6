"""Helpers for processing Arrow batches and NumPy arrays in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a limit.

    Spark's default suits narrow rows. Text batches are copied several times off-heap, and both the
    JVM and the Python worker retain their peak buffer allocations.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def as_byte_array(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of non-null string or binary values."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[strings.offset :]
    return np.frombuffer(data_buffer or b"", dtype=np.uint8)[
        offsets[0] : offsets[len(strings)]
    ]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into slices of about ``target_bytes`` bytes to bound a task's memory usage.

    Individual texts are never split, so a slice can exceed the target by at most the size of its last text.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    slice_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches by the integer column ``key_col``. The input must be sorted by that column."""
    sub_batches = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch[key_col].to_numpy()).tolist(), len(batch)]
        )
    )
    return groupby(sub_batches, key=lambda sub_batch: sub_batch[key_col][0].as_py())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
