"""Vectorized character n-gram extraction and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from labmeter.llm.batches import lengths_to_offsets

_WINDOW_CHARS = 1 << 18
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CharacterWindow(NamedTuple):
    """A window over concatenated texts, with text indices in ``rows`` and characters per text in ``counts``.

    ``codes`` holds the window's code points, prefixed with the preceding context.
    """

    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def total_by_row(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values for each text in the window."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=0)


def iter_character_windows(
    texts: Sequence[str], history: int
) -> Iterator[CharacterWindow]:
    """Yield fixed-size windows over the concatenated texts, each of which must be non-empty.

    A long text spans multiple windows, so per-window arrays stay small regardless of text length.
    """
    offsets = lengths_to_offsets([len(text) for text in texts])
    padded_text = " " * history + "".join(texts)
    for start in range(0, offsets[-1], _WINDOW_CHARS):
        end = min(start + _WINDOW_CHARS, offsets[-1])
        code_points = np.frombuffer(
            padded_text[start : end + history].encode("utf-32-le"), dtype="<u4"
        )
        first_row, last_row = (
            np.searchsorted(offsets, [start, end - 1], side="right") - 1
        )
        counts = np.diff(offsets[first_row : last_row + 2].clip(start, end))
        yield CharacterWindow(code_points, np.arange(first_row, last_row + 1), counts)


def ngram_columns(code_points: np.ndarray, order: int) -> list[np.ndarray]:
    """Return all n-grams of length ``order`` in ``code_points``, as one array per character position."""
    return [
        code_points[shift : len(code_points) - order + 1 + shift]
        for shift in range(order)
    ]


def suffix_hashes(columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of the n-gram suffixes of length 1, 2, and so on. The high bits are best mixed."""
    hashes = np.uint64(1)
    for column in reversed(columns):
        hashes = ((hashes ^ (hashes >> 29)) + column) * _MULTIPLIER
        yield hashes
