"""A linear classifier over averaged subword embeddings (Joulin et al., EACL 2017), in NumPy.

Each text is represented as a bag of its words' character n-grams, so an out-of-vocabulary misspelling
or inflection still shares most of its embeddings with the word seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from labmeter.llm.batches import find_run_starts
from labmeter.llm.characters import (
    CharacterWindow,
    iter_character_windows,
    ngram_columns,
    suffix_hashes,
)

BUCKET_BITS = 22
SHORTEST_GRAM, LONGEST_GRAM = 3, 6

# Sentinel bucket for positions without an n-gram; it never has an embedding.
_NO_NGRAM = 1 << BUCKET_BITS
_BOUNDARY = ord(" ")
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}\p{So}]"
_BATCH_EXAMPLES = 128


class SubwordBags(NamedTuple):
    """Bags of n-grams in CSR format: the ``features`` of text ``i`` start at ``offsets[i]``, and ``shares``
    holds each feature's relative frequency among all of the text's n-grams."""

    offsets: np.ndarray
    features: np.ndarray
    shares: np.ndarray

    def slice(self, start: int, end: int) -> SubwordBags:
        offsets = self.offsets[start : end + 1]
        entries = slice(offsets[0], offsets[-1])
        return SubwordBags(
            offsets - offsets[0], self.features[entries], self.shares[entries]
        )

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


@dataclass(frozen=True)
class SubwordModel:
    """Binary softmax classifier over mean-pooled ``embeddings``, with one row per hash bucket in ``buckets``.

    N-grams in other buckets have a zero embedding but still count towards the mean.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text. Texts must be non-null.

        Projecting the embeddings before averaging gives the same logits using only one scalar per n-gram.
        """
        bucket_margins = np.zeros(_NO_NGRAM + 1)
        bucket_margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        margin_sums = np.zeros(len(texts))
        ngram_counts = np.zeros(len(texts))
        for window, buckets in _iter_ngram_buckets(texts):
            margin_sums[window.rows] += window.total_by_row(
                bucket_margins.take(buckets)
            )
            ngram_counts[window.rows] += window.total_by_row(
                (buckets != _NO_NGRAM).astype(np.int32)
            )
        margin = (
            margin_sums / np.maximum(ngram_counts, 1) + self.biases[1] - self.biases[0]
        )
        return (1 + np.tanh(margin / 2)) / 2


def subword_bags(texts: pa.Array) -> SubwordBags:
    """Build bags of n-grams for one or more non-null texts, using hash buckets as features."""
    partial_counts = [
        np.unique(
            (np.repeat(window.rows << BUCKET_BITS, window.counts) | buckets)[
                buckets != _NO_NGRAM
            ],
            return_counts=True,
        )
        for window, buckets in _iter_ngram_buckets(texts)
    ]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    keys = keys[order[starts]]
    counts = np.add.reduceat(counts[order], starts)
    rows = keys >> BUCKET_BITS
    frequencies = counts / np.bincount(rows, counts)[rows]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SubwordBags(
        offsets, (keys % _NO_NGRAM).astype(np.int32), frequencies.astype(np.float32)
    )


def fit(
    bags: SubwordBags,
    labels: np.ndarray,
    buckets: np.ndarray,
    scales: np.ndarray,
    dimension: int,
    steps: int,
    learning_rate: float,
) -> SubwordModel:
    """Jointly train the embeddings and softmax layer by mini-batch gradient descent on cross-entropy loss.

    The features of ``bags`` are indices into ``buckets``. Each embedding is a learned vector multiplied by
    its entry in ``scales``, so features with stronger evidence train faster. Without this scaling, the model
    overfits the rare n-grams of a small sample before it learns the discriminative ones.
    """
    rng = np.random.default_rng(0)
    batches = [
        (
            bags.slice(start, start + _BATCH_EXAMPLES),
            labels[start : start + _BATCH_EXAMPLES],
        )
        for start in range(0, len(labels), _BATCH_EXAMPLES)
    ]
    sum_squares = sum(
        np.sum((batch.shares * scales[batch.features]) ** 2) for batch, _ in batches
    )
    scales = scales / np.sqrt(sum_squares / len(labels)) if sum_squares else scales
    vectors = np.zeros((len(buckets), dimension))
    weights = rng.normal(0, dimension**-0.5, (dimension, 2))
    biases = np.log(np.bincount(labels, minlength=2) + [1, 0.1])
    optimizers = [_Adam(parameters) for parameters in (vectors, weights, biases)]

    for step, (batch, targets) in enumerate(islice(cycle(batches), steps)):
        rows = batch.rows()
        inputs = batch.shares * scales[batch.features]
        hidden = _scatter_add(rows, inputs, vectors[batch.features], len(targets))
        grad_logits = (
            _softmax(hidden @ weights + biases) - np.eye(2)[targets]
        ) / _BATCH_EXAMPLES
        grad_vectors = _scatter_add(
            batch.features, inputs, (grad_logits @ weights.T)[rows], len(buckets)
        )
        for optimizer, gradient in zip(
            optimizers, (grad_vectors, hidden.T @ grad_logits, grad_logits.sum(axis=0))
        ):
            optimizer.step(gradient, learning_rate * (1 - step / steps))
    return SubwordModel(buckets, vectors * scales[:, None], weights, biases)


class _Adam:
    """Adam variant with one adaptive step size per array, which preserves relative gradient magnitudes."""

    def __init__(self, parameters: np.ndarray):
        self.parameters = parameters
        self.momentum = 0.0
        self.energy = 0.0
        self.steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.steps += 1
        self.momentum = 0.9 * self.momentum + 0.1 * gradient
        self.energy = 0.99 * self.energy + 0.01 * np.sum(gradient**2)
        self.parameters -= (
            learning_rate
            * self.momentum
            / (np.sqrt(self.energy / (1 - 0.99**self.steps)) + 1e-4)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _scatter_add(
    indices: np.ndarray, weights: np.ndarray, vectors: np.ndarray, size: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, weights * column, size) for column in vectors.T], axis=1
    )


def _iter_ngram_buckets(
    texts: pa.Array,
) -> Iterator[tuple[CharacterWindow, np.ndarray]]:
    """For each window and n-gram length, yield the hash bucket of the n-gram ending at each character.

    Words are lowercased runs of letters, marks, digits and pictographs. An n-gram never spans multiple
    words, but may include the boundary character on either side of its word.
    """
    is_word_char = regex.compile(_WORD_CHARACTER).match
    char_map = np.empty(0, dtype=np.uint32)
    for window in iter_character_windows(
        [f" {text.lower()} " for text in texts.to_pylist()], LONGEST_GRAM - 1
    ):
        new_codes = range(len(char_map), window.codes.max() + 1)
        char_map = np.append(
            char_map,
            np.array(
                [code if is_word_char(chr(code)) else _BOUNDARY for code in new_codes],
                np.uint32,
            ),
        )
        columns = ngram_columns(char_map.take(window.codes), LONGEST_GRAM)
        within_word = True
        for length, hashes in enumerate(suffix_hashes(columns), start=1):
            if length > 2:
                within_word = within_word & (columns[1 - length] != _BOUNDARY)
            if length >= SHORTEST_GRAM:
                yield window, np.where(
                    within_word,
                    (hashes >> (64 - BUCKET_BITS)).view(np.int64),
                    _NO_NGRAM,
                )
