"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of all training text and derives the continuation counts, discounts and
probabilities. A trained model consists of a few sorted arrays, queried by binary search on 64-bit hashes.
In tables, n-grams are encoded as binary values with four bytes per character.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmeter.llm.batches import to_binary_array
from labmeter.llm.characters import (
    CharacterWindow,
    iter_character_windows,
    ngram_columns,
    suffix_hashes,
)
from labmeter.storage.scratch import create_local_df, materialize

CHAR_BYTES = 4
_ALL_CHARACTERS = 0x110000
_EMPTY_CONTEXT = np.uint64(0)
_DISCOUNT_RANGE = (0.1, 0.9)


@dataclass(frozen=True)
class HashLookup:
    """Lookup table from 64-bit hashes to numeric values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> HashLookup:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values, len(unique_hashes)))

    @classmethod
    def numbering(cls, hashes: np.ndarray) -> HashLookup:
        """Build a lookup from each hash to its 1-based position. ``hashes`` must be distinct."""
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], sort_order + 1)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or zero if it is missing."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """In-memory character n-gram model.

    ``grams`` holds the discounted probability of each n-gram's last character given its context, and
    ``contexts`` holds their sum per context. The remaining mass is the backoff weight for the next lower order.
    """

    grams: HashLookup
    contexts: HashLookup

    @classmethod
    def from_table(cls, table: pa.Table, order: int) -> CharacterModel:
        """Build one model from the ``gram`` and ``mass`` columns returned by :func:`estimate_ngram_probabilities`."""
        grams, contexts, masses = [], [], []
        for length in range(1, order + 1):
            subset = table.filter(
                pc.equal(pc.binary_length(table["gram"]), CHAR_BYTES * length)
            ).sort_by("gram")
            gram_hashes, context_hashes = hash_ngrams(subset["gram"], length)
            grams.append(gram_hashes)
            contexts.append(context_hashes)
            masses.append(subset["mass"].to_numpy())
        masses = np.concatenate(masses)
        return cls(
            *(
                HashLookup.summing(np.concatenate(hashes), masses)
                for hashes in (grams, contexts)
            )
        )

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the probability of the last code point in each row given the preceding ones."""
        probability = 1 / _ALL_CHARACTERS
        for gram_hashes, context_hashes in _hashes_by_order(list(codes.T)):
            probability = (
                self.grams.get(gram_hashes)
                + (1 - self.contexts.get(context_hashes)) * probability
            )
        return probability


@dataclass(frozen=True)
class WindowNgrams:
    """The distinct n-grams in a window, as ``hashes`` and rows of code points in ``codes``.

    ``sequence`` holds the index of the n-gram that ends at each character.
    """

    window: CharacterWindow
    hashes: np.ndarray
    codes: np.ndarray
    sequence: np.ndarray


def iter_window_ngrams(texts: Sequence[str], order: int) -> Iterator[WindowNgrams]:
    """Yield each window's n-grams. Texts are lowercased and padded with spaces so that no n-gram spans two texts."""
    for window in iter_character_windows(
        [text.lower() + " " * (order - 1) for text in texts], order - 1
    ):
        columns = ngram_columns(window.codes, order)
        *_, hashes = suffix_hashes(columns)
        sequence, unique_hashes = pd.factorize(hashes)
        positions = np.empty(len(unique_hashes), dtype=np.int64)
        positions[sequence] = np.arange(len(sequence))
        yield WindowNgrams(
            window,
            unique_hashes,
            np.stack([column[positions] for column in columns], axis=1),
            sequence,
        )


def count_ngrams(texts: Sequence[str], order: int) -> Iterator[pa.Table]:
    """Count n-grams of the given order, yielding one table of ``gram`` and ``count`` per window."""
    for ngrams in iter_window_ngrams(texts, order):
        yield pa.table(
            {"gram": encode_ngrams(ngrams.codes), "count": np.bincount(ngrams.sequence)}
        )


def encode_ngrams(codes: np.ndarray) -> pa.Array:
    """Encode rows of code points in the binary n-gram format used in tables."""
    return to_binary_array(
        codes.ravel(), np.arange(len(codes) + 1) * CHAR_BYTES * codes.shape[1]
    ).cast(pa.binary())


def hash_ngrams(ngrams: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and context hashes for encoded n-grams that all have the given ``length``."""
    codes = np.frombuffer(b"".join(ngrams.to_pylist()), dtype="<u4").reshape(-1, length)
    *_, hashes = _hashes_by_order(list(codes.T))
    return hashes


def estimate_ngram_probabilities(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the ``count`` and discounted probability ``mass`` of each model's n-grams at every order.

    ``counts_df`` holds the ``count`` of each highest-order ``gram`` per ``model``. Lower orders use
    continuation counts: the number of distinct characters that precede the n-gram. Each order's discount is
    ``n1 / (n1 + 2 n2)``, where ``n1`` and ``n2`` are the numbers of n-grams with counts of one and two.
    No n-grams are pruned.
    """
    highest_order_df = ngrams_df = materialize(
        counts_df.select("model", "gram", "count")
    )
    for length in range(order, 1, -1):
        suffixes_df = highest_order_df.select(
            "model", _ngram_suffix(length).alias("gram")
        ).distinct()
        ngrams_df = ngrams_df.union(
            suffixes_df.groupBy("model", _ngram_suffix(length - 1)).count()
        )
    # Window partitions are bounded: a context has at most one row per character.
    context_total = F.sum("count").over(Window.partitionBy("model", _ngram_context()))
    ngrams_df = materialize(
        ngrams_df.withColumns({"total": context_total, "length": F.length("gram")})
    )

    n1, n2 = (F.count_if(F.col("count") == frequency) for frequency in (1, 2))
    min_discount, max_discount = map(F.lit, _DISCOUNT_RANGE)
    discount = F.greatest(
        F.least(F.try_divide(n1, n1 + 2 * n2), max_discount), min_discount
    )
    # Safe to broadcast: there is only one discount per model and n-gram length.
    discounts_df = F.broadcast(
        ngrams_df.groupBy("model", "length").agg(discount.alias("discount"))
    )
    mass = (F.col("count") - F.col("discount")) / F.col("total")
    return ngrams_df.join(discounts_df, ["model", "length"]).select(
        "model", "gram", "count", mass.alias("mass")
    )


def compute_costs_by_join(
    query_df: DataFrame, ngrams_df: DataFrame, model_names: Sequence[str], order: int
) -> DataFrame:
    """Return each highest-order ``gram`` in ``query_df`` with the cost in ``bits`` of its last character per model.

    Applies the same interpolation as :class:`CharacterModel`, but by joining with ``ngrams_df``, the output of
    :func:`estimate_ngram_probabilities`. N-grams that share a context or a lower-order suffix differ in only
    one character, so there are no hot join keys.
    """

    def collect_model_masses(df: DataFrame, key: str) -> DataFrame:
        masses = F.map_from_entries(F.collect_list(F.struct("model", "mass")))
        return df.groupBy(key).agg(masses.alias(f"{key}_masses"))

    def interpolate(model: Column, lower_order_prob: Column) -> Column:
        gram_mass, context_mass = (
            F.coalesce(F.try_element_at(f"{key}_masses", model), F.lit(0))
            for key in ("gram", "context")
        )
        return gram_mass + (1 - context_mass) * lower_order_prob

    uniform_rows = [(b"", [1 / _ALL_CHARACTERS] * len(model_names))]
    probs_df = create_local_df(
        query_df.sparkSession, uniform_rows, "gram binary, probabilities array<double>"
    )
    for length in range(1, order + 1):
        current_order_df = ngrams_df.where(F.length("gram") == CHAR_BYTES * length)
        contexts_df = current_order_df.groupBy(
            "model", _ngram_context().alias("context")
        ).agg(F.sum("mass").alias("mass"))
        probs_df = (
            query_df.select(_ngram_suffix(length).alias("gram"))
            .distinct()
            .join(collect_model_masses(current_order_df, "gram"), "gram", "left")
            .withColumns(
                {
                    "context": _ngram_context(),
                    "ending": F.substr("gram", F.lit(CHAR_BYTES + 1)),
                }
            )
            .join(collect_model_masses(contexts_df, "context"), "context", "left")
            .join(probs_df.toDF("ending", "shorter"), "ending")
            .select(
                "gram",
                F.zip_with(F.lit(list(model_names)), "shorter", interpolate).alias(
                    "probabilities"
                ),
            )
        )
    return probs_df.select(
        "gram",
        F.transform("probabilities", lambda probability: -F.log2(probability)).alias(
            "bits"
        ),
    )


def _ngram_suffix(length: int) -> Column:
    return F.substr("gram", F.lit(-CHAR_BYTES * length))


def _ngram_context() -> Column:
    return F.substr("gram", F.lit(1), F.length("gram") - CHAR_BYTES)


def _hashes_by_order(
    columns: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over pairs of n-gram suffix hashes and their context hashes, from shortest suffix to longest."""
    context_hashes = chain(
        [np.full(len(columns[0]), _EMPTY_CONTEXT)], suffix_hashes(columns[:-1])
    )
    return zip(suffix_hashes(columns), context_hashes)
