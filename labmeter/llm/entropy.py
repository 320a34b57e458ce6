"""Compute the cross-entropy of texts under character language models of any size.

Small models are sent to the tasks in full, so scoring needs no shuffle. For larger models, tasks receive
only the precomputed exact costs of the most frequent n-grams, which cover nearly all text. The remaining
n-grams are scored by joining with the stored models. Both strategies produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.llm.batches import limit_batch_bytes, to_list_array
from labmeter.llm.kneser_ney import (
    CHAR_BYTES,
    CharacterModel,
    HashLookup,
    WindowNgrams,
    encode_ngrams,
    hash_ngrams,
    compute_costs_by_join,
    iter_window_ngrams,
)
from labmeter.operators.joins import salted_join
from labmeter.storage.scratch import materialize

LETTER = r"\p{L}"

_ENTROPY_STATS_SCHEMA = "struct<characters: long, bits: array<double>, unpriced: array<struct<gram: binary, count: long>>>"
_COST_CACHE_SIZE = 1 << 23


@dataclass(frozen=True)
class StoredModels:
    """A set of character models, identified by ``names`` and stored in a DataFrame.

    ``grams`` has ``size`` rows with the columns ``model``, ``gram``, ``count`` and ``mass``.
    At most ``max_shipped`` probabilities are collected to the driver and sent to the tasks.
    """

    grams: DataFrame
    order: int
    names: tuple[str, ...]
    size: int
    max_shipped: int

    @classmethod
    def of(cls, grams: DataFrame, order: int, max_shipped: int) -> StoredModels:
        model_sizes = dict(grams.groupBy("model").count().collect())
        return cls(
            grams,
            order,
            tuple(sorted(model_sizes)),
            sum(model_sizes.values()),
            max_shipped,
        )

    def cross_entropies(self, texts_df: DataFrame) -> DataFrame:
        """Score the non-null ``text`` column, returning ``row``, ``characters`` and ``cross_entropies``.

        ``characters`` is the character count, and ``cross_entropies`` has one value per model, in bits per
        character. Both are null if the text contains no letters.
        """
        limit_batch_bytes(texts_df.sparkSession)
        create_cost_lookup = self._new_costs
        order = self.order
        num_models = len(self.names)

        @F.arrow_udf(_ENTROPY_STATS_SCHEMA)
        def compute_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cost_lookup = create_cost_lookup()
            for texts in batches:
                yield _compute_entropy_stats(
                    texts.to_pylist(), order, num_models, cost_lookup
                )

        stats_df = texts_df.select(
            "row", compute_stats("text").alias("measures")
        ).select("row", "measures.*")
        if self.size > self.max_shipped:
            stats_df = self._with_all_priced(stats_df)
        bits_per_char = F.when(
            F.isnotnull("characters"),
            F.transform("bits", lambda bits: bits / F.col("characters")),
        )
        return stats_df.select(
            "row", "characters", bits_per_char.alias("cross_entropies")
        )

    @cached_property
    def _new_costs(self) -> Callable[[], _CachedModelCosts | _PrecomputedCosts]:
        if self.size <= self.max_shipped:
            table = self.grams.select("model", "gram", "mass").toArrow()
            subsets = (table.filter(pc.field("model") == name) for name in self.names)
            return partial(
                _CachedModelCosts,
                tuple(
                    CharacterModel.from_table(subset, self.order) for subset in subsets
                ),
            )
        frequent_costs = compute_costs_by_join(
            self._commonest(), self.grams, self.names, self.order
        ).toArrow()
        bits = (
            pc.list_flatten(frequent_costs["bits"])
            .to_numpy()
            .reshape(-1, len(self.names))
        )
        return partial(
            _PrecomputedCosts,
            HashLookup.numbering(hash_ngrams(frequent_costs["gram"], self.order)[0]),
            bits.T,
        )

    def _commonest(self) -> DataFrame:
        """Select the most frequent highest-order n-grams that fit within ``max_shipped``, using a count histogram."""
        ngrams_df = materialize(
            self.grams.where(F.length("gram") == CHAR_BYTES * self.order)
            .groupBy("gram")
            .agg(F.ceil(F.log2(F.sum("count"))).alias("magnitude"))
        )
        histogram = (
            ngrams_df.groupBy("magnitude")
            .count()
            .toArrow()
            .sort_by([("magnitude", "descending")])
        )
        within_limit = (
            np.cumsum(histogram["count"]) * len(self.names) <= self.max_shipped
        )
        return ngrams_df.where(
            F.col("magnitude").isin(
                histogram["magnitude"].filter(within_limit).to_pylist()
            )
        )

    def _with_all_priced(self, stats_df: DataFrame) -> DataFrame:
        """Add the costs of the ``unpriced`` n-grams to ``bits``.

        The generated row ids are materialized so that they stay stable across task retries.
        """
        indexed_df = materialize(
            stats_df.withColumn("number", F.monotonically_increasing_id())
        )
        unscored_df = indexed_df.select("number", F.inline("unpriced"))
        costs_df = compute_costs_by_join(
            materialize(unscored_df.select("gram").distinct()),
            self.grams,
            self.names,
            self.order,
        )
        totals = [
            F.sum(F.col("count") * F.col("bits")[model_idx])
            for model_idx in range(len(self.names))
        ]
        scored_df = salted_join(
            unscored_df, materialize(costs_df), ["gram"], spread_by=["number"]
        )
        remaining_bits_df = scored_df.groupBy("number").agg(
            F.array(*totals).alias("rest")
        )
        total_bits = F.zip_with(
            "bits", "rest", lambda precomputed, remaining: precomputed + remaining
        )
        return indexed_df.join(remaining_bits_df, "number", "left").withColumn(
            "bits", F.coalesce(total_bits, "bits")
        )


class _CachedModelCosts:
    """Per-task cache of each model's cost in bits for an n-gram's last character, keyed by n-gram hash."""

    def __init__(self, models: tuple[CharacterModel, ...]):
        self.models = models
        self._forget()

    def of(self, ngrams: WindowNgrams) -> np.ndarray:
        """Return a cost matrix with one row per model and one column per distinct n-gram in the window."""
        if self.bits.size + len(self.hashes) > _COST_CACHE_SIZE:
            self._forget()
        sort_order = np.argsort(ngrams.hashes)
        hashes = ngrams.hashes[sort_order]
        indices = np.searchsorted(self.hashes, hashes)
        is_miss = indices == np.searchsorted(self.hashes, hashes, side="right")
        codes = ngrams.codes[sort_order[is_miss]]
        bits = -np.log2([model.probabilities(codes) for model in self.models])
        self.hashes = np.insert(self.hashes, indices[is_miss], hashes[is_miss])
        self.bits = np.insert(
            self.bits,
            indices[is_miss],
            bits.reshape(len(self.models), len(codes)),
            axis=1,
        )
        indices[sort_order] = indices + np.cumsum(is_miss) - is_miss
        return self.bits.take(indices, axis=1)

    def _forget(self) -> None:
        self.hashes, self.bits = np.empty(0, dtype=np.uint64), np.empty(
            (len(self.models), 0)
        )


@dataclass(frozen=True)
class _PrecomputedCosts:
    """Precomputed n-gram costs. ``columns`` maps hashes to columns of ``bits``; missing n-grams return NaN."""

    columns: HashLookup
    bits: np.ndarray

    def of(self, ngrams: WindowNgrams) -> np.ndarray:
        columns = self.columns.get(ngrams.hashes).astype(np.int64) - 1
        costs = np.full((len(self.bits), len(columns)), np.nan)
        costs[:, columns >= 0] = self.bits[:, columns[columns >= 0]]
        return costs


def _compute_entropy_stats(
    texts: list[str],
    order: int,
    num_models: int,
    cost_lookup: _CachedModelCosts | _PrecomputedCosts,
) -> pa.StructArray:
    """Return each text's character count, total bits for n-grams in ``cost_lookup``, and counts of missing n-grams."""
    bits = np.zeros((len(texts), num_models))
    char_counts = np.zeros(len(texts), dtype=np.int64)
    missing_ngrams = [
        (np.empty(0, np.int64), np.empty((0, order), np.uint32), np.empty(0, np.int64))
    ]
    for ngrams in iter_window_ngrams(texts, order):
        window = ngrams.window
        costs = cost_lookup.of(ngrams)
        char_counts[window.rows] += window.counts
        is_missing = np.isnan(costs).any(axis=0)
        for model_idx, model_costs in enumerate(np.where(is_missing, 0, costs)):
            bits[window.rows, model_idx] += window.total_by_row(
                model_costs.take(ngrams.sequence)
            )
        if is_missing.any():
            keys = (
                np.repeat(window.rows, window.counts) * len(is_missing)
                + ngrams.sequence
            )
            keys, counts = np.unique(
                keys[is_missing.take(ngrams.sequence)], return_counts=True
            )
            missing_ngrams.append(
                (keys // len(is_missing), ngrams.codes[keys % len(is_missing)], counts)
            )

    rows, codes, counts = map(np.concatenate, zip(*missing_ngrams))
    has_letter = regex.compile(LETTER).search
    columns = {
        "characters": pa.array(
            char_counts,
            mask=np.array([not has_letter(text) for text in texts], dtype=bool),
        ),
        "bits": to_list_array(bits.ravel(), np.full(len(texts), num_models)),
        "unpriced": to_list_array(
            pa.StructArray.from_arrays(
                [encode_ngrams(codes), counts], ["gram", "count"]
            ),
            np.bincount(rows, minlength=len(texts)),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
