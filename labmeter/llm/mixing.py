"""Mix sources to target weights using hash-based sampling.

Every document gets a deterministic sampling hash. A source's target is met by repeating all of its
documents a whole number of times, plus one more copy of those whose hash is below a threshold. The
threshold comes from a histogram of word counts by hash prefix; only the bucket in which the budget
runs out is refined with more bits. No document is sorted or shuffled for this, and mixes are nested:
the sample for a smaller budget is a subset of the sample for a larger one.

Sources may have high cardinality, such as the hosts of a crawl: they are never collected into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labmeter.llm.documents import WORD, text_or_empty, row_struct
from labmeter.operators.joins import lookup_join
from labmeter.storage.scratch import materialize

_DRAW_BITS = 60
_BITS_PER_LEVEL = 12

# A function that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name, with ``None`` as the key for the null source. Unlisted sources are excluded."""
    entries = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    weight_map = F.create_map(*entries).cast("map<string, double>")
    weight = F.when(F.isnull("source"), weights.get(None)).otherwise(
        F.try_element_at(weight_map, "source")
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_weight = F.lit([float(weight) for weight in weights])[
            F.col("turn") % len(weights)
        ]
        return _index_sources(sources).withColumn("weight", source_weight)

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``budget`` times the corpus word count is allocated to sources in proportion to their weights.

    A source's target is capped at ``max_repeats`` times its word count, and the excess is redistributed
    to the other sources by weight. A null, zero or negative weight excludes a source.
    """

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    mix: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    Returns ``doc_id``, its ``size`` in words, ``source_size`` and ``target`` of its source, ``taken``
    words, ``copies`` and ``source``. A source misses its target by at most half a document.

    A null text has zero words and a null source is treated as its own source. Rows with the same id and
    text, null or not, get the same hash and count as one document in that bound. Other columns are
    ignored, and empty input produces empty output.
    """
    sizes = _compute_document_sizes(docs, mix, id_col, text_col, source_col)
    return lookup_join(
        sizes, _compute_sampling_thresholds(sizes, mix), ["origin"], spread_by=["draw"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_copy_count() * F.col("size")).alias("taken"),
        _copy_count().alias("copies"),
        "origin.source",
    )


def mix_sources(
    docs: DataFrame,
    mix: MixConfig,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated by its :func:`plan_mix` copy count."""
    thresholds = _compute_sampling_thresholds(
        _compute_document_sizes(docs, mix, id_col, text_col, source_col), mix
    )
    hashed_docs = docs.select(
        _source_join_key(source_col),
        _sampling_hash(id_col, text_col, mix.seed),
        row_struct(),
    )
    return (
        lookup_join(hashed_docs, thresholds, ["origin"], spread_by=["draw"])
        .select("row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int"))))
        .select("row.*")
    )


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).alias("source")).alias("origin")


def _sampling_hash(id_col: str, text_col: str, seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), id_col, text_or_empty(text_col))
    return F.shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")


def _copy_count() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("long")


def _compute_document_sizes(
    docs: DataFrame, mix: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    word_count = (
        F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long").alias("size")
    )
    doc_hash = _sampling_hash(id_col, text_col, mix.seed)
    return materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            _source_join_key(source_col),
            word_count,
            doc_hash,
        )
    )


def _index_sources(sources: DataFrame) -> DataFrame:
    """Add a zero-based index ``turn``: the position within a sorted range partition plus that partition's offset."""
    order = F.asc_nulls_last("source")
    position_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = materialize(
        sources.repartitionByRange(order)
        .sortWithinPartitions(order)
        .withColumns(position_cols)
    )
    partition_stats = indexed.groupBy("range").agg(
        F.count("*").alias("sources"), F.max("place").alias("last")
    )
    offset = F.sum("sources").over(Window.orderBy("range")) - 1 - F.col("last")
    # There is one row per partition, so the broadcast does not grow with the number of sources.
    offsets = F.broadcast(partition_stats.select("range", offset.alias("shift")))
    return indexed.join(offsets, "range").select(
        *sources.columns, (F.col("place") + F.col("shift")).alias("turn")
    )


def _compute_source_targets(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, capping each source at its ``ceiling``."""
    sources = materialize(
        mix.weights(
            sizes.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
        )
        .withColumn(
            "weight",
            F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)),
        )
        .withColumn(
            "ceiling",
            F.when(
                F.col("weight") > 0, F.col("source_size") * mix.max_repeats
            ).otherwise(0),
        )
    )
    target = F.least(
        _solve_words_per_weight(sources, mix.budget) * F.col("weight"), "ceiling"
    )
    return sources.select(
        _source_join_key("source"), "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight, redistributing the excess until no more sources reach their cap.

    This is Newton's method on a concave function, so it converges quickly for any number of sources.
    The weights are summed as decimals so that the result does not depend on task order.
    """
    words_per_weight = 0.0
    while True:
        is_capped = F.col("ceiling") <= words_per_weight * F.col("weight")
        words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        estimate = (
            (words * budget - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _compute_sampling_thresholds(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's ``target``, number of full ``passes`` and hash ``threshold`` for one extra copy."""
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = _compute_source_targets(sizes, mix).withColumn("passes", passes)
    remaining_words = F.col("target") - F.col("passes") * F.col("source_size")
    unresolved = targets.select("origin", remaining_words.alias("wanted"))

    resolved, candidates = [], sizes
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_LEVEL)):
        boundaries = materialize(_find_boundary_buckets(candidates, unresolved, shift))
        round_up = (2 * F.col("wanted") > F.col("words")).cast("long")
        threshold = (F.col("lowest") + round_up).alias("threshold")
        resolved.append(
            boundaries.where("lowest = highest").select("origin", threshold)
        )
        unresolved = boundaries.where("lowest < highest").select(
            "origin", "prefix", "wanted"
        )
        if unresolved.isEmpty():
            break
        prefixed = sizes.withColumn("prefix", F.shiftright("draw", shift))
        candidates = prefixed.join(unresolved, ["origin", "prefix"], "left_semi")
    return materialize(
        targets.join(reduce(DataFrame.union, resolved), "origin", "left").fillna(
            0, "threshold"
        )
    )


def _find_boundary_buckets(
    sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Bucket each source's documents by hash prefix and find where the cumulative word count reaches ``wanted``."""
    histogram = (
        sizes.groupBy("origin", F.shiftright("draw", shift).alias("prefix"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        .join(unresolved.select("origin", "wanted"), "origin")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("prefix")
    ) - F.col("words")
    return histogram.withColumn("wanted", F.col("wanted") - preceding_words).where(
        "wanted > 0 AND wanted <= words"
    )
