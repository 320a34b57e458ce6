"""Toxicity scoring and filtering with a subword classifier trained on labelled documents.

Spark takes a bounded sample of the labelled documents, converts them to bags of n-grams and selects the
n-grams associated with the label. The model is trained on these reduced bags, then scores each full
text in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike
from labmeter.llm import subwords
from labmeter.llm.batches import (
    limit_batch_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from labmeter.llm.documents import sanitize_text
from labmeter.llm.subwords import SubwordBags, SubwordModel, subword_bags
from labmeter.storage.scratch import materialize

THRESHOLD = 0.3

_TEXT_BYTES_PER_BATCH = 1 << 18
_PRIOR_EXAMPLES = 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity model.

    The sample has at most ``max_examples`` labelled documents, and fewer if their bags would exceed about
    ``max_entries`` n-grams. At most ``max_subwords`` n-grams get an embedding, each with a G-test statistic
    against the label of at least ``min_evidence``. These limits bound memory usage during training.
    """

    max_examples: int = 30_000
    max_entries: int = 10_000_000
    max_subwords: int = 50_000
    min_evidence: float = 15.0
    dimension: int = 8
    steps: int = 1_500
    learning_rate: float = 0.1


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> SubwordModel:
    """Train a toxicity classifier on the documents labelled 0 or 1 in ``labels``.

    Null ids and other label values are ignored. An id or text with conflicting labels counts once, as
    toxic. With no training examples, the model gives every text the same low score.
    """
    limit_batch_bytes(docs.sparkSession)
    examples = _sample_labelled_texts(
        docs, labels, config.max_examples, id_col, text_col, label_col
    )
    selected_subwords = (
        _select_discriminative_subwords(examples, config).toArrow().sort_by("bucket")
    )
    buckets = selected_subwords["bucket"].to_numpy()

    num_entries = int(selected_subwords["examples"].to_numpy().sum())
    sample_fraction = min(
        config.max_entries / max(num_entries, 1),
        config.max_examples / max(examples.count(), 1),
    )
    table = (
        examples.where(F.pmod("draw", F.lit(1 << 20)) < sample_fraction * (1 << 20))
        .mapInArrow(
            partial(_vectorize_examples, buckets),
            "draw long, label int, features array<int>, shares array<float>",
        )
        .toArrow()
        .sort_by("draw")
    )
    features, frequencies = (
        table[name].combine_chunks() for name in ("features", "shares")
    )
    bags = SubwordBags(
        lengths_to_offsets(features.value_lengths()),
        features.flatten().to_numpy(),
        frequencies.flatten().to_numpy(),
    )
    scales = selected_subwords["log_ratio"].to_numpy() ** 2
    return subwords.fit(
        bags,
        table["label"].to_numpy(),
        buckets,
        scales,
        config.dimension,
        config.steps,
        config.learning_rate,
    )


def score_toxicity(text: ColumnLike, model: SubwordModel) -> Column:
    """Score the full text from 0 to 1, independently of other rows. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return score(sanitize_text(text))


def drop_toxic(
    docs: DataFrame,
    model: SubwordModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``, preserving duplicates and all columns."""
    limit_batch_bytes(docs.sparkSession)
    return docs.where(score_toxicity(text_col, model) < threshold)


def _sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_ids: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return the distinct texts of up to ``max_ids`` labelled ids. Sampling ids first avoids shuffling the corpus."""
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label")
        )
        .where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(sanitize_text("text").alias("text"))
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _select_discriminative_subwords(
    examples: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Select the n-grams most significantly over- or underrepresented in toxic examples, using a G-test."""
    counts = materialize(
        examples.mapInArrow(
            _count_document_frequencies, "bucket int, clean int, toxic int"
        )
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = (
        1 + (total or 0) for total in counts.agg(F.sum("clean"), F.sum("toxic")).first()
    )
    rates = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }
    doc_freq = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.col(label) * F.log(F.greatest(label, F.lit(1)) / (doc_freq * rate))
        for label, rate in rates.items()
    )
    lift = {
        label: F.log(F.col(label) / rate + _PRIOR_EXAMPLES)
        for label, rate in rates.items()
    }
    return (
        counts.where(g_statistic >= config.min_evidence)
        .orderBy(g_statistic.desc(), "bucket")
        .limit(config.max_subwords)
        .select(
            "bucket",
            doc_freq.alias("examples"),
            (lift["toxic"] - lift["clean"]).alias("log_ratio"),
        )
    )


def _iter_subword_bags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, SubwordBags]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            yield batch[row_slice], subword_bags(batch["text"][row_slice])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic examples in this partition that contain each hash bucket."""
    counts = np.zeros((2, 1 << subwords.BUCKET_BITS), dtype=np.int32)
    for batch, bags in _iter_subword_bags(batches):
        labels = batch["label"].to_numpy()[bags.rows()]
        np.add.at(
            counts.ravel(), labels << subwords.BUCKET_BITS | bags.features, np.int32(1)
        )
    seen_buckets = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _vectorize_examples(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert examples to sparse vectors indexed by position in ``buckets``, dropping all other n-grams."""
    bucket_to_index = np.full(1 << subwords.BUCKET_BITS, -1, dtype=np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    for batch, bags in _iter_subword_bags(batches):
        features = bucket_to_index[bags.features]
        is_selected = features >= 0
        lengths = np.bincount(bags.rows()[is_selected], minlength=len(batch))
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "features": to_list_array(features[is_selected], lengths),
                "shares": to_list_array(bags.shares[is_selected], lengths),
            }
        )
