"""Toxicity classifier tests. The toxic terms are made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from labmeter.llm import queries
from labmeter.llm.subwords import subword_bags
from labmeter.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from labmeter.storage.scratch import create_local_df
from tests.compare import collect_sorted
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_documents, random_text

INSULTS = ["blargwhiff", "snozzgrub", "frumpjaw"]


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int, text string")


def make_example_text(seed: int) -> str:
    return random_text(seed) + (
        f" {random.Random(seed).choice(INSULTS)}" if seed % 8 == 0 else ""
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = make_documents(
        spark,
        [
            *((doc_id, make_example_text(doc_id)) for doc_id in range(100, 700)),
            *EDGE_CASE_ROWS,
        ],
    )
    edge_case_labels = [(None, 1), (1, 0), (4, None), (5, 7), (104, 0), (10_000, 1)]
    return docs, make_labels(
        spark,
        [
            *((doc_id, int(doc_id % 8 == 0)) for doc_id in range(100, 700)),
            *edge_case_labels,
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_detects_unseen_misspellings_of_toxic_terms(model):
    misspellings = ["BLARGWHIFFS!", "blaargwhiff", "snozzgrrub", "frumpjaww"]
    scores = model.probabilities(
        pa.array(
            [f"{random_text(word, 40)} {word}" for word in misspellings]
            + [random_text("clean")]
        )
    )
    assert (scores >= THRESHOLD).tolist() == [True] * 4 + [False]


def test_score_matches_softmax_classifier_on_full_text_mean_embedding(model):
    texts = pa.array([make_example_text(8), LONG_TEXT + " blargwhiff" * 400, "", "é"])
    bags = subword_bags(texts)
    embeddings = dict(zip(model.buckets, model.embeddings))
    for i, score in enumerate(model.probabilities(texts)):
        bag = bags.slice(i, i + 1)
        weighted_embeddings = (
            weight * embeddings[bucket]
            for bucket, weight in zip(bag.features, bag.shares)
            if bucket in embeddings
        )
        exp_logits = np.exp(
            sum(weighted_embeddings, np.zeros(len(model.weights))) @ model.weights
            + model.biases
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_subword_ngrams_are_independent_of_word_position():
    bags = subword_bags(pa.array(["Word", "word, WORD.\nword"]))
    assert (
        bags.offsets.tolist() == [0, 10, 20]
        and bags.features[:10].tolist() == bags.features[10:].tolist()
    )


def test_scores_edge_case_rows_and_preserves_non_toxic_rows(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (7, make_example_text(8))])
    scores = collect_sorted(docs.select("doc_id", score_toxicity("text", model)))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        make_documents(spark, EDGE_CASE_ROWS)
    )


def test_training_is_independent_of_partitioning(training, model):
    retrained_model = train_toxicity_model(
        training[0].repartition(3), training[1].repartition(5)
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_respects_sample_and_vocabulary_limits(training):
    small_model = train_toxicity_model(
        *training, TrainingConfig(max_examples=400, max_entries=500, max_subwords=70)
    )
    assert (
        len(small_model.buckets) == 70
        and small_model.probabilities(pa.array([" ".join(INSULTS)])) >= THRESHOLD
    )


def test_model_trained_on_empty_input_drops_no_rows(spark):
    untrained_model = train_toxicity_model(
        make_documents(spark, []), make_labels(spark, [])
    )
    assert drop_toxic(make_documents(spark, []), untrained_model).count() == 0
    assert drop_toxic(
        make_documents(spark, EDGE_CASE_ROWS), untrained_model
    ).count() == len(EDGE_CASE_ROWS)


def test_held_out_sample_meets_precision_and_recall_targets(spark, samples):
    data_dir = samples / "sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert held_out_pdf.toxic[held_out_pdf.predicted == 1].mean() >= 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.85
