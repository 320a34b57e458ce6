from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from labmeter.llm import queries
from labmeter.llm.kneser_ney import CharacterModel
from labmeter.llm.language import LanguageIdentifier
from tests.compare import collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ro mi te su na lo ve di pu",
    "zh": "zhur ék ost ryn grü sch ang wy",
}
ALL_CHARACTERS = 0x110000


def make_labelled_documents(spark, rows):
    return make_documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], ", lang string"
    )


def predict_languages(spark, identifier, rows) -> list:
    predictions = identifier.identify(
        make_documents(spark, rows).withColumn(
            "place", F.monotonically_increasing_id()
        ),
        ["place"],
    )
    return [row.language for row in sorted(predictions.collect())]


def reference_cross_entropy(training_texts: list[str], text: str, order: int) -> float:
    """Compute the cross-entropy of ``text`` using textbook interpolated Kneser-Ney smoothing."""

    def extract_ngrams(doc: str) -> list[str]:
        padded = doc.lower().join([" " * (order - 1)] * 2)
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALL_CHARACTERS
        ngram_counts = counts[len(ngram)]
        count_of_counts = Counter(counts[len(ngram)].values())
        discount = min(
            max(
                count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2]), 0.1
            ),
            0.9,
        )
        context_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -np.mean([math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (random_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(1_500)
    ]
    invalid_rows = [(None, "ka"), ("123", "digits"), ("hello world", None)]
    return LanguageIdentifier.train(
        make_labelled_documents(spark, rows + invalid_rows), rejection_rate=0.05
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    texts = ["Abracadabra abba", "cadabra 😀 bar", "Abracadabra abba", "a barbarian"]
    model = LanguageIdentifier.train(
        make_labelled_documents(spark, [(text, "x") for text in texts]), order=3
    )
    eval_texts = ["abra", "Unseen 品 letters", "b"]
    actual = [
        result.cross_entropy
        for result in predict_languages(spark, model, enumerate(eval_texts))
    ]
    assert actual == pytest.approx(
        [reference_cross_entropy(texts, eval_text, 3) for eval_text in eval_texts]
    )


@pytest.mark.parametrize("max_shipped", [0, 400])
def test_models_too_large_to_broadcast_give_same_results(
    spark, identifier, tmp_path, max_shipped
):
    identifier.save(str(tmp_path))
    loaded = LanguageIdentifier.load(spark, str(tmp_path), max_shipped)
    assert (
        loaded.models.size == identifier.models.size > max_shipped
        and loaded.thresholds == identifier.thresholds
    )
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (n, random_text(-n, 40, syllables))
            for n in range(20)
            for syllables in SYLLABLES.values()
        ],
    ]
    expected = [
        pytest.approx(tuple(result))
        for result in predict_languages(spark, identifier, rows)
    ]
    assert [
        tuple(result) for result in predict_languages(spark, loaded, rows)
    ] == expected


def test_wildcard_keeps_all_columns(spark, identifier):
    docs = make_documents(spark, [(1, "kami", "old")], ", language string")
    predictions = identifier.identify(docs, ["*"])
    assert predictions.columns == docs.columns and collect_sorted(
        predictions, "text", "language.lang"
    ) == [("kami", "ka")]


def test_model_probabilities_sum_to_one(identifier):
    model = CharacterModel.from_table(
        identifier.models.grams.where("model = 'ka'").toArrow(), order=4
    )
    ngrams = np.empty((ALL_CHARACTERS, 4), dtype=np.uint32)
    ngrams[:, :3], ngrams[:, 3] = [ord(char) for char in " ka"], np.arange(
        ALL_CHARACTERS
    )
    assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_rejects_known_language_near_configured_rate_and_all_unknown_languages(
    spark, identifier
):
    known = predict_languages(
        spark,
        identifier,
        [(n, random_text(-n, 40, SYLLABLES["zh"])) for n in range(1, 1_001)],
    )
    assert {result.lang for result in known} == {"zh"} and 5 <= sum(
        result.rejected for result in known
    ) <= 120
    unknown = predict_languages(
        spark, identifier, enumerate(["The quick brown fox jumps", "Привет, как дела"])
    )
    assert all(result.rejected and result.lang in SYLLABLES for result in unknown)


def test_mixed_language_text_scores_lower_than_monolingual_text(spark, identifier):
    texts = [
        random_text(-1, 300, SYLLABLES["ka"]),
        random_text(-1, 200, SYLLABLES["zh"]),
    ]
    *monolingual, mixed = predict_languages(
        spark, identifier, enumerate([*texts, " ".join(texts)])
    )
    assert mixed.rejected and mixed.score < min(result.score for result in monolingual)


def test_edge_case_rows_have_well_defined_predictions(spark, identifier):
    assert identifier.languages == ("ka", "zh")
    *results, digits_result = predict_languages(
        spark, identifier, [*EDGE_CASE_ROWS, (7, "12 + 3 = 15 😀")]
    )
    assert {tuple(result) for result in [*results[:3], digits_result]} == {
        ("und", 0.0, None, True)
    }
    assert all(
        result.lang in SYLLABLES and 0.5 <= result.score <= 1 for result in results[3:]
    )
    assert (results[-1].lang, results[-1].rejected) == ("ka", False)


def test_breaks_ties_alphabetically_by_language(spark):
    tied_identifier = LanguageIdentifier.train(
        make_labelled_documents(spark, [("same text", "b"), ("same text", "a")])
    )
    assert [
        result[:2]
        for result in predict_languages(spark, tied_identifier, [(1, "text")])
    ] == [("a", 0.5)]


def test_empty_training_set_predicts_undetermined(spark):
    untrained = LanguageIdentifier.train(make_labelled_documents(spark, []))
    assert predict_languages(spark, untrained, []) == []
    assert [
        result.lang for result in predict_languages(spark, untrained, [(1, "text")])
    ] == ["und"]


def test_accuracy_on_held_out_sample_documents(spark, samples):
    data_dir = samples / "sf0.01"
    predictions = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    pairs = collect_sorted(
        predictions.where("held_out AND lang_pred != 'und'"), "lang", "lang_pred"
    )
    assert (
        len(pairs) > 250
        and np.mean([lang == predicted for lang, predicted in pairs]) >= 0.95
    )
