from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labmeter.llm import queries
from labmeter.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.builders import configured
from tests.compare import collect_sorted
from tests.llm.corpus import LONG_TEXT, make_documents


def make_corpus(spark, **sizes: list[int]):
    rows = [
        ("w " * size, None if source == "null" else source)
        for source in sizes
        for size in sizes[source]
    ]
    return make_documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], ", source string"
    )


def totals_by_source(plan) -> dict:
    return {
        row[0]: row[1:]
        for row in collect_sorted(
            plan.groupBy("source").agg(F.max("target"), F.sum("taken"))
        )
    }


def test_fully_redistributes_excess_over_source_caps(spark):
    # "B" would get 385 of the 1,000 words but is capped at 30. Redistributing the excess pushes "a" to its cap too.
    docs = make_corpus(spark, B=[1] * 10, a=[1] * 70, é=[1] * 620, null=[1] * 300)
    actual = totals_by_source(plan_mix(docs, MixConfig(round_robin_weights([5, 2, 1]))))
    uncapped_totals = {
        "é": (pytest.approx(760 / 6), 127),
        None: (pytest.approx(760 * 5 / 6), 633),
    }
    assert actual == {"B": (30, 30), "a": (210, 210), **uncapped_totals}


def test_hot_source_samples_are_within_half_a_document_of_target_and_nested_across_budgets(
    spark,
):
    rng = random.Random(0)
    docs = make_corpus(
        spark, hot=[rng.randint(1, 40) for _ in range(20_000)], unlisted=[5]
    )
    copy_counts = []
    for budget in (0.3, 0.3004, 1.5):
        plan = plan_mix(docs, MixConfig(named_weights({"hot": 1}), budget))
        totals = totals_by_source(plan)
        assert abs(totals["hot"][0] - totals["hot"][1]) <= 20 and totals[
            "unlisted"
        ] == (0, 0)
        copy_counts.append(Counter(dict(collect_sorted(plan, "doc_id", "copies"))))
    assert copy_counts[0] < copy_counts[1] < copy_counts[2]


def test_mix_replicates_unchanged_rows_as_planned_regardless_of_partitioning(spark):
    docs = make_corpus(spark, a=[3] * 20, null=[2] * 200)
    config = MixConfig(named_weights({"a": 1, None: 2}), seed=7)
    mixed = mix_sources(docs.repartition(5), config)
    assert mixed.dtypes == docs.dtypes and mixed.subtract(docs).isEmpty()
    planned_copies = Counter(
        dict(collect_sorted(plan_mix(docs, config), "doc_id", "copies"))
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted(mixed, "doc_id"))
        == planned_copies
    )
    assert set(planned_copies.values()) == {0, 1, 2, 3}


def test_targets_match_iterative_redistribution_for_many_sources_without_broadcast(
    spark,
):
    rng = random.Random(1)
    sizes = {
        f"host{i}.example": [int(rng.lognormvariate(1, 1.5))] * 2 for i in range(1_000)
    }
    weights = {
        source: [5, 2, 1][index % 3] for index, source in enumerate(sorted(sizes))
    }
    expected = dict.fromkeys(sizes, 0.0)
    excess = sum(map(sum, sizes.values()))
    while excess > 1e-9:
        uncapped_sources = [
            source for source in sizes if expected[source] < 3 * sum(sizes[source])
        ]
        share = excess / sum(map(weights.get, uncapped_sources))
        excess = 0
        for source in uncapped_sources:
            allocation = expected[source] + share * weights[source]
            expected[source] = min(allocation, 3 * sum(sizes[source]))
            excess += allocation - expected[source]

    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        actual = totals_by_source(
            plan_mix(
                make_corpus(spark, **sizes), MixConfig(round_robin_weights([5, 2, 1]))
            )
        )
    assert {source: target for source, (target, _) in actual.items()} == pytest.approx(
        expected
    )
    assert all(
        abs(target - sampled) <= sizes[source][0] / 2
        for source, (target, sampled) in actual.items()
    )


def test_edge_case_rows_have_well_defined_sizes(spark):
    rows = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        *[(None, "a b\x0bc", "x")] * 2,
        (3, LONG_TEXT, None),
    ]
    plan = plan_mix(
        make_documents(spark, rows, ", source string"),
        MixConfig(round_robin_weights([1])),
    )
    assert collect_sorted(plan.drop("source")) == [
        (1, 0, 0, 0.0, 0, 0),
        (2, 0, 0, 0.0, 0, 0),
        (3, 60_000, 60_000, 59_992.0, 60_000, 1),
        *[(None, 2, 4, 12.0, 6, 3)] * 2,
    ]


def test_oversized_budget_is_limited_by_source_caps(spark):
    plan = plan_mix(
        make_corpus(spark, a=[2], b=[5]),
        MixConfig(round_robin_weights([1, 9]), budget=10),
    )
    assert totals_by_source(plan) == {"a": (6, 6), "b": (15, 15)}


@pytest.mark.parametrize("operator", [plan_mix, mix_sources])
def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(make_corpus(spark), MixConfig(round_robin_weights([1]))).collect()
        == []
    )


def test_sample_corpus_mix_is_close_to_targets(spark, samples):
    plan = queries.source_mix(spark, samples / "sf0.01").toPandas()
    sources = plan.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    assert ((sources.target - sources.taken).abs() <= sources.longest / 2).all()
    assert (plan.taken <= 3 * plan["size"]).all()
