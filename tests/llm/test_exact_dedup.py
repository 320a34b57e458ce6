from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark import TaskContext

from labmeter.llm import exact_dedup, queries
from labmeter.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.builders import configured
from tests.compare import assert_same_table, sort_rows, explain_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, run_statement, make_documents


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    return sort_rows(
        (
            doc_id,
            canonical_id,
            len(ids),
            doc_id == canonical_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for canonical_id in [
            max((candidate for candidate in ids if candidate is not None), default=None)
        ]
        for doc_id in ids
    )


def test_groups_edge_case_rows_by_exact_text(spark):
    assert collect_sorted(
        exact_duplicates(make_documents(spark, EDGE_CASE_ROWS), block_bytes=50_000)
    ) == reference_dedup(EDGE_CASE_ROWS)


def test_distinguishes_texts_that_share_blocks_across_partitions(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aé", k=rng.randrange(9))) for _ in range(600)] + [
        "aaaaaa"
    ] * 300
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted(
            exact_duplicates(make_documents(spark, enumerate(texts)), block_bytes=2)
        )
    assert actual == reference_dedup(list(enumerate(texts)))


def test_assigns_distinct_ids_on_hash_collision(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda: 0})
    )
    colliding = pa.record_batch(
        {"content": [b"a", b"a", b"b", b"c", b"d", b"e"], "order": [1, 1, 1, 2, 3, 3]}
    )
    *id_batches, boundaries = exact_dedup._assign_partition_ids(
        iter([colliding[:1], colliding[1:5], colliding[5:]])
    )
    assert [
        content_id for batch in id_batches for content_id in batch["name"].to_pylist()
    ] == [1, 1, 2, 3, 4, 5]
    assert boundaries.to_pydict() == {
        "name": [1, 2, 4, 5],
        "border_content": [b"a", b"b", b"d", b"e"],
    }


def test_keeps_one_unchanged_row_per_text(spark):
    docs = make_documents(spark, EDGE_CASE_ROWS[:-2])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes and deduplicated.exceptAll(docs).isEmpty()
    assert collect_sorted(deduplicated, "doc_id") == [
        (2,),
        (3,),
        (5,),
        (5,),
        (6,),
        (None,),
    ]


def test_dropping_duplicates_shuffles_full_rows_once(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_nodes = explain_plan(
            drop_exact_duplicates(make_documents(spark, EDGE_CASE_ROWS[:5])),
            "formatted",
        ).split("\n\n")
    assert sum(") Exchange" in node and "row#" in node for node in plan_nodes) == 1


@pytest.mark.parametrize("operator", [exact_duplicates, drop_exact_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.01"
    assert_same_table(
        queries.exact_copies(spark, data_dir).toArrow(),
        run_statement(data_dir, "exact_copies", "documents"),
    )
