"""End-to-end pipeline tests on a synthetic corpus with injected test cases. The toxic term is a made-up word."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from labmeter.llm import queries
from labmeter.storage.scratch import create_local_df, materialize
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    needs_tokenizers,
    random_text,
)

pytestmark = needs_tokenizers


def write_corpus(spark, data_dir, rows, labels) -> str:
    make_documents(spark, rows, ", source string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def ids_of(docs) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id), "small" if doc_id < 40 else "web")
        for doc_id in range(300)
    ]
    toxic_rows = [
        (doc_id, random_text(doc_id) + " blargwhiff", "web")
        for doc_id in range(300, 360)
    ]
    duplicate_rows = [
        (400, random_text(7), "web"),
        (401, random_text("x", 2_000), "web"),
        (402, random_text("x", 2_000) + " too", "web"),
    ]
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 340)]
    data_dir = write_corpus(
        spark, tmp_path, clean_rows + toxic_rows + duplicate_rows, labels
    )

    stage_dfs = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        map(ids_of, stage_dfs)
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert set(raw_ids - non_toxic_ids) == set(range(300, 360))
    assert (
        set(non_toxic_ids - exact_dedup_ids),
        set(exact_dedup_ids - near_dedup_ids),
    ) == ({7}, {402})
    assert {mixed_ids[doc_id] for doc_id in range(8, 40)} == {3} and {
        mixed_ids[doc_id] for doc_id in range(40, 300)
    } == {0, 1}
    assert encoded_ids == mixed_ids and stage_dfs[-1].where("NOT lossless").isEmpty()


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    encoded_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS[:-2], [(None, None)])
    )
    assert ids_of(encoded_df) == Counter([2, 5, 5, 6, None])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
