from __future__ import annotations

import math

import numpy as np
import pytest

from labmeter.llm import queries
from labmeter.llm.hnsw import HnswGraph
from labmeter.llm.neighbours import GraphSettings, VectorIndex, nearest_neighbours
from labmeter.storage.scratch import create_local_df
from tests.compare import collect_sorted
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Validate scores and ranking, then return the mean recall@k. IDs are row indices into ``vectors``."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores = np.array(
            [math.fsum(products) for products in vectors * vectors[query_id]]
        )
        expected_ids = [
            row for row in np.argsort(-scores, kind="stable") if row != query_id
        ][:k]
        ranks, ids, actual_scores = zip(
            *(row[1:] for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1)) and actual_scores == pytest.approx(
            scores[list(ids)], rel=1e-12
        )
        assert sorted(
            zip(actual_scores, ids), key=lambda pair: (-pair[0], pair[1])
        ) == list(zip(actual_scores, ids))
        recalls.append(len(set(ids) & set(expected_ids)) / k)
    return np.mean(recalls)


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "a third are copies", "tight clusters"]
)
def test_sharded_search_meets_recall_target(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 32))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(3_000, 1))
    elif shape == "a third are copies":
        vectors[::3] = vectors[0]
    elif shape == "tight clusters":
        vectors = vectors[rng.integers(12, size=3_000)] + 0.02 * vectors
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        20,
        GraphSettings(shard_size=1_000),
    )
    assert recall(collect_sorted(neighbours_df), vectors, 20) >= 0.95


def test_sample_embeddings_meet_recall_target(spark, samples):
    vectors = np.array(
        [
            row[1]
            for row in collect_sorted(
                queries.read_table(spark, samples / "sf0.1", "embeddings")
            )
        ]
    )
    assert (
        recall(
            collect_sorted(queries.nearest_embeddings(spark, samples / "sf0.1")),
            vectors,
            20,
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "target, lowest, highest", [(0.1, 0.1, 0.8), (0.95, 0.92, 1.0)]
)
def test_sparse_graph_tunes_beam_width_to_recall_target(
    spark, tmp_path, target, lowest, highest
):
    vectors = np.random.default_rng(0).normal(size=(2_000, 32))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    sparse_index = VectorIndex.build(
        embeddings_df,
        f"{tmp_path}/index",
        GraphSettings(target, shard_size=1_000, degree=3),
    )
    query_df = embeddings_df.where("vec_id % 20 = 0")
    assert (
        recall(
            collect_sorted(sparse_index.search(query_df, 20, exact=True)), vectors, 20
        )
        == 1
    )
    actual_recall = recall(
        collect_sorted(sparse_index.search(query_df, 20)), vectors, 20
    )
    assert lowest <= actual_recall <= highest and sparse_index.recall(
        query_df, 20
    ) == pytest.approx(actual_recall)


def test_shard_size_grows_with_vector_count_up_to_byte_limit():
    sizes = [
        count / GraphSettings().shards_for(count, 768)
        for count in (10**4, 25 * 10**4, 10**10)
    ]
    assert sizes == [
        10_000,
        pytest.approx(20_000, rel=0.05),
        pytest.approx(21_000, rel=0.01),
    ]


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-1e100, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors, start=10), (None, [9.0, 9.0]), *valid_rows]
    )
    VectorIndex.build(embeddings_df, f"{tmp_path}/index", GraphSettings(shard_size=1))
    index = VectorIndex.open(spark, f"{tmp_path}/index")
    query_df = embeddings_df.where("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 4")
    assert collect_sorted(index.search(query_df, 20)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1e100),
    ]
    assert collect_sorted(
        index.search(query_df, 3, skip_own_id=False), "rank", "vec_id"
    ) == [(1, 2), (2, 3), (3, 1)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        nearest_neighbours(
            embeddings(spark, rows), embeddings(spark, rows), 5
        ).collect()
        == []
    )


def test_hnsw_edges_are_unique_and_stay_within_layer():
    graph = HnswGraph(
        np.random.default_rng(0).normal(size=(700, 8)).astype(np.float32), degree=4
    )
    graph.insert(0, 700, beam=16)
    assert [layer.shape for layer in graph.layers] == [
        (700, 8),
        (175, 4),
        (44, 4),
        (11, 4),
        (3, 4),
    ]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row >= 0].tolist()
            assert (
                neighbours
                and node not in neighbours
                and max(neighbours) < len(layer)
                and len(set(neighbours)) == len(neighbours)
            )
