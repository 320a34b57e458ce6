from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from labmeter.llm import queries
from labmeter.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
)
from labmeter.llm.vantage import VantageTree, search_regions
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        dtype=np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def all_close_pairs(fingerprints: list[int], radius: int = 3) -> list[tuple[int, int]]:
    array = np.array(fingerprints, dtype=np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(array[:, None] ^ array) <= radius)
    ]


def reference_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: frozenset(members) for node, members in components.items()}


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(fingerprints, all_close_pairs(fingerprints))
    canonical_ids = {}
    for doc_id, fingerprint in sort_rows(zip((row[0] for row in rows), fingerprints)):
        canonical_ids.setdefault(components[fingerprint], doc_id)
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", canonical_ids[components[fingerprint]])
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )


def chained_and_clustered_fingerprints(count: int) -> list[int]:
    rng = random.Random(1)

    def flip_random_bits(fingerprint: int, num_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(count)]
    for _ in range(count):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.randint(1, 5))
        )
    return sorted(
        {
            *fingerprints,
            *(
                flip_random_bits(fingerprints[0], rng.randint(1, 3))
                for _ in range(count)
            ),
        }
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "ONE\x0btwo"),
        (8, "ÉÉ x"),
        (9, "éé x"),
        (10, "a b c a b c d"),
    ]
    assert collect_sorted(
        near_duplicates(make_documents(spark, rows))
    ) == reference_dedup(rows)


def test_sample_corpus_matches_brute_force(spark, samples):
    rows = collect_sorted(
        queries.read_table(spark, samples / "sf0.01", "documents"), "doc_id", "text"
    )
    assert collect_sorted(
        queries.near_copies(spark, samples / "sf0.01")
    ) == reference_dedup(rows)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_spanning_edges_preserve_components_across_shards(spark, radius):
    fingerprints = chained_and_clustered_fingerprints(1_500)
    fingerprints_df = spark.createDataFrame(
        pa.table(
            {"fingerprint": np.array(fingerprints, dtype=np.uint64).view(np.int64)}
        )
    )
    edges = collect_sorted(
        find_spanning_edges(
            fingerprints_df, SimHashConfig(max_distance=radius, max_shard_size=300)
        )
    )
    pairs = all_close_pairs(fingerprints, radius)
    assert reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == reference_components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 2


def test_vantage_trees_prune_most_comparisons_without_missing_neighbours():
    fingerprints = np.array(chained_and_clustered_fingerprints(1_000), dtype=np.uint64)
    candidate_mask = np.zeros((len(fingerprints), len(fingerprints)), dtype=bool)
    for region in search_regions(3):
        tree = VantageTree.fit(fingerprints, 256, region)
        assigned_leaves = tree.home(fingerprints)
        for leaf, row_indices in tree.reach(fingerprints):
            candidate_mask[np.ix_(row_indices, assigned_leaves == leaf)] = True
    assert (
        candidate_mask[
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
        ].all()
        and candidate_mask.mean() < 0.2
    )


def test_fingerprints_with_identical_high_bits_are_partitioned_evenly():
    fingerprints = np.random.default_rng(0).integers(2**32, size=4_000, dtype=np.uint64)
    for region in search_regions(3):
        assert (
            np.bincount(
                VantageTree.fit(fingerprints, 16, region).home(fingerprints)
            ).max()
            < 500
        )


def test_dedup_keeps_one_row_with_smallest_id_per_component(spark):
    long_text = random_text(1, 3_000)
    docs = make_documents(
        spark,
        [
            (None, long_text),
            (7, long_text),
            (5, long_text + " end"),
            (5, long_text + " end"),
            (6, random_text(2)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and collect_sorted(
        deduplicated_df, "doc_id"
    ) == [(5,), (6,)]


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents(spark, [])).collect() == []
