"""Near-duplicate detection with SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

Fingerprints are deduplicated, then partitioned into shards by the top levels of each tree, which are
fitted on a sample. A fingerprint whose search radius crosses a boundary is also sent as a query to the
shards beyond it. Each shard builds and searches a subtree over its own fingerprints, so every close
pair is found. Tasks emit only enough edges to preserve connectivity, never all pairs of a dense cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labmeter.functions.columns import ColumnLike
from labmeter.llm.batches import (
    limit_batch_bytes,
    to_list_array,
    lengths_to_offsets,
    iter_sorted_groups,
)
from labmeter.llm.documents import document_key, select_documents_by_key, text_or_empty
from labmeter.llm.vantage import (
    HammingBall,
    VantageTree,
    hamming_distances,
    search_regions,
)
from labmeter.operators.components import connected_components, find_component_roots
from labmeter.operators.joins import salted_join
from labmeter.session import shuffle_partitions
from labmeter.storage.scratch import materialize

_SHINGLES_PER_BATCH = 1 << 15
_SAMPLE_PER_SHARD = 128
_MAX_SAMPLE = 4_000_000
_LEAF_SIZE = 128
_PACKET_SIZE = 256
_QUERIES_PER_BATCH = 1 << 18
_COMPARISONS_PER_BATCH = 1 << 17
_MAX_BUFFERED_EDGES = 1 << 20


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate detection settings. Shard sizes count distinct fingerprints and do not affect results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    min_shard_size: int = 8_192
    max_shard_size: int = 4_000_000


def fingerprint(text: ColumnLike, settings: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including repeats. A text shorter than a
    shingle counts as one shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        digests = [
            _compute_simhash(text.as_py(), settings.shingle_words, settings.seed)
            for text in texts
        ]
        return pa.array(np.frombuffer(b"".join(digests), dtype="<i8"))

    return simhash(text_or_empty(text).cast("binary"))


def near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest document id in the connected component. Texts without words share a component. Null ids are
    included but never label a component. Duplicate rows get the same result, other columns are ignored,
    and empty input produces empty output.
    """
    return _assign_components(docs, settings, id_col, text_col).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns of ``docs``."""
    distinct = _deduplicate_fingerprints(
        _compute_fingerprints(docs, settings, id_col, text_col)
    )
    retained_keys = (
        _with_representatives(distinct, settings)
        .where("first = leader")
        .select("first.document")
    )
    return select_documents_by_key(docs, retained_keys, id_col, text_col)


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` over distinct fingerprints that give the same components as all close pairs."""
    trees = _build_shard_trees(fingerprints, settings)
    return (
        fingerprints.select("fingerprint")
        .mapInArrow(
            partial(_route_to_shards, trees), "slot int, fingerprints array<long>"
        )
        .repartitionById(sum(tree.leaves for tree in trees), F.shiftright("slot", 1))
        .sortWithinPartitions("slot")
        .mapInArrow(partial(_search_shards, settings.max_distance), "a long, b long")
    )


def _assign_components(
    docs: DataFrame, settings: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    doc_fingerprints = _compute_fingerprints(docs, settings, id_col, text_col)
    components = _with_representatives(
        _deduplicate_fingerprints(doc_fingerprints), settings
    ).select("fingerprint", F.col("leader.document.doc_id").alias("component_id"))
    return salted_join(
        doc_fingerprints, components, ["fingerprint"], spread_by=["document"]
    )


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    return materialize(
        docs.select(
            document_key(id_col, text_col),
            fingerprint(text_col, settings).alias("fingerprint"),
        )
    )


def _deduplicate_fingerprints(doc_fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint with its ``first`` document, ordered by id with nulls last."""
    sort_key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    return materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )


def _with_representatives(distinct: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Add a ``leader`` column holding the first document in each fingerprint's connected component."""
    labels = connected_components(find_spanning_edges(distinct, settings)).toDF(
        "fingerprint", "component"
    )
    members = materialize(labels.join(distinct, "fingerprint"))
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        members, representatives, ["component"], spread_by=["fingerprint"]
    )
    return distinct.join(
        assignments.select("fingerprint", "leader"), "fingerprint", "left"
    ).withColumn("leader", F.coalesce("leader", "first"))


def _build_shard_trees(
    fingerprints: DataFrame, settings: SimHashConfig
) -> list[VantageTree]:
    """Fit the trees' top levels on a bounded sample. Sampling only affects shard balance; the search stays exact."""
    total = fingerprints.count()
    parallelism = min(
        shuffle_partitions(fingerprints.sparkSession), total // settings.min_shard_size
    )
    num_shards = max(parallelism, math.ceil(total / settings.max_shard_size))
    sample = np.empty(0, dtype=np.int64)
    if num_shards > 1:
        sample_modulus = math.ceil(
            total / min(num_shards * _SAMPLE_PER_SHARD, _MAX_SAMPLE)
        )
        sample_df = fingerprints.where(F.xxhash64("fingerprint") % sample_modulus == 0)
        sample = sample_df.select("fingerprint").toArrow()["fingerprint"].to_numpy()
    return [
        VantageTree.fit(sample.view(np.uint64), num_shards, region)
        for region in search_regions(settings.max_distance)
    ]


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        hash_batch = np.fromiter(
            hashes, dtype="<u8", count=min(_SHINGLES_PER_BATCH, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _route_to_shards(
    trees: Sequence[VantageTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to slot ``2s`` of shards that index it and slot ``2s + 1`` of others it queries.

    Distance is symmetric, so querying only higher-numbered shards finds every cross-shard pair. Shard ids
    are interleaved across trees, and fingerprints are packed into arrays to reduce the shuffled row count.
    """
    for values in _gathered(batch["fingerprint"] for batch in batches):
        for tree_index, tree in enumerate(trees):
            leaf_ids = tree.home(values)
            for leaf, rows in tree.reach(values):
                shard = leaf * len(trees) + tree_index
                for slot, slot_rows in enumerate(
                    [rows[leaf_ids[rows] == leaf], rows[leaf_ids[rows] < leaf]],
                    start=2 * shard,
                ):
                    sizes = np.diff(
                        [*range(0, len(slot_rows), _PACKET_SIZE), len(slot_rows)]
                    )
                    packets = to_list_array(values[slot_rows].view(np.int64), sizes)
                    yield pa.record_batch(
                        {
                            "slot": np.full(len(sizes), slot, np.int32),
                            "fingerprints": packets,
                        }
                    )


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one shard in memory at a time, then stream local and cross-shard queries against it."""
    regions = search_regions(radius)
    shard = None
    index_slot = None
    for slot, slot_batches in iter_sorted_groups(batches, "slot"):
        queries = _gathered(batch["fingerprints"].flatten() for batch in slot_batches)
        if slot % 2 == 0:
            queries, index_slot = list(queries), slot
            shard = _Shard(
                np.concatenate(queries), regions[slot // 2 % len(regions)], radius
            )
        elif slot - 1 != index_slot:
            continue
        for query_batch in queries:
            for a, b in shard.links(query_batch):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def _gathered(fingerprints: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    """Combine fingerprints into batches large enough for efficient tree traversal."""
    buffer = []
    for chunk in fingerprints:
        buffer.append(chunk.to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= _QUERIES_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


class _Shard:
    """In-memory index of a shard's fingerprints, sorted by leaf of a local vantage-point tree."""

    def __init__(
        self, fingerprints: np.ndarray, region: Sequence[HammingBall], radius: int
    ):
        self.radius = radius
        self.tree = VantageTree.fit(
            fingerprints, len(fingerprints) // _LEAF_SIZE, region
        )
        leaf_ids = self.tree.home(fingerprints)
        self.residents = fingerprints[np.argsort(leaf_ids)]
        self.offsets = lengths_to_offsets(
            np.bincount(leaf_ids, minlength=self.tree.leaves)
        )

    def links(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``(2, n)`` arrays of spanning edges connecting queries to all indexed fingerprints within the radius."""
        buffer, num_edges = [], 0
        for pairs in self._close_pairs(queries):
            buffer.append(pairs)
            num_edges += pairs.shape[1]
            if num_edges >= _MAX_BUFFERED_EDGES:
                yield _build_spanning_forest(np.hstack(buffer))
                buffer, num_edges = [], 0
        if num_edges:
            yield _build_spanning_forest(np.hstack(buffer))

    def _close_pairs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for leaf, rows in self.tree.reach(queries):
            candidates = self.residents[self.offsets[leaf] : self.offsets[leaf + 1]]
            batch_size = max(1, _COMPARISONS_PER_BATCH // max(1, len(candidates)))
            for start in range(0, len(rows), batch_size):
                query_batch = queries[rows[start : start + batch_size]]
                matches = np.flatnonzero(
                    hamming_distances(candidates[:, None], query_batch) <= self.radius
                )
                pairs = np.stack(
                    [
                        candidates[matches // len(query_batch)],
                        query_batch[matches % len(query_batch)],
                    ]
                )
                yield pairs[:, pairs[0] != pairs[1]]


def _build_spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Connect each fingerprint in ``pairs`` to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    roots = nodes[find_component_roots(*np.split(endpoints, 2), len(nodes))]
    return np.stack([nodes, roots])[:, nodes != roots]
