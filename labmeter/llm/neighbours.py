"""Approximate nearest neighbour search by inner product, over a sharded graph index.

Vectors are hash-partitioned into shards, so dense regions and heavily duplicated vectors do not cause
skew. Each shard becomes one row of an index table, holding its vectors and its graph as flat
arrays. Queries are replicated to every shard in blocks, and the shards' top results are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    iter_sorted_groups,
)
from labmeter.llm.hnsw import HnswGraph
from labmeter.storage.scratch import new_scratch_path, write_and_reload

_INDEX_SCHEMA = (
    "shard int, dimension int, degree int, beam int, vectors array<double>, neighbours array<int>, "
    "ids array<long>, ids_per_node array<int>"
)
_MAX_SHARD_BYTES = 1 << 27
_QUERIES_PER_BLOCK = 1024
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 128, 20


@dataclass(frozen=True)
class GraphSettings:
    """Index build settings.

    Each shard uses its last vectors as held-out queries before inserting them, comparing with an exact scan.
    It stores the narrowest beam that reaches ``recall``, so hard data and large shards cost time, not recall.

    Every query searches every shard, so by default shard size grows with the square root of the vector count,
    from 10,000 vectors to about 128 MB. ``shard_size`` overrides the number of vectors per shard.
    """

    recall: float = 0.96
    shard_size: int | None = None
    degree: int = 16
    build_beam: int = 64

    def shards_for(self, num_vectors: int, dimension: int) -> int:
        max_size = _MAX_SHARD_BYTES // (8 * (dimension + 2 * self.degree))
        size = self.shard_size or min(
            max(40 * math.sqrt(num_vectors), 10_000), max_size
        )
        return max(1, math.ceil(num_vectors / size))


@dataclass(frozen=True)
class VectorIndex:
    """A persisted vector index, with one row per shard.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite component,
    are dropped from both the index and the queries. So are vectors whose dimension differs from the most
    common one. Identical rows are deduplicated; rows that share only the id are kept separate.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        settings: GraphSettings = GraphSettings(),
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> VectorIndex:
        """Index every valid row and write the index to ``path``, which must not exist yet."""
        valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
        dimension_counts = valid_vectors.groupBy(
            F.size("vector").alias("dimension")
        ).count()
        dimension, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        num_shards = settings.shards_for(num_vectors, dimension)
        graphs = (
            valid_vectors.where(F.size("vector") == dimension)
            .distinct()
            .withColumn("shard", F.pmod("key", F.lit(num_shards)).cast("int"))
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", "key")
            .mapInArrow(partial(_build_shards, settings, num_shards), _INDEX_SCHEMA)
        )
        return cls(write_and_reload(graphs, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VectorIndex:
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        exact: bool = False,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return the top ``k`` neighbours found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the exact inner product in double precision, and ties go to the smaller id. With
        ``exact``, each shard runs a brute-force scan instead of a graph search.
        """
        max_shard_id, dimension = self.shards.agg(
            F.max("shard"), F.max("dimension")
        ).first()
        num_shards = 1 + (max_shard_id or 0)
        query_blocks = (
            _filter_valid_vectors(queries, id_col, vector_col)
            .where(F.size("vector") == (dimension or 0))
            .distinct()
            .mapInArrow(
                _pack_queries,
                "query_ids array<long>, query_keys array<long>, queries array<double>",
            )
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))))
        )
        # A shard's index row sorts first, so its task loads the graph once and then streams the query blocks.
        candidates = (
            self.shards.unionByName(query_blocks, allowMissingColumns=True)
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", F.col("dimension").asc_nulls_last())
            .mapInArrow(
                partial(_search_shards, k, exact, skip_own_id),
                "query_id long, query_key long, vec_id long, score double",
            )
        )
        rank_window = Window.partitionBy("query_id", "query_key").orderBy(
            F.desc("score"), "vec_id"
        )
        return candidates.select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        ).where(F.col("rank") <= k)

    def recall(self, queries: DataFrame, k: int, **options) -> float:
        """Compute recall@k: the fraction of the true ``k`` nearest neighbours that :meth:`search` finds."""
        approximate = self.search(queries, k, **options).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        exact = self.search(queries, k, exact=True, **options)
        joined = exact.join(approximate.distinct(), ["query_id", "vec_id"], "left")
        hits, total = joined.agg(F.count("hit"), F.count("*")).first()
        return hits / total if total else 1.0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a :class:`VectorIndex` in the scratch directory and search it, excluding each query's own id."""
    index = VectorIndex.build(
        vectors,
        new_scratch_path(vectors.sparkSession, "graphs"),
        settings,
        id_col,
        vector_col,
    )
    return index.search(queries, k, id_col=id_col, vector_col=vector_col)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col("vector")
    return (
        df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
        )
        .where(F.col("id").isNotNull())
        .where(
            F.forall(vector, lambda x: F.abs(x) < math.inf)
            & F.exists(vector, lambda x: x != 0)
        )
        .withColumn("key", F.xxhash64("id", "vector"))
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_single_list_array(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), [values.size])


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale and cast to float32 so that products neither overflow nor underflow. Rankings are preserved."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shards(
    settings: GraphSettings, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in iter_sorted_groups(batches, "shard"):
        rows = pa.concat_batches(list(shard_batches))
        vectors = _to_matrix(rows["vector"])
        ids = rows["id"].to_numpy()
        # Duplicate vectors share a node; otherwise they would fill each other's neighbour lists.
        _, first_indices, inverse = np.unique(
            vectors, axis=0, return_index=True, return_inverse=True
        )
        node_indices = np.argsort(np.argsort(first_indices))[inverse.ravel()]
        unique_vectors = vectors[np.sort(first_indices)]
        graph, beam = _build_calibrated_graph(
            _scale_to_float32(unique_vectors), settings, shards
        )
        metadata = {
            "shard": shard,
            "dimension": vectors.shape[1],
            "degree": settings.degree,
            "beam": beam,
        }
        yield pa.record_batch(
            {name: pa.array([value], pa.int32()) for name, value in metadata.items()}
            | {
                "vectors": _to_single_list_array(unique_vectors),
                "neighbours": _to_single_list_array(graph.neighbours),
                "ids": _to_single_list_array(ids[np.lexsort((ids, node_indices))]),
                "ids_per_node": _to_single_list_array(
                    np.bincount(node_indices).astype(np.int32)
                ),
            }
        )


def _build_calibrated_graph(
    vectors: np.ndarray, settings: GraphSettings, shards: int
) -> tuple[HnswGraph, int]:
    """Build a graph and calibrate its beam width. More shards mean fewer neighbours in each, so a narrower beam."""
    graph = HnswGraph(vectors, settings.degree)
    holdout_start = len(vectors) - min(_TRIAL_QUERIES, len(vectors) // 10)
    graph.insert(0, holdout_start, settings.build_beam)
    shard_k = min(1 + math.ceil(_TRIAL_NEIGHBOURS / shards), _TRIAL_NEIGHBOURS)
    beam = graph.beam_for(
        settings.recall,
        shard_k,
        vectors[holdout_start:],
        holdout_start,
        beam=2 * _TRIAL_NEIGHBOURS,
    )
    graph.insert(holdout_start, len(vectors), settings.build_beam)
    return graph, beam


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            block = batch[start : start + _QUERIES_PER_BLOCK]
            arrays = (
                block["id"].to_numpy(),
                block["key"].to_numpy(),
                _to_matrix(block["vector"]),
            )
            yield pa.record_batch(
                [*map(_to_single_list_array, arrays)],
                names=["query_ids", "query_keys", "queries"],
            )


def _search_shards(
    k: int, exact: bool, skip_own_id: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in iter_sorted_groups(batches, "shard"):
        rows = (batch[i : i + 1] for batch in shard_batches for i in range(len(batch)))
        first_row = next(rows)
        if first_row["dimension"].null_count:
            continue
        shard = _Shard(first_row)
        for block in rows:
            yield shard.answer(block, k, exact, skip_own_id)


class _Shard:
    def __init__(self, row: pa.RecordBatch):
        self.vectors = _to_matrix(row["vectors"]).reshape(
            -1, row["dimension"][0].as_py()
        )
        self.graph = HnswGraph(
            _scale_to_float32(self.vectors),
            row["degree"][0].as_py(),
            _to_matrix(row["neighbours"])[0],
        )
        self.ids = _to_matrix(row["ids"])[0]
        self.ids_per_node = _to_matrix(row["ids_per_node"])[0]
        self.beam = row["beam"][0].as_py()
        self.first_id = lengths_to_offsets(self.ids_per_node)

    def answer(
        self, block: pa.RecordBatch, k: int, exact: bool, skip_own_id: bool
    ) -> pa.RecordBatch:
        """Return this shard's top ``k`` results for each query in a block."""
        query_ids = _to_matrix(block["query_ids"])[0]
        query_keys = _to_matrix(block["query_keys"])[0]
        queries = _to_matrix(block["queries"]).reshape(len(query_ids), -1)
        beam = math.ceil(self.beam * max(1, k / _TRIAL_NEIGHBOURS))
        hits = (
            self._scan(queries, k + 1)
            if exact
            else self.graph.search(_scale_to_float32(queries, axis=1), beam)
        )
        query_indices, nodes = np.nonzero(hits >= 0)[0], hits[hits >= 0]
        # Sum in component order so that equal vectors get exactly the same score in every shard.
        scores = sum(
            query[query_indices] * stored[nodes]
            for query, stored in zip(queries.T, self.vectors.T)
        )

        # A node's ids are sorted and tie on score, so keep only the first k, plus one in case of a self-match.
        counts = np.minimum(self.ids_per_node[nodes], k + 1)
        starts = np.repeat(
            self.first_id[nodes] - lengths_to_offsets(counts)[:-1], counts
        )
        ids = self.ids[starts + np.arange(len(starts))]
        query_indices, scores = np.repeat(query_indices, counts), np.repeat(
            scores, counts
        )

        order = np.lexsort((ids, -scores, query_indices))
        if skip_own_id:
            order = order[(ids != query_ids[query_indices])[order]]
        query_starts = find_run_starts(query_indices[order])
        ranks = np.arange(len(order)) - np.repeat(
            query_starts, np.diff(query_starts, append=len(order))
        )
        top_k = order[ranks < k]
        return pa.record_batch(
            {
                "query_id": query_ids[query_indices[top_k]],
                "query_key": query_keys[query_indices[top_k]],
                "vec_id": ids[top_k],
                "score": scores[top_k],
            }
        )

    def _scan(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Find each query's ``k`` nearest nodes by brute force, breaking ties by the smaller id."""
        min_ids = self.ids[self.first_id[:-1]]
        return np.stack(
            [np.lexsort((min_ids, -(self.vectors @ query)))[:k] for query in queries]
        )
