"""Connected components by iterative graph contraction.

Each iteration merges every node into a connected node of lower random rank and rewrites the edges. This
shrinks the graph by a constant factor, even for long chains (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Each task merges the nodes connected within its own partition,
which avoids most iterations. Joins on node are salted to prevent skew from high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labmeter.operators.joins import lookup_join
from labmeter.storage.scratch import materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers in memory.
_BATCHES_IN_MEMORY = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)``. Nodes are non-null strings, numbers or structs.

    Returns ``(node, component)``, where ``component`` is an arbitrary label shared by connected nodes.
    To include an isolated node, give it a self-loop.
    """
    node_type = edges_df.schema["a"].dataType
    if isinstance(node_type, StructType):
        labels_df = connected_components(
            edges_df.withColumns({endpoint: F.to_json(endpoint) for endpoint in "ab"})
        )
        return labels_df.withColumn("node", F.from_json("node", node_type))

    mappings = []
    edges_df = materialize(edges_df.select("a", "b"))
    for seed in count():
        mappings.append(materialize(_choose_merges(edges_df, seed)))
        edges_df = materialize(_contract_edges(edges_df, mappings[-1]))
        if edges_df.isEmpty():
            break

    # Later iterations have fewer nodes, so resolving labels in reverse order keeps the joins small.
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = lookup_join(
            mapping_df,
            labels_df.toDF("component", "final"),
            ["component"],
            spread_by=["node"],
            how="left",
        )
        labels_df = resolved_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df


def _choose_merges(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked connected node found within any single partition."""
    ranked_df = edges_df.withColumns(
        {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    return (
        ranked_df.mapInArrow(
            _label_partition, f"node {node_type}, component {node_type}, rank long"
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "component"))["component"].alias("component"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Remap edges to their merged nodes, dropping self-loops and duplicates."""
    for endpoint in "ab":
        edges_df = lookup_join(
            edges_df,
            mapping_df.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=["a", "b"],
        )
    return (
        edges_df.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffer := list(islice(batches, _BATCHES_IN_MEMORY)):
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in buffer]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), dtype=np.int64)
        ranks[codes] = np.concatenate(
            [batch[f"rank_{endpoint}"] for endpoint in "ab" for batch in buffer]
        )

        # Renumber nodes in rank order so the lowest index has the lowest rank.
        rank_order = np.argsort(ranks)
        src, dst = np.split(np.argsort(rank_order)[codes], 2)
        roots = rank_order[find_component_roots(src, dst, len(nodes))]
        labels = {
            "node": nodes.take(rank_order),
            "component": nodes.take(roots),
            "rank": ranks[roots],
        }
        yield pa.record_batch(labels)


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node in ``0..num_nodes-1``, return the lowest node index in its connected component."""
    parent = np.arange(num_nodes)
    while not np.array_equal(parent[src], parent[dst]):
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return parent
