"""Weighted PageRank over multiple independent graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labmeter.operators.joins import join_aggregate
from labmeter.session import shuffle_partitions
from labmeter.storage.scratch import materialize

_STEPS_PER_CHECKPOINT = 7


def pagerank(
    edges: DataFrame, graph_col: str, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank over the edges ``(source, target, weight)`` for each value of ``graph_col``.

    Scores are initialised uniformly and always sum to 1 per graph. In each iteration a node distributes
    ``damping`` of its score along its outgoing edges, in proportion to their weights. The rest, or all of
    it for a dangling node, is distributed uniformly over all nodes. Returns ``(graph_col, node, score)``.
    """
    # The null teleport node links to every node, so salt its transitions and replicate its score to every salt.
    num_salts = shuffle_partitions(edges.sparkSession)
    salt = F.when(
        F.isnull("source"), F.pmod(F.hash("target"), F.lit(num_salts))
    ).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(F.isnull("_node"), num_salts - 1).otherwise(0))
    )
    join_condition = F.expr(
        f"`{graph_col}` = _graph AND source <=> _node AND _salt = _reached"
    )

    transitions = materialize(
        _build_transitions(edges, graph_col, damping).withColumn("_salt", salt)
    )
    scores = (
        transitions.where(F.isnull("source"))
        .select(graph_col, "source", F.lit(1.0).alias("score"))
        .distinct()
    )
    # The teleport node starts with the entire score, so the first step only sets the uniform initial scores.
    for step in range(1, iterations + 2):
        salted_scores = scores.toDF("_graph", "_node", "score").withColumn(
            "_reached", exploded_salts
        )
        scores = (
            transitions.join(salted_scores, join_condition)
            .groupBy(graph_col, F.col("target").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.where(F.isnotnull("node"))


def _build_transitions(edges: DataFrame, graph_col: str, damping: float) -> DataFrame:
    """Build the transition matrix: the share of each source's score sent to each target in one step.

    Each graph has a null teleport node that holds the score to distribute uniformly in the next step.
    When a node receives score, the part it will not send along edges is credited to the teleport node in
    the same step. Each step is then a single join and sum, with no separate pass to compute the total.
    """
    endpoints = edges.select(
        graph_col,
        F.posexplode(F.array("source", "target")).alias("side", "node"),
        "weight",
    )
    nodes = materialize(
        endpoints.groupBy(graph_col, "node").agg(
            F.sum(F.when(F.col("side") == 0, F.col("weight"))).alias("outgoing")
        )
    )
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), [graph_col, "source"]
    ).select(
        graph_col,
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    from_teleport = join_aggregate(
        nodes, nodes.groupBy(graph_col).count(), [graph_col]
    ).select(
        graph_col, F.col("node").alias("target"), (1 / F.col("count")).alias("share")
    )
    to_nodes = edge_transitions.unionByName(from_teleport, allowMissingColumns=True)

    teleport_probability = F.when(F.isnull("outgoing"), 1.0).otherwise(1 - damping)
    to_teleport = (
        to_nodes.join(nodes.withColumnRenamed("node", "target"), [graph_col, "target"])
        .groupBy(graph_col, "source")
        .agg(F.sum(F.col("share") * teleport_probability).alias("share"))
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True)
