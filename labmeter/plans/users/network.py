"""User graph analytics: identity resolution and booking delegation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.numbers import default_zero
from labmeter.operators.components import connected_components
from labmeter.operators.joins import join_aggregate
from labmeter.operators.pagerank import pagerank
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.directory import users
from labmeter.views.events import USER_KEY
from labmeter.views.reservations import is_creation


def user_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve logins to people across renames and tenants by matching usernames and emails, ignoring case.

    ``person`` is the cluster's first lowercased username or email in byte order.
    """
    username = F.lower("username")
    email = F.when(F.col("email") != "", F.lower("email")).otherwise(username)
    # Identifiers are nodes and each user is one edge, avoiding a pairwise blowup on widely shared emails.
    edges = users(Lab.open(spark, source)).select(
        *USER_KEY, username.alias("a"), email.alias("b")
    )
    resolved_users = edges.join(
        connected_components(edges).withColumnRenamed("node", "a"), "a"
    )
    clusters = resolved_users.groupBy("component").agg(
        F.min(F.least("a", "b")).alias("person"),
        F.count("*").alias("logins"),
        F.count_distinct("fqdn").alias("tenants"),
    )
    return join_aggregate(resolved_users, clusters, ["component"]).select(
        *USER_KEY, "person", "logins", "tenants"
    )


def booking_delegation_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each tenant's users by how much others rely on them to book devices, directly or indirectly.

    The score is PageRank over edges from each reservation's holder to its creator.
    ``booked_for`` is the number of distinct people a user has booked for.
    """
    edges = materialize(
        Lab.open(spark, source)
        .reservation_events.where(is_creation() & F.isnotnull("reservation_id"))
        .withColumns({"source": F.lower("reserved_to"), "target": F.lower("username")})
        .where(F.col("source") != F.col("target"))
        .groupBy("fqdn", "source", "target")
        .agg(F.count_distinct("reservation_id").alias("weight"))
    )
    in_degrees = edges.groupBy("fqdn", F.col("target").alias("username")).count()
    return (
        pagerank(edges, "fqdn", iterations, damping)
        .withColumnRenamed("node", "username")
        .join(in_degrees, USER_KEY, "left")
        .select(*USER_KEY, "score", default_zero("count").alias("booked_for"))
    )
