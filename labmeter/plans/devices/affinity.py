"""Affinity analysis of devices that are used together."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import month_start
from labmeter.operators.components import connected_components
from labmeter.operators.joins import join_aggregate
from labmeter.session import shuffle_partitions
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.directory import with_model
from labmeter.views.events import DEVICE_KEY, USER_KEY, DEVICE_USER_KEY, valid_sessions


def device_sharing_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the connected components of the graph of users and devices linked by sessions.

    There is one row per member. Each cluster is named after its first device in byte order.
    """
    edges = (
        valid_sessions(Lab.open(spark, source).device_events)
        .dropna(subset=DEVICE_USER_KEY)
        .select(*DEVICE_KEY, F.lower("username").alias("username"))
        .distinct()
        .select(
            _node_struct("user", "username").alias("a"),
            _node_struct("device", "handset_id").alias("b"),
        )
    )
    members = connected_components(edges).select("node.*", "component")
    is_device = F.col("kind") == "device"
    clusters = members.groupBy("component").agg(
        F.min(F.when(is_device, F.col("name"))).alias("cluster"),
        F.count_if(~is_device).alias("cluster_users"),
        F.count_if(is_device).alias("cluster_devices"),
    )
    return join_aggregate(members, clusters, ["component"]).drop("component")


def _node_struct(kind: str, name_col: str) -> Column:
    return F.struct("fqdn", F.lit(kind).alias("kind"), F.col(name_col).alias("name"))


def device_model_bundles(
    spark: SparkSession, source: Source, min_baskets: int = 3, one_in: int = 500
) -> DataFrame:
    """Return frequent itemsets of two or more device models used in the same month, across all tenants.

    A basket is the set of models one user tested on in one month. An itemset must appear in at least
    ``min_baskets`` baskets and have a support of at least ``1 / one_in``.
    """
    lab = Lab.open(spark, source)
    monthly_usage = (
        valid_sessions(lab.device_events)
        .dropna(subset="username")
        .select(
            *DEVICE_KEY,
            F.lower("username").alias("username"),
            month_start("event_time").alias("month"),
        )
        .distinct()
    )
    # Basket size is bounded by the number of distinct models.
    items = F.collect_set("model").alias("items")
    baskets = materialize(
        with_model(monthly_usage, lab)
        .groupBy(*USER_KEY, "month")
        .agg(items)
        .select("items")
    )
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(num_baskets / one_in))
    # FP-growth uses ceil(min_support * num_baskets), so subtracting 0.5 yields exactly min_count.
    min_support = (min_count - 0.5) / max(num_baskets, min_count)
    fp_growth = FPGrowth(
        itemsCol="items",
        minSupport=min_support,
        numPartitions=shuffle_partitions(spark),
    )
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= min_count))
        .select(
            F.array_join(F.sort_array("items"), ";").alias("models"),
            F.size("items").alias("size"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / num_baskets).alias("support"),
        )
    )
