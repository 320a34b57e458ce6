"""Recommend device models to each user by collaborative filtering over shared devices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labmeter.functions.clock import timestamp_literal
from labmeter.functions.numbers import default_zero
from labmeter.operators.joins import join_aggregate
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.directory import with_model
from labmeter.views.events import DEVICE_KEY, USER_KEY, valid_sessions

_MODEL_KEY = ["fqdn", "model"]


def device_model_recommendations(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    top_k: int = 5,
) -> DataFrame:
    """Return recommendations as of the start of the latest month, leaving that month as a holdout."""
    settings = settings or default_settings()
    return recommend_models(Lab.open(spark, source), settings.latest_month.start, top_k)


def recommend_models(lab: Lab, as_of_date: date, top_k: int) -> DataFrame:
    """For each user with a session before ``as_of_date``, return the top models in their tenant they have not used.

    A model's score is the probability of reaching it on a random walk: user -> device -> user -> model.
    Unreachable models score 0 and fill the remaining positions in order of popularity. No user-user
    pairs or cross join of users with all devices are ever computed.
    """
    user_devices = (
        valid_sessions(lab.device_events)
        .where(F.col("event_time") < timestamp_literal(as_of_date))
        .dropna(subset="username")
        .select(*DEVICE_KEY, F.lower("username").alias("username"))
        .distinct()
    )
    edges = materialize(with_model(user_devices, lab))
    user_models = edges.groupBy(*USER_KEY, "model").agg(F.count("*").alias("weight"))
    popularity_ranks = materialize(_rank_by_popularity(lab.devices, user_models))

    rank_window = Window.partitionBy(USER_KEY).orderBy(F.desc("score"), "popularity")
    return (
        _compute_random_walk_scores(edges, user_models)
        .unionByName(
            _get_popular_candidates(user_models, popularity_ranks, top_k),
            allowMissingColumns=True,
        )
        .groupBy(*USER_KEY, "model")
        # Round so that floating-point summation order does not break ties between equal scores.
        .agg(F.round(default_zero(F.max("weight")), 12).alias("score"))
        .join(user_models, [*USER_KEY, "model"], "anti")
        .join(popularity_ranks, _MODEL_KEY)
        .select(
            *USER_KEY,
            F.row_number().over(rank_window).alias("position"),
            "model",
            "score",
        )
        .where(F.col("position") <= top_k)
    )


def _compute_random_walk_scores(edges: DataFrame, user_models: DataFrame) -> DataFrame:
    """Compute walk probabilities, aggregating at each step so each user or device has at most one row per model."""
    device_weights = _normalize_weights(
        join_aggregate(
            edges.drop("model"), _normalize_weights(user_models, USER_KEY), USER_KEY
        ),
        DEVICE_KEY,
    )
    return _normalize_weights(
        join_aggregate(edges.drop("model"), device_weights, DEVICE_KEY), USER_KEY
    )


def _normalize_weights(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Sum weights by key and model, then normalize them to sum to 1 per key."""
    summed_df = df.groupBy(*key_cols, "model").agg(F.sum("weight").alias("weight"))
    return summed_df.withColumn(
        "weight", F.col("weight") / F.sum("weight").over(Window.partitionBy(key_cols))
    )


def _rank_by_popularity(devices: DataFrame, user_models: DataFrame) -> DataFrame:
    """Rank each tenant's models by number of distinct users, descending."""
    rank_window = Window.partitionBy("fqdn").orderBy(
        F.desc_nulls_last("count"), "model"
    )
    return (
        devices.select(_MODEL_KEY)
        .dropna()
        .distinct()
        .join(user_models.groupBy(_MODEL_KEY).count(), _MODEL_KEY, "left")
        .select(*_MODEL_KEY, F.row_number().over(rank_window).alias("popularity"))
    )


def _get_popular_candidates(
    user_models: DataFrame, popularity_ranks: DataFrame, top_k: int
) -> DataFrame:
    """Return enough popular models per user to fill ``top_k`` positions after excluding those already used."""
    ranks = F.explode(F.sequence(F.lit(1), (F.col("count") + top_k).cast("int")))
    candidate_ranks = (
        user_models.groupBy(USER_KEY).count().withColumn("popularity", ranks)
    )
    return candidate_ranks.join(popularity_ranks, ["fqdn", "popularity"]).select(
        *USER_KEY, "model"
    )
