"""Segment users by the frequency, duration and timing of their device sessions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of
from labmeter.functions.numbers import millis_to_minutes
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize
from labmeter.views.events import USER_KEY, distinct_sessions

USAGE_FEATURES = [
    "log_sessions",
    "mean_log_minutes",
    "weekend_share",
    "sessions_per_day",
]
_SATURDAY = 5


def user_segments(
    spark: SparkSession,
    source: Source,
    num_segments: int = 4,
    min_sessions: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Return usage features and a k-means ``segment`` for each user with at least ``min_sessions`` sessions.

    Users are clustered across all tenants on standardized features. Segment IDs are arbitrary.
    """
    features_df = materialize(
        _build_usage_features(Lab.open(spark, source).device_events, min_sessions)
    )
    # Spark's k-means fails with fewer than two distinct points.
    if len(features_df.select(USAGE_FEATURES).distinct().take(2)) < 2:
        return features_df.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=USAGE_FEATURES, outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="scaled", withMean=True),
        KMeans(
            featuresCol="scaled",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            tol=1e-2,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*features_df.columns, "segment")
    )


def _build_usage_features(events: DataFrame, min_sessions: int) -> DataFrame:
    total_sessions = F.sum("sessions")
    weekend_sessions = F.sum(
        F.when(F.weekday("day") >= _SATURDAY, F.col("sessions")).otherwise(0)
    )
    return (
        distinct_sessions(events)
        .dropna(subset="username")
        .groupBy(
            "fqdn",
            F.lower("username").alias("username"),
            day_of("event_time").alias("day"),
        )
        .agg(
            F.count("*").alias("sessions"),
            F.sum(F.log(millis_to_minutes("duration_in_millis"))).alias("log_minutes"),
        )
        .groupBy(USER_KEY)
        .agg(
            total_sessions.alias("sessions"),
            F.log(total_sessions).alias("log_sessions"),
            (F.sum("log_minutes") / total_sessions).alias("mean_log_minutes"),
            (weekend_sessions / total_sessions).alias("weekend_share"),
            (total_sessions / F.count("*")).alias("sessions_per_day"),
        )
        .where(F.col("sessions") >= min_sessions)
        .drop("sessions")
    )
