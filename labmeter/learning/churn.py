"""Predict churn for recently active lab users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import day_of, half_open_window
from labmeter.learning.classifier import Classifier
from labmeter.settings import Period, Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize, new_scratch_path
from labmeter.views.events import USER_KEY, logins

# A user is scored if active in the HISTORY_DAYS before a cutoff, and is labeled as churned if they
# have no activity in the following INACTIVE_DAYS.
HISTORY_DAYS = 60
INACTIVE_DAYS = 30

_FEATURES = (
    "log_days_silent",
    "log_active_days",
    "log_opens",
    "log_recent_weight",
    "log_missed_days",
)


def user_churn_model(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return each user's churn probability and actual outcome for the 30 days before the run date.

    The model is trained with a cutoff 30 days earlier to avoid data leakage from the prediction
    window. It is saved to ``folder``; :func:`score_churn` applies it as of any later date.
    """
    settings = settings or default_settings()
    folder = folder or new_scratch_path(spark, "churn")
    cutoff = Period.before(settings.run_date, INACTIVE_DAYS).start
    lookback_period = Period.before(settings.run_date, HISTORY_DAYS + 2 * INACTIVE_DAYS)
    daily_opens = materialize(
        count_daily_opens(Lab.open(spark, source), lookback_period)
    )
    train_churn(daily_opens, cutoff, folder)
    return score_churn(daily_opens, cutoff, folder)


def count_daily_opens(lab: Lab, period: Period) -> DataFrame:
    """Return the ``count`` of opens per user and ``day`` in the period, the only input to training and scoring."""
    opens = logins(
        lab.during(period).device_events.where(half_open_window("event_time", period))
    )
    return opens.groupBy(*USER_KEY, day_of("event_time").alias("day")).count()


def train_churn(daily_opens: DataFrame, as_of_date: date, folder: str) -> None:
    """Train on the latest cutoff whose labels are fully observed by ``as_of_date``."""
    train_df = materialize(
        _build_user_features(
            daily_opens, Period.before(as_of_date, INACTIVE_DAYS).start
        )
    )
    Classifier(folder, _FEATURES).train(train_df, "churned")


def score_churn(daily_opens: DataFrame, cutoff: date, folder: str) -> DataFrame:
    """Score the users active before ``cutoff``. ``churned`` is final once 30 more days are logged."""
    predictions = Classifier(folder, _FEATURES).score(
        _build_user_features(daily_opens, cutoff)
    )
    return predictions.select(*USER_KEY, "churned", "probability")


def _build_user_features(daily_opens: DataFrame, cutoff: date) -> DataFrame:
    """Build user features from activity before ``cutoff``, and the ``churned`` label from activity since."""
    activity_df = daily_opens.withColumn(
        "days_before", F.datediff(F.lit(cutoff), "day")
    ).where(F.col("days_before").between(1 - INACTIVE_DAYS, HISTORY_DAYS))
    is_before_cutoff = F.col("days_before") > 0
    age_days = F.when(is_before_cutoff, F.col("days_before"))
    active_days = F.count_if(is_before_cutoff)
    # Expected number of active days since the user's last activity, given their historical activity rate.
    missed_days = (
        (F.min(age_days) - 1) * active_days / (F.max(age_days) - F.min(age_days) + 7)
    )
    return (
        activity_df.groupBy(USER_KEY)
        .agg(
            F.bool_and(is_before_cutoff).alias("churned"),
            F.log(F.min(age_days)).alias("log_days_silent"),
            F.log(active_days).alias("log_active_days"),
            F.log(F.sum(F.when(is_before_cutoff, F.col("count")))).alias("log_opens"),
            F.log(F.sum(F.exp(-age_days / 7))).alias("log_recent_weight"),
            F.log1p(missed_days).alias("log_missed_days"),
        )
        .dropna(subset="log_days_silent")
    )
