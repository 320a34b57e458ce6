"""Predict booking no-shows, so that the reserved devices can be offered to other users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labmeter.functions.clock import timestamp_literal, to_epoch_micros
from labmeter.functions.columns import is_true
from labmeter.functions.numbers import HOUR, default_zero
from labmeter.learning.classifier import Classifier
from labmeter.settings import Settings, default_settings
from labmeter.sources.lab import Lab, Source
from labmeter.storage.scratch import materialize, new_scratch_path, write_and_reload
from labmeter.views.reservations import (
    RESERVATION_KEY,
    bookings,
    successful_changes,
    with_attendance,
)

_LOGS = ("device_events", "reservation_events")
_HOLDER_KEY = ["fqdn", "reserved_to"]
_HOLDER_HISTORY_COLUMNS = "fqdn string, reserved_to string, missed bigint, kept bigint"
_FEATURES = (
    "holder_log_odds",
    "holder_novelty",
    "log_notice_hours",
    "log_hours",
    "delegated",
    "incomplete",
)
# Pseudocount added to each holder's missed and attended counts, so that a short history has little effect.
_SMOOTHING = 2


def reservation_no_show_model(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the no-show probability and actual outcome for each finished booking in the latest month.

    The model is trained on bookings that ended before that month, using both event logs as of the start
    of the month. It is saved to ``folder``; :func:`score_no_shows` applies it to upcoming bookings.
    """
    settings = settings or default_settings()
    folder = folder or new_scratch_path(spark, "no-show")
    lab = Lab.open(spark, source)
    cutoff = timestamp_literal(settings.latest_month.start)
    snapshot = lab.with_tables(
        **{name: lab.table(name).where(F.col("event_time") < cutoff) for name in _LOGS}
    )
    train_no_shows(
        materialize(
            booking_outcomes(snapshot).where(F.col("end") < to_epoch_micros(cutoff))
        ),
        folder,
    )
    in_month = (F.col("start") >= to_epoch_micros(cutoff)) & (
        F.col("end") <= to_epoch_micros(timestamp_literal(settings.run_date))
    )
    return score_no_shows(booking_outcomes(lab).where(in_month), folder)


def booking_outcomes(lab: Lab) -> DataFrame:
    """Return each booking with its ``no_show`` label and ``first_seen``, the time of its first successful event."""
    events = lab.reservation_events
    first_seen = to_epoch_micros(F.min("event_time")).alias("first_seen")
    first_seen_df = successful_changes(events).groupBy(RESERVATION_KEY).agg(first_seen)
    bookings_df = (
        bookings(events)
        .drop("start_time", "end_time")
        .join(first_seen_df, RESERVATION_KEY)
    )
    return with_attendance(bookings_df, lab).withColumn("no_show", ~F.col("attended"))


def train_no_shows(outcomes: DataFrame, folder: str) -> None:
    """Save each holder's missed and attended booking counts, then train and save a classifier that uses them."""
    holder_history = outcomes.groupBy(_HOLDER_KEY).agg(
        F.count_if("no_show").alias("missed"), F.count_if("attended").alias("kept")
    )
    train_df = outcomes.join(
        write_and_reload(holder_history, f"{folder}/holders"), _HOLDER_KEY, "left"
    )
    # Leave-one-out: exclude each booking's own outcome from its holder's counts to avoid target leakage.
    missed_count = F.col("missed") - F.col("no_show").cast("long")
    attended_count = F.col("kept") - F.col("attended").cast("long")
    _get_classifier(folder).train(
        _with_features(train_df, missed_count, attended_count), "no_show"
    )


def score_no_shows(outcomes: DataFrame, folder: str) -> DataFrame:
    """Score bookings with the saved model. No feature uses events logged after a booking's start."""
    holder_history = outcomes.sparkSession.read.schema(_HOLDER_HISTORY_COLUMNS).parquet(
        f"{folder}/holders"
    )
    features_df = _with_features(
        outcomes.join(holder_history, _HOLDER_KEY, "left"),
        F.col("missed"),
        F.col("kept"),
    )
    return (
        _get_classifier(folder)
        .score(features_df)
        .select(*RESERVATION_KEY, "no_show", "probability")
    )


def _get_classifier(folder: str) -> Classifier:
    return Classifier(f"{folder}/classifier", _FEATURES)


def _with_features(
    df: DataFrame, missed_count: Column, attended_count: Column
) -> DataFrame:
    missed_count = default_zero(missed_count) + _SMOOTHING
    attended_count = default_zero(attended_count) + _SMOOTHING
    lead_time = F.greatest(F.col("start") - F.col("first_seen"), F.lit(0))
    return df.withColumns(
        {
            "holder_log_odds": F.log(missed_count / attended_count),
            "holder_novelty": 1 / (missed_count + attended_count),
            "log_notice_hours": F.log1p(lead_time / HOUR),
            "log_hours": F.log1p((F.col("end") - F.col("start")) / HOUR),
            "delegated": is_true(F.col("username") != F.col("reserved_to")).cast(
                "double"
            ),
            "incomplete": (F.isnull("reserved_to") | F.isnull("handset_id")).cast(
                "double"
            ),
        }
    )
