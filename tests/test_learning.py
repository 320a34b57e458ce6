"""Tests for the ML models, evaluated against held-out outcomes."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from labmeter import Lab, Period, learning
from labmeter.functions.clock import timestamp_literal
from labmeter.learning.churn import count_daily_opens, score_churn
from labmeter.learning.segments import USAGE_FEATURES
from tests.builders import at, close_event, device, make_lab, reservation
from tests.compare import assert_matches_sql, collect_sorted, sql_rows

CHURNED_SQL = """-- uses: logins
    SELECT fqdn, username, max(event_time) < DATE '2024-03-02' AS churned FROM logins
    WHERE event_time >= DATE '2024-01-02' AND event_time < DATE '2024-04-01'
    GROUP BY fqdn, username HAVING min(event_time) < DATE '2024-03-02'"""

NO_SHOWS_SQL = """-- uses: bookings, sessions
    SELECT fqdn, reservation_id, NOT EXISTS (
        FROM sessions s WHERE s.fqdn = b.fqdn AND s.handset_id = b.handset_id AND s.username = b.reserved_to
            AND s.opened_at < b.end_time AND b.start_time < s.event_time
    ) AS no_show
    FROM bookings b WHERE start_time >= DATE '2024-03-01' AND end_time <= DATE '2024-04-01'"""

USER_FEATURES_SQL = """-- uses: sessions
    SELECT fqdn, lower(username) AS username, ln(count(*)) AS log_sessions,
        avg(ln(duration_in_millis / 60000)) AS mean_log_minutes,
        avg((isodow(event_time) > 5)::INT) AS weekend_share,
        count(*) / count(DISTINCT event_time::DATE) AS sessions_per_day
    FROM sessions WHERE username IS NOT NULL GROUP BY fqdn, lower(username) HAVING count(*) >= 5"""

MODEL_USAGE_SQL = """-- uses: sessions
    SELECT s.fqdn, lower(username), model, min(event_time) < DATE '2024-03-01'
    FROM sessions s JOIN devices d ON d.fqdn = s.fqdn AND d.name = s.handset_id
    WHERE username IS NOT NULL AND model IS NOT NULL GROUP BY ALL"""


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs in which the positive scores higher."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def with_events_before(lab: Lab, cutoff: date) -> Lab:
    return lab.with_tables(
        device_events=lab.device_events.where(
            F.col("event_time") < timestamp_literal(cutoff)
        )
    )


def probabilities(predictions_df) -> dict:
    return {row[:2]: row[-1] for row in collect_sorted(predictions_df)}


def test_churn_model_meets_auc_and_calibration_thresholds(spark, samples):
    users = learning.user_churn_model(spark, samples / "sf0.1").toPandas()
    assert len(users) >= 1000
    assert roc_auc(users.churned, users.probability) >= 0.72
    assert users.probability.mean() == pytest.approx(users.churned.mean(), abs=0.1)


def test_churn_predictions_match_saved_model_and_use_no_future_data(
    spark, messy, tmp_path
):
    predictions_df = learning.user_churn_model(spark, messy, folder=f"{tmp_path}/model")
    assert_matches_sql(predictions_df.drop("probability"), messy, CHURNED_SQL)

    cutoff = date(2024, 3, 2)
    pre_cutoff_lab = with_events_before(Lab.open(spark, messy), cutoff)
    expected = pytest.approx(probabilities(predictions_df))
    daily_opens_df = count_daily_opens(pre_cutoff_lab, Period(None, cutoff))
    assert (
        probabilities(score_churn(daily_opens_df, cutoff, f"{tmp_path}/model"))
        == expected
    )
    assert probabilities(learning.user_churn_model(spark, pre_cutoff_lab)) == expected


def test_no_show_model_meets_auc_and_calibration_thresholds(spark, samples):
    bookings = learning.reservation_no_show_model(spark, samples / "sf0.1").toPandas()
    assert len(bookings) >= 1000
    assert roc_auc(bookings.no_show, bookings.probability) >= 0.65
    assert bookings.probability.mean() == pytest.approx(
        bookings.no_show.mean(), abs=0.05
    )


def test_no_show_model_has_no_label_leakage(spark, messy):
    predictions_df = learning.reservation_no_show_model(spark, messy)
    assert_matches_sql(predictions_df.drop("probability"), messy, NO_SHOWS_SQL)

    pre_cutoff_lab = with_events_before(Lab.open(spark, messy), date(2024, 3, 1))
    pre_cutoff_predictions_df = learning.reservation_no_show_model(
        spark, pre_cutoff_lab
    )
    assert probabilities(pre_cutoff_predictions_df) == pytest.approx(
        probabilities(predictions_df)
    )


def test_long_session_closed_after_cutoff_does_not_leak_into_training(spark):
    first_of_march = 24.5 * 24 * 60
    march_booking = reservation(
        2, reservation_id="r2", start=first_of_march + 60, end=first_of_march + 120
    )
    long_session = close_event(at(first_of_march + 33 * 60), minutes=30 * 24 * 60)
    with_session_df, without_session_df = (
        learning.reservation_no_show_model(
            spark,
            make_lab(
                spark,
                reservation_events=[reservation(1), march_booking],
                device_events=events,
            ),
        )
        for events in ([long_session], [])
    )
    assert probabilities(with_session_df) == pytest.approx(
        probabilities(without_session_df)
    )


def test_no_show_probability_is_one_half_without_history(spark):
    in_march = 30 * 24 * 60
    lab = make_lab(
        spark, reservation_events=[reservation(1, start=in_march, end=in_march + 60)]
    )
    assert collect_sorted(
        learning.reservation_no_show_model(spark, lab), "probability"
    ) == [(pytest.approx(0.5),)]


def test_segments_meet_explained_variance_threshold(spark, samples):
    users = learning.user_segments(spark, samples / "sf0.01").toPandas()
    scaled = (users[USAGE_FEATURES] - users[USAGE_FEATURES].mean()) / users[
        USAGE_FEATURES
    ].std()
    residuals = scaled - scaled.groupby(users.segment).transform("mean")
    assert len(users) >= 200 and set(users.segment) == {0, 1, 2, 3}
    assert (residuals**2).to_numpy().sum() <= 0.62 * (scaled**2).to_numpy().sum()


def test_usage_features_match_sql(spark, messy):
    assert_matches_sql(
        learning.user_segments(spark, messy).drop("segment"), messy, USER_FEATURES_SQL
    )


@pytest.mark.parametrize("users", [0, 1, 3])
def test_users_with_identical_features_share_a_segment(spark, users):
    events = [
        close_event(at(minute), username=f"u{n}")
        for n in range(users)
        for minute in range(5)
    ]
    segments = collect_sorted(
        learning.user_segments(spark, make_lab(spark, device_events=events)), "segment"
    )
    assert len(segments) == users and len(set(segments)) <= 1


def validate_and_score_recommendations(spark, folder) -> list[bool]:
    """Validate each user's top-5 recommendations and return hit flags.

    There is one flag per existing user who tried a new device model in the holdout period.
    It is true if any of those new models was recommended to that user.
    """
    tenant_models = defaultdict(set)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(list)
    for fqdn, model in sql_rows(
        folder, "SELECT fqdn, model FROM devices WHERE model IS NOT NULL"
    ):
        tenant_models[fqdn].add(model)
    for fqdn, name, model, in_train in sql_rows(folder, MODEL_USAGE_SQL):
        (train if in_train else holdout)[fqdn, name].add(model)
    for fqdn, name, *rec in collect_sorted(
        learning.device_model_recommendations(spark, folder)
    ):
        recs[fqdn, name].append(rec)

    candidates = {
        user: tenant_models[user[0]] - models for user, models in train.items()
    }
    assert set(recs) == {user for user, models in candidates.items() if models}
    for user, user_recs in recs.items():
        positions, models, scores = zip(*user_recs)
        assert positions == tuple(range(1, min(5, len(candidates[user])) + 1))
        assert len(candidates[user] & set(models)) == len(models)
        assert list(scores) == sorted(scores, reverse=True)
    return [
        any(model in holdout[user] for _, model, _ in recs[user])
        for user in holdout.keys() & train.keys()
    ]


def test_recommendations_meet_hit_rate_threshold(spark, samples):
    hits = validate_and_score_recommendations(spark, samples / "sf0.1")
    assert len(hits) >= 200 and sum(hits) >= 0.8 * len(hits)


def test_recommendations_are_valid_on_messy_data(spark, messy):
    validate_and_score_recommendations(spark, messy)


def test_model_used_by_similar_user_ranks_above_popular_model(spark):
    usage = [
        ("ann", "shared"),
        ("bo", "shared"),
        ("bo", "niche"),
        ("cy", "popular"),
        ("di", "popular"),
    ]
    lab = make_lab(
        spark,
        device_events=[
            close_event(at(0), username=name, handset_id=serial)
            for name, serial in usage
        ],
        devices=[
            device(name, model=name) for name in ("shared", "niche", "popular", "idle")
        ],
    )
    recs_df = learning.device_model_recommendations(spark, lab).where(
        "username = 'ann'"
    )
    assert collect_sorted(recs_df, "position", "model") == [
        (1, "niche"),
        (2, "popular"),
        (3, "idle"),
    ]
