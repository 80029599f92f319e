"""Test the ML models against brute-force results or by their accuracy on held-out data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from subtrail.models import inactivity, segments
from subtrail.models.forecast import forecast_week
from subtrail.models.outliers import rank_outliers
from subtrail.plans import models
from subtrail.plans.models import FORECAST_START_MS, INACTIVITY_CUTOFF_MS
from tests import plain
from tests.helpers import make_events_df, collect_rows
from tests.plain import DAY_MS, HOUR_MS

EDGE_CASE_EVENTS = [("", -1000), ("", -1000), ("clock", 2_086_000_000_000)]


def group_timestamps_by_subscriber(dataset):
    timestamps = defaultdict(list)
    for subscriber, ms in plain.events(dataset):
        timestamps[subscriber].append(ms)
    return timestamps


def compute_auc(scores, labels):
    pairwise_signs = np.sign(scores[labels][:, None] - scores[~labels][None, :])
    return (pairwise_signs.mean() + 1) / 2


def compute_squared_centroid_distances(profiles, labels):
    centroids = {label: profiles[labels == label].mean(axis=0) for label in set(labels)}
    return ((profiles - np.array([centroids[label] for label in labels])) ** 2).sum(
        axis=1
    )


def test_demand_index_matches_brute_force(spark, odd_dataset):
    event_days = {
        key: [ms // DAY_MS for ms in t]
        for key, t in group_timestamps_by_subscriber(odd_dataset).items()
    }
    daily_counts = Counter(day for days in event_days.values() for day in days)
    active_spans = {
        key: [d for d in daily_counts if min(days) <= d <= max(days)]
        for key, days in event_days.items()
    }
    active_keys = {
        day: [key for key in active_spans if day in active_spans[key]]
        for day in daily_counts
    }
    index = dict.fromkeys(daily_counts, 1.0)
    for _ in range(10):
        rate = {
            key: len(event_days[key]) / sum(index[day] for day in active_spans[key])
            for key in event_days
        }
        index = {
            day: daily_counts[day] / sum(rate[key] for key in active_keys[day])
            for day in daily_counts
        }
    rows = sorted(collect_rows(models.daily_demand_index(spark, odd_dataset)))
    for row, day in zip(rows, sorted(daily_counts), strict=True):
        assert row[:3] == (
            plain.wall_clock(day * DAY_MS).date(),
            daily_counts[day],
            len(active_keys[day]),
        )
        assert row[3] == pytest.approx(index[day], rel=1e-12)


def test_segments_outperform_quarter_day_baseline(spark, medium_dataset):
    timestamps = {
        key: t
        for key, t in group_timestamps_by_subscriber(medium_dataset).items()
        if len(t) >= 20
    }
    rows = models.activity_segments(spark, medium_dataset).collect()
    assert {row.subscriber: row.events for row in rows} == {
        k: len(t) for k, t in timestamps.items()
    }
    event_hours = [np.array(timestamps[row.subscriber]) // HOUR_MS % 24 for row in rows]
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for hours in event_hours]
    )
    segment_labels = np.array([row.segment for row in rows])
    baseline_labels = profiles.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    distances = compute_squared_centroid_distances(profiles, segment_labels)
    assert set(segment_labels) == {0, 1, 2, 3}
    assert [row.sq_distance for row in rows] == pytest.approx(distances)
    assert (
        distances.sum()
        <= compute_squared_centroid_distances(profiles, baseline_labels).sum()
    )


def test_saved_model_assigns_segments_to_new_subscribers(spark, tmp_path):
    def make_profiles_df(hour_by_subscriber):
        events = [
            (key, hour * HOUR_MS - n * DAY_MS)
            for key, hour in hour_by_subscriber.items()
            for n in range(20)
        ]
        return segments.build_hourly_profiles(
            make_events_df(spark, events + EDGE_CASE_EVENTS)
        )

    training_hours = {"owl": 2, "lark": 7, "also lark": 7}
    model_path = f"{tmp_path}/model"
    segments.learn_segments(make_profiles_df(training_hours), model_path)
    assigned_df = segments.assign_segments(
        make_profiles_df(training_hours | {"new owl": 2}), model_path
    )
    labels = dict(collect_rows(assigned_df.select("subscriber", "segment")))
    assert labels["new owl"] == labels["owl"] != labels["lark"] == labels["also lark"]


def test_inactivity_scores_outperform_recency_and_constant_baselines(
    spark, large_dataset
):
    last_seen, expected_labels = {}, {}
    for key, timestamps in group_timestamps_by_subscriber(large_dataset).items():
        days = [(ms - INACTIVITY_CUTOFF_MS) / DAY_MS for ms in timestamps]
        if recent_days := [day for day in days if -28 <= day < 0]:
            last_seen[key], expected_labels[key] = max(recent_days), not any(
                0 <= day < 14 for day in days
            )
    rows = models.inactivity_model(spark, large_dataset).collect()
    assert {row.subscriber: row.went_silent for row in rows} == expected_labels
    scores = np.array([r.score for r in rows])
    labels = np.array([r.went_silent for r in rows])
    idle_days = np.array([-last_seen[row.subscriber] for row in rows])
    assert compute_auc(scores, labels) > compute_auc(idle_days, labels)
    assert ((scores - labels) ** 2).mean() < labels.var()


def test_inactivity_scores_do_not_leak_future_events(spark, tmp_path):
    rng = random.Random(1)
    past_events = [
        (f"S{n}", -rng.randrange(1, 45 * DAY_MS))
        for n in range(60)
        for _ in range(n % 9)
    ]
    future_events = [(f"S{n}", n * HOUR_MS) for n in range(0, 70, 2)] + [("", 0)]

    def train_and_score(events, model_path):
        activity_df = inactivity.aggregate_daily_activity(
            make_events_df(spark, events + EDGE_CASE_EVENTS), 0
        )
        inactivity.train_inactivity(activity_df, model_path)
        return dict(
            collect_rows(
                inactivity.score_inactivity(activity_df, model_path).drop("went_silent")
            )
        )

    baseline_scores = train_and_score(past_events, f"{tmp_path}/a")
    assert train_and_score(
        past_events + future_events, f"{tmp_path}/b"
    ) == pytest.approx(baseline_scores, abs=1e-9)
    assert "" in baseline_scores and all(
        0 < score < 1 for score in baseline_scores.values()
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dataset):
    counts = Counter(ms - ms % HOUR_MS for _, ms in plain.events(medium_dataset))
    rows = sorted(models.hourly_volume_forecast(spark, medium_dataset).collect())
    forecast_hours = range(FORECAST_START_MS, FORECAST_START_MS + 7 * DAY_MS, HOUR_MS)
    assert [(row.hour_ms, row.actual) for row in rows] == [
        (hour, counts[hour]) for hour in forecast_hours
    ]
    error = sum(abs(row.forecast - row.actual) for row in rows)
    assert error < sum(
        abs(counts[hour - 7 * DAY_MS] - counts[hour]) for hour in forecast_hours
    )


def test_forecast_ignores_spikes_outages_and_future_events(spark):
    def get_baseline_volume(hour):
        return (1 + hour % 24 // 12) * (1 if hour // 24 % 7 > 4 else 2)

    outage = range(-72, -48)
    events = [
        ("A", h * HOUR_MS)
        for h in range(-672, 0)
        if h not in outage
        for _ in range(get_baseline_volume(h))
    ]
    events += (
        [("burst", -100 * HOUR_MS)] * 900
        + [("later", 0)] * 50
        + [("clock", -9000 * DAY_MS)]
    )
    rows = sorted(forecast_week(make_events_df(spark, events), start_ms=0).collect())
    assert [row.forecast for row in rows] == pytest.approx(
        [get_baseline_volume(hour) for hour in range(168)]
    )


def test_forecast_trains_on_all_prior_weeks_despite_outlier_timestamps(spark):
    morning_events = [("A", -day * DAY_MS + 6 * HOUR_MS) for day in range(1, 43)] * 20
    evening_events = [("A", -day * DAY_MS + 18 * HOUR_MS) for day in range(57, 71)] * 20
    outlier_events = [("clock", -day * DAY_MS) for day in range(9000, 9200)]
    rows = sorted(
        forecast_week(
            make_events_df(spark, morning_events + evening_events + outlier_events), 0
        ).collect()
    )
    expected = [{6: 15, 18: 5}.get(hour % 24, 0) for hour in range(168)]
    assert [row.forecast for row in rows] == pytest.approx(expected)


def test_inactivity_model_uses_weak_prior(spark, tmp_path):
    # No subscriber becomes inactive, so only the prior contributes to the positive class.
    events = [(f"S{n}", day * DAY_MS) for n in range(1, 4) for day in range(-42, 0, n)]
    activity_df = inactivity.aggregate_daily_activity(make_events_df(spark, events), 0)
    inactivity.train_inactivity(activity_df, f"{tmp_path}/model")
    scored_df = inactivity.score_inactivity(activity_df, f"{tmp_path}/model")
    assert max(row.score for row in scored_df.collect()) < 0.002


def test_injected_outliers_rank_first_with_expected_reasons(spark):
    rng = random.Random(5)

    def sample_daytime_ms():
        return rng.randrange(30) * DAY_MS + rng.randrange(8 * 3600, 22 * 3600) * 1000

    events = [
        (f"S{n}", sample_daytime_ms())
        for n in range(150)
        for _ in range(rng.randrange(5, 60))
    ]
    events += [("timer", 9 * HOUR_MS + n * 600_000) for n in range(50)]
    events += [("shared", sample_daytime_ms()) for _ in range(4000)]
    events += [("flood", sample_daytime_ms()) for _ in range(20)] + [
        ("flood", 12 * HOUR_MS)
    ] * 60
    ranked_df = rank_outliers(make_events_df(spark, events + EDGE_CASE_EVENTS))
    assert ranked_df.count() == 155
    reasons = dict(
        collect_rows(ranked_df.filter("score_rank <= 3").select("subscriber", "reason"))
    )
    assert reasons == {"timer": "clockwork", "shared": "volume", "flood": "burst"}
