"""Tests for model accuracy on held-out data and for the absence of target leakage."""

from collections import Counter, defaultdict
from dataclasses import astuple
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    NOON,
    noon_plus,
    sorted_column_values,
    make_event,
    make_purchase,
    rows,
    make_stored_events,
    table,
)
from tests.comparing import assert_matches_sql
from tillstream.functions.clock import utc_hour
from tillstream.models.batch_time import BatchTimeModel, fit_batch_times
from tillstream.models.categories import predict_categories
from tillstream.models.forecast import forecast_week
from tillstream.models.propensity import PropensityModel
from tillstream.models.recommendations import recommend_products
from tillstream.models.segments import FEATURES, segment_users
from tillstream.plans import estimates
from tillstream.plans.estimates import TRAINING_ENDS
from tillstream.plans.inputs import stored_events
from tillstream.sources.datasets import read_table


def test_batch_time_fit_matches_least_squares(spark, awkward):
    timings = (
        read_table(spark, awkward, "batch_timings").distinct().toArrow().to_pandas()
    )
    is_first = timings.batch_no == timings.groupby("run_id").batch_no.transform("min")
    design_matrix = np.column_stack(
        [np.ones(len(timings)), timings.record_count, is_first]
    )
    durations = timings.processing_time_ms
    coefficients, [residual], _, _ = np.linalg.lstsq(design_matrix, durations)
    expected = (
        len(timings),
        *coefficients,
        1 - residual / ((durations - durations.mean()) ** 2).sum(),
    )
    assert rows(estimates.batch_time_model(spark, awkward)) == [
        pytest.approx(expected, rel=1e-8)
    ]


def test_batch_time_fit_handles_collinearity_and_zero_variance(spark):
    def fit(*batch_sizes):
        batch = {"run_id": 1, "started_at": NOON, "processing_time_ms": 7}
        batches = [
            batch | {"batch_no": batch_no, "record_count": size}
            for batch_no, size in enumerate(batch_sizes)
        ]
        return fit_batch_times(table(spark, "batch_timings", batches))

    assert fit(9, 5, 5, 5) == BatchTimeModel(4)
    assert astuple(fit(9, 5, 6)) == (3, 7.0, 0.0, 0.0, None)


@pytest.fixture(params=[0, 1], ids=["last week", "week before"])
def cut_off(request, monkeypatch):
    """Return the training cutoff. The last week informed model design, so the previous week is also evaluated."""
    training_end = TRAINING_ENDS - timedelta(weeks=request.param)
    before_holdout_end = F.col("event_timestamp") < training_end + timedelta(weeks=1)
    monkeypatch.setattr(estimates, "TRAINING_ENDS", training_end)
    monkeypatch.setattr(
        estimates,
        "stored_events",
        lambda *args: stored_events(*args).where(before_holdout_end),
    )
    return training_end


def test_propensity_meets_auc_and_calibration_thresholds(spark, large_data, cut_off):
    scored = estimates.purchase_propensity(spark, large_data).toArrow().to_pandas()
    num_positive = scored.bought.sum()
    num_negative = (~scored.bought).sum()
    auc = (
        scored.probability.rank()[scored.bought].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)
    assert auc > 0.7
    assert scored.probability.mean() == pytest.approx(scored.bought.mean(), abs=0.02)


def test_propensity_labels_and_scores_every_holdout_view(spark, no_broadcast, awkward):
    scored = estimates.purchase_propensity(spark, awkward)
    sql = f"""
        SELECT event_id, EXISTS (
            FROM user_events p WHERE p.event_type = 'purchase' AND p.session_id = v.session_id
                AND p.product_id = v.product_id AND p.event_timestamp >= v.event_timestamp
        ) AS bought
        FROM user_events v WHERE event_type = 'view' AND session_id IS NOT NULL AND event_timestamp >= '{TRAINING_ENDS}'
    """
    assert_matches_sql(scored, awkward, sql, open_columns=("probability",))
    assert all(
        0 < probability < 1
        for probability in sorted_column_values(scored, "probability")
    )


def test_propensity_learns_rare_category_effect_at_high_cardinality(spark):
    common_views = [
        make_event(product_category=f"c{n % 120}", session_id=f"s{n}", user_id=f"u{n}")
        for n in range(1200)
    ]
    rare_views = [
        make_event(product_category="rare", session_id=f"r{n}", user_id=f"r{n}")
        for n in range(8)
    ]
    purchases = [
        view | {"event_type": "purchase"} for view in common_views[::7] + rare_views
    ]
    model = PropensityModel.fit(
        make_stored_events(spark, *common_views, *rare_views, *purchases)
    )
    scored = model.score(
        make_stored_events(
            spark,
            make_event(product_category="rare"),
            make_event(product_category="unseen"),
        )
    )
    probabilities = dict(rows(scored, "product_category", "probability"))
    assert probabilities["rare"] > 1.5 * probabilities["unseen"]


def test_propensity_handles_single_class_training_data(spark):
    model = PropensityModel.fit(
        make_stored_events(spark, make_event(device_type=None), make_purchase())
    )
    [probability] = sorted_column_values(
        model.score(
            make_stored_events(spark, make_event(price=None, product_category="new"))
        ),
        "probability",
    )
    assert 0.99 < probability < 1


def test_recommendations_match_brute_force_scoring(spark, no_broadcast):
    rng = np.random.default_rng(4)
    category_by_product = {f"P{i:02d}": ["a", "b", "", None][i % 4] for i in range(30)}
    history_sizes = [30, 29, 25] + [1, 2, 6] * 8
    viewed_by_user = {
        f"u{n}": set(
            rng.choice(list(category_by_product), size, replace=False).tolist()
        )
        for n, size in enumerate(history_sizes)
    }
    product_counts = Counter(
        product for products in viewed_by_user.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in product_counts.elements()
    )

    def compute_top_scores(products):
        user_category_counts = Counter(
            category_by_product[product] for product in products
        )
        weights = {
            name: user_category_counts[name] / category_counts[name]
            + 2 / product_counts.total()
            for name in category_counts
        }
        return sorted(
            (
                product_counts[candidate] * weights[category_by_product[candidate]]
                for candidate in product_counts.keys() - products
            ),
            reverse=True,
        )[:3]

    views = [
        make_event(user_id=user, product_id=p, product_category=category_by_product[p])
        for user in viewed_by_user
        for p in viewed_by_user[user]
    ]
    events = make_stored_events(
        spark,
        *views,
        views[0],
        make_event(user_id="clicker", product_id="clicked", event_type="click"),
    )
    actual = sorted(rows(recommend_products(events, places=3, smoothing=2.0)))
    assert [(user, rank, score) for user, rank, _, score in actual] == [
        (user, rank, pytest.approx(score))
        for user in sorted(viewed_by_user)
        for rank, score in enumerate(compute_top_scores(viewed_by_user[user]), 1)
    ]
    assert not any(product in viewed_by_user[user] for user, _, product, _ in actual)


def test_recommendations_beat_popularity_baseline(spark, large_data, cut_off):
    events = estimates.stored_events(spark, large_data).where(
        F.col("event_type").isin("view", "purchase")
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(set)
    for user, product, event_time in rows(
        events, "user_id", "product_id", "event_timestamp"
    ):
        (train if event_time < cut_off else holdout)[user].add(product)
    for user, product in rows(
        estimates.product_recommendations(spark, large_data), "user_id", "product_id"
    ):
        recommendations[user].add(product)
    assert all(len(recommendations[user] - train[user]) == 10 for user in train)

    popular_products = [
        product
        for product, _ in Counter(
            p for products in train.values() for p in products
        ).most_common()
    ]
    returning_users = train.keys() & holdout.keys()
    baseline_hits = sum(
        bool(
            holdout[u].intersection(
                [p for p in popular_products if p not in train[u]][:10]
            )
        )
        for u in returning_users
    )
    assert (
        sum(bool(holdout[user] & recommendations[user]) for user in returning_users)
        > 1.2 * baseline_hits
    )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, small_data
):
    users = estimates.user_segments(spark, small_data).toArrow().to_pandas()
    features = np.log1p(users[list(FEATURES)].astype(float).to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == users.segment).mean() >= 0.99
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.3 * (
        features**2
    ).sum()
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_segments_report_per_user_activity(spark, awkward):
    sql = """
        SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
            count(*) FILTER (event_type = 'purchase') AS purchases,
            count(DISTINCT event_timestamp::DATE) AS active_days,
            sum(if(event_type = 'purchase' AND price > 0, price, 0))::DECIMAL(20,2) AS spend
        FROM user_events GROUP BY ALL
    """
    assert_matches_sql(
        estimates.user_segments(spark, awkward), awkward, sql, open_columns=("segment",)
    )


def test_identical_users_share_a_segment_in_small_datasets(spark):
    identical_user_events = [make_event(user_id="a"), make_event(user_id="b")]
    assert sorted_column_values(
        segment_users(make_stored_events(spark, *identical_user_events)), "segment"
    ) == [0, 0]
    assert sorted_column_values(
        segment_users(
            make_stored_events(
                spark, *identical_user_events, make_purchase(user_id="c")
            )
        ),
        "segment",
    ) == [0, 0, 1]


def test_categories_are_predicted_from_product_names(spark, large_data):
    predictions = estimates.missing_category_prediction(spark, large_data)
    pairs = rows(
        predictions.where(F.isnotnull("known_category")),
        "known_category",
        "predicted_category",
    )
    assert np.mean([known == predicted for known, predicted in pairs]) > 0.75


def test_category_prediction_has_no_target_leakage(spark, no_broadcast):
    labels = [
        ("red lamp", "Home"),
        ("Blue LAMP", "Home"),
        ("red rake", "Garden"),
        ("odd lamp", "Odd"),
        ("", None),
    ]
    labels += [
        ("odd lamp", "Zed"),
        ("odd lamp", None),
        ("odd lamp", None),
        (None, "Home"),
        ("old rake", None),
    ]
    events = make_stored_events(
        spark,
        *(
            make_event(product_name=name, product_category=category)
            for name, category in labels
        ),
    )
    predictions = {name: rest for name, *rest in rows(predict_categories(events))}
    assert predictions["odd lamp"] == ["Odd", 2, "Home"] and predictions[
        "red rake"
    ] == ["Garden", 0, "Home"]
    assert predictions["old rake"] == [None, 1, "Garden"] and predictions[""] == [
        None,
        1,
        "Home",
    ]
    assert rows(predict_categories(make_stored_events(spark, make_event()))) == [
        ("Lamp", "Home", 0, None)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_data, cut_off):
    counts = Counter(
        rows(
            stored_events(spark, large_data),
            "product_category",
            utc_hour("event_timestamp"),
        )
    )
    forecasts = rows(estimates.hourly_traffic_forecast(spark, large_data))
    assert len(forecasts) == 168 * len(
        {category for category, hour in counts if hour < cut_off}
    )
    assert all(
        actual == counts[category, hour] for category, hour, actual, _ in forecasts
    )
    baseline_sse = sum(
        (actual - counts[category, hour - timedelta(weeks=1)]) ** 2
        for category, hour, actual, _ in forecasts
    )
    error_ratio = (
        sum((actual - forecast) ** 2 for _, _, actual, forecast in forecasts)
        / baseline_sse
    )
    assert error_ratio < (0.5 if cut_off == TRAINING_ENDS else 0.7)


def test_forecast_ignores_outliers_and_future_events(spark):
    week_offsets = [-3, -3, -2, -2] + [-1] * 50 + [0] * 9
    events = make_stored_events(
        spark,
        *(
            make_event(
                event_timestamp=noon_plus(weeks=offset, hours=5), product_category=None
            )
            for offset in week_offsets
        ),
    )
    assert rows(forecast_week(events, NOON).where("forecast > 0")) == [
        (None, noon_plus(hours=5), 2.0)
    ]
