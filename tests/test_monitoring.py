"""Monitors and comparisons on cases worked out by hand. The payloads are made up for the tests."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from riskloom.jobs.retrain import retune_threshold
from riskloom.models.linear import LOGISTIC_KIND, LinearModel
from riskloom.operators import monitoring
from riskloom.operators.diagnostics import compare_bundles
from riskloom.operators.evaluation import evaluate_subgroups
from riskloom.operators.messages import with_features
from riskloom.sources.bundles import load_bundle
from tests.compare import assert_rows_equal
from tests.samples import (
    A_OVER_ONE_BUNDLE,
    TINY_LAYOUT,
    make_message,
    make_messages_df,
    sigmoid,
    make_training_df,
)

MESSAGES = [
    make_message(1, '{"a":3,"b":-1,"y":1}'),
    make_message(1, '{"a":3,"b":-1,"y":1}'),
    make_message(2, '{"a":2,"b":"4","y":0}', site=None),
    make_message(3, "junk", day=2),
    make_message(4, '{"a":0,"b":2,"y":0}', day=3),
]


@pytest.fixture(scope="module")
def traffic(spark):
    return make_messages_df(spark, MESSAGES)


def test_drift_treats_missing_values_as_zeros(spark, traffic):
    train_df = make_training_df(
        spark, np.array([[0.0, 5.0], [4.0, 5.0]]), np.array([0, 1])
    )
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    assert_rows_equal(
        monitoring.compute_daily_drift(
            traffic.filter("message_id < 4"), train_df, TINY_LAYOUT
        ),
        [
            (first_day, "a", 3, 0, 8 / 3, 1 / 3),
            (first_day, "b", 3, 1, -2 / 3, -17 / 3),
            (second_day, "a", 1, 1, 0.0, -1.0),
            (second_day, "b", 1, 1, 0.0, -5.0),
        ],
    )


def test_site_quality_counts_values_needing_imputation(traffic):
    assert_rows_equal(
        monitoring.site_quality(traffic, TINY_LAYOUT),
        [
            (1, 4, 3, 0, 1, 2, datetime(2025, 3, 2, 9, 30)),
            (None, 1, 0, 1, 0, 1, datetime(2025, 3, 1, 9, 30)),
        ],
    )


def test_hourly_counts_separate_predictions_from_other_messages(spark):
    payloads = [
        '{"c":1,"p":0.9}',
        '{"old":0,"p":0.2}',
        '{"c":0}',
        '{"c":null,"old":1}',
        "junk",
    ]
    messages = [make_message(n, payload) for n, payload in enumerate(payloads)] + [
        make_message(9, "{}", day=2)
    ]
    assert_rows_equal(
        monitoring.hourly_predictions(make_messages_df(spark, messages), TINY_LAYOUT),
        [
            (datetime(2025, 3, 1, 9), 5, 3, 1, 1 / 3, 0.55),
            (datetime(2025, 3, 2, 9), 1, 0, 0, None, None),
        ],
    )


def test_compare_bundles_uses_challenger_model_and_threshold(traffic):
    challenger = replace(
        A_OVER_ONE_BUNDLE,
        model=LinearModel(LOGISTIC_KIND, (0.0, 1.0), 0.0),
        threshold=0.6,
    )
    features_df = with_features(traffic, TINY_LAYOUT.features, TINY_LAYOUT.label)
    assert_rows_equal(
        compare_bundles(
            features_df, A_OVER_ONE_BUNDLE, challenger, TINY_LAYOUT.features
        ),
        [
            (
                1,
                0,
                3,
                2,
                1,
                (2 * sigmoid(2) + sigmoid(1)) / 3,
                (2 * sigmoid(-1) + 0.5) / 3,
            ),
            (0, 0, 1, 0, 0, sigmoid(-1), 0.5),
            (0, 1, 1, 0, 1, sigmoid(-1), sigmoid(2)),
        ],
    )


def test_retuned_bundle_differs_only_in_threshold(spark, traffic, tmp_path):
    result_df = retune_threshold(traffic, A_OVER_ONE_BUNDLE, str(tmp_path), TINY_LAYOUT)
    assert_rows_equal(result_df, [(4, 0.5, 0.8, sigmoid(2), 1.0)])
    retuned = load_bundle(spark, str(tmp_path))
    assert retuned.threshold == result_df.first().new_threshold
    assert (retuned.scaler, retuned.model) == (
        A_OVER_ONE_BUNDLE.scaler,
        A_OVER_ONE_BUNDLE.model,
    )


def test_unmatched_keys_and_missing_values_share_null_subgroup(spark):
    score_rows = [
        (1, 1, 0.5),
        (1, 1, 0.5),
        (2, 0, 0.9),
        (3, 1, 0.1),
        (9, 0, 0.1),
        (None, 0, 0.7),
    ]
    scores_df = spark.createDataFrame(score_rows, "person long, label int, prob double")
    responses_df = spark.createDataFrame(
        [(1, 0.0), (2, 1.0), (3, np.nan), (4, 2.0)], ["person", "sex"]
    )
    metrics_df = evaluate_subgroups(scores_df, [], responses_df, "person", ["Sex"])
    assert_rows_equal(
        metrics_df.select("feature_value", "tp", "fp", "fn", "tn", "weighted_f1"),
        [(0.0, 2, 0, 0, 0, 1.0), (1.0, 0, 1, 0, 0, 0.0), (None, 0, 1, 1, 1, 1 / 3)],
    )
