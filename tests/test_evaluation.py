"""Tests for metrics, thresholds, model selection and reports against manual and brute-force results."""

import math
import random

import numpy as np
import pytest

from riskloom.functions.metrics import classification_metrics
from riskloom.operators import evaluation, thresholds
from riskloom.operators.reports import (
    DEFAULT_EVALUATION,
    TUNED_EVALUATION,
    build_training_reports,
)
from tests.compare import assert_rows_equal
from tests.samples import reference_best_threshold, candidates, f1_at_threshold, roc_auc


def generate_noisy_predictions(
    size: int, transform=lambda score: score
) -> list[tuple[int, float]]:
    rng = random.Random(size)
    scores = [rng.random() for _ in range(size)]
    return [(int(rng.random() < score**3), transform(score)) for score in scores]


GROUPS = {
    "tie": [(1, 0.2), (0, 0.4), (0, 0.6), (1, 0.8)],
    "no positives": [(0, 0.7), (0, 0.3)],
    "no scores": [(1, None), (0, math.nan)],
    "odd": [
        (1, None),
        (1, math.nan),
        (0, math.nan),
        (1, math.inf),
        (0, -1.0),
        (1, 0.0),
        (0, -0.0),
    ],
    "at the limit": generate_noisy_predictions(200),
    "over the limit": generate_noisy_predictions(201),
    "large": generate_noisy_predictions(3000),
    "tied": generate_noisy_predictions(900, lambda score: round(score, 1)),
    "crowded": generate_noisy_predictions(700, lambda score: 0.3 + score * 1e-9),
}
LABELS_AND_SCORES_BY_GROUP = {
    name: tuple(zip(*rows)) for name, rows in GROUPS.items() if name != "no scores"
}


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(name, *row) for name, group_rows in GROUPS.items() for row in group_rows]
    return spark.createDataFrame(rows, "g string, label int, prob double").cache()


def test_metrics_from_known_confusion_counts(spark):
    counts = [
        (2345, 3106, 3310, 31828),
        (3335, 5712, 2320, 29222),
        (0, 0, 0, 5),
        (0, 0, 0, 0),
    ]
    assert_rows_equal(
        spark.createDataFrame(counts, "tp long, fp long, fn long, tn long").select(
            classification_metrics()
        ),
        [
            (0.8407059409286985, 0.42229425535746445, 2345 / 5451, 2345 / 5655),
            (0.8198930487563313, 0.45367977145966537, 3335 / 9047, 3335 / 5655),
            (1.0, 0.0, 0.0, 0.0),
            (0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_threshold_is_inclusive_and_missing_scores_predict_negative(scores):
    metrics = evaluation.evaluate(scores.filter("g = 'odd'"), [], 0.0).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn) == (2, 1, 2, 2)


def test_threshold_sweep_matches_brute_force(scores):
    expected = [
        (name, candidate_no, threshold, f1_at_threshold(labels, probs, threshold))
        for name, (labels, probs) in LABELS_AND_SCORES_BY_GROUP.items()
        for candidate_no, threshold in enumerate(candidates(probs))
    ]
    sweep_df = thresholds.sweep_thresholds(scores, ["g"])
    assert_rows_equal(
        sweep_df.select("g", "candidate_no", "threshold", "pos_f1"), expected
    )


def test_best_threshold_uses_lowest_on_ties_and_default_without_scores(scores):
    thresholds_df = thresholds.find_best_thresholds(scores, ["g"], wanted=scores)
    best = {row.g: row.threshold for row in thresholds_df.collect()}
    assert (best["tie"], best["no positives"], best.pop("no scores")) == (0.2, 0.3, 0.5)
    assert best == {
        name: reference_best_threshold(*columns)
        for name, columns in LABELS_AND_SCORES_BY_GROUP.items()
    }
    assert thresholds.tune_threshold(scores.filter("false")) == 0.5


def test_exact_search_finds_optimal_threshold(scores):
    for row in thresholds.find_exact_thresholds(scores, ["g"]).collect():
        assert row.threshold == reference_best_threshold(
            *LABELS_AND_SCORES_BY_GROUP[row.g], limit=10**6
        )
        assert row.thinned_pos_f1 == f1_at_threshold(
            *LABELS_AND_SCORES_BY_GROUP[row.g],
            reference_best_threshold(*LABELS_AND_SCORES_BY_GROUP[row.g])
        )


@pytest.mark.parametrize("cells", [4, 500, thresholds.GRID_CELLS])
def test_approximate_threshold_is_within_f1_tolerance_for_any_grid_size(scores, cells):
    actual = thresholds.find_approximate_thresholds(
        scores, ["g"], cells=cells
    ).collect()
    assert sorted(row.g for row in actual) == sorted(LABELS_AND_SCORES_BY_GROUP)
    for row in actual:
        labels, probs = LABELS_AND_SCORES_BY_GROUP[row.g]
        assert (row.row_count, row.pos) == (len(labels), sum(labels))
        assert row.pos_f1 == f1_at_threshold(labels, probs, row.threshold)
        assert (
            row.pos_f1
            >= f1_at_threshold(
                labels, probs, reference_best_threshold(labels, probs, 10**6)
            )
            - 0.01
        )


def test_ranking_metrics_match_pairwise_reference(scores):
    metrics_by_group = {
        row.g: row
        for row in thresholds.compute_ranking_metrics(scores, ["g"]).collect()
    }
    assert metrics_by_group.pop("no positives")[1:] == (0, 2, None, None)
    for name, row in metrics_by_group.items():
        labels, probs = np.array(LABELS_AND_SCORES_BY_GROUP[name], float)
        labels, probs = labels[~np.isnan(probs)], np.nan_to_num(
            probs[~np.isnan(probs)], posinf=9
        )
        precisions = [labels[probs >= prob].mean() for prob in probs[labels == 1]]
        assert row.roc_auc == pytest.approx(roc_auc(labels, probs))
        assert row.average_precision == pytest.approx(np.mean(precisions))


def test_cv_folds_are_averaged_not_pooled(spark):
    rows = [(0, 1, 0.9), *[(1, 1, 0.1)] * 9, (None, 1, 0.9)]
    df = spark.createDataFrame(rows, "fold int, label int, prob double")
    assert_rows_equal(evaluation.compute_cv_means(df, []), [(2, 0.5, 0.5, 0.5, 0.5)])


def test_model_selection_breaks_ties_by_declared_order_then_name(spark):
    means = [
        (1, "gbt", 0.8 + 1e-13),
        (1, "random_forest", 0.8),
        (1, "logistic_regression", 0.7),
    ]
    means += [(2, "b", 0.5), (2, "B", 0.5), (3, "a", 0.5), (3, "gbt", 0.5)]
    means_df = spark.createDataFrame(
        means, "run long, model_name string, weighted_f1 double"
    )
    expected = [(1, "random_forest", 0.8, 3), (2, "B", 0.5, 2), (3, "gbt", 0.5, 2)]
    assert_rows_equal(evaluation.select_best_models(means_df, ["run"]), expected)


def test_calibration_includes_one_in_top_bin_and_skips_invalid_probabilities(spark):
    rows = [(1, 1.0), (0, 0.9), (0, 0.0), (1, 1.1), (1, math.nan), (1, None)]
    bins_df = evaluation.compute_calibration_bins(
        spark.createDataFrame(rows, "label int, prob double"), []
    )
    assert_rows_equal(bins_df, [(0, 1, 0, 0.0, 0.0), (9, 2, 1, 0.95, 0.5)])


def test_f1_intervals_match_bootstrap_and_are_deterministic(scores):
    intervals = {
        row.g: row for row in evaluation.compute_f1_intervals(scores, ["g"]).collect()
    }
    assert_rows_equal(
        evaluation.compute_f1_intervals(scores.repartition(3), ["g"]),
        intervals.values(),
    )
    assert intervals["no positives"][2:] == (0, 0, 0)

    labels, probs = np.array(LABELS_AND_SCORES_BY_GROUP["tied"])
    resamples = np.random.default_rng(0).integers(len(labels), size=(4000, len(labels)))
    bounds = np.quantile(
        [f1_at_threshold(labels[idx], probs[idx], 0.5) for idx in resamples],
        [0.025, 0.975],
    )
    assert intervals["tied"][3:] == pytest.approx(bounds, abs=np.ptp(bounds) / 10)


def test_report_nests_metrics_and_handles_incomplete_run(spark):
    score_log = [
        (1, "gbt", "cv", 0, 1, 0.9),
        (1, "gbt", "cv", None, 0, 0.9),
        (1, "random_forest", "cv", 0, 1, 0.1),
        (1, "gbt", "validation", None, 1, 0.3),
        (1, "gbt", "test", None, 1, 0.4),
        (1, "gbt", "test", None, 2, 0.4),
        (2, "gbt", "cv", 0, 0, 0.1),
        (3, "gbt", "test", None, 1, 0.9),
    ]
    schema = (
        "run_id long, model_name string, stage string, fold int, label int, prob double"
    )
    complete, incomplete = (
        build_training_reports(spark.createDataFrame(score_log, schema))
        .orderBy("run_id")
        .collect()
    )
    assert (complete.model_name, complete.threshold, complete.class_distribution) == (
        "gbt",
        0.3,
        (1, 2),
    )
    assert complete.cv_scores == {"gbt": (1, 1, 1, 1), "random_forest": (0, 0, 0, 0)}
    assert complete[DEFAULT_EVALUATION] == (0, 0, 0, 0, 0, 0, 1, 0, 0.5)
    assert complete[TUNED_EVALUATION] == (1, 1, 1, 1, 1, 0, 0, 0, 0.3)
    assert incomplete[TUNED_EVALUATION] == (0, 0, 0, 0, 0, 0, 0, 0, 0.5)


def test_finds_highest_threshold_meeting_target_recall(scores):
    expected = []
    for name, group_rows in GROUPS.items():
        positives = [prob for label, prob in group_rows if label == 1]
        ranked = sorted(
            (p for p in positives if p is not None and p == p), reverse=True
        )
        for target_pct in (1, 50, 100):
            required_tp = math.ceil(len(positives) * target_pct / 100)
            if 0 < required_tp <= len(ranked):
                expected.append((name, target_pct, ranked[required_tp - 1]))
    thresholds_df = thresholds.find_thresholds_for_recall(scores, ["g"], [1, 50, 100])
    assert_rows_equal(thresholds_df.select("g", "target_pct", "threshold"), expected)
