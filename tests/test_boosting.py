"""Tests for gradient-boosted trees against a sequential reference implementation."""

import numpy as np
import pytest

from riskloom.learners import boosting
from riskloom.learners.boosting import GradientBoostedTrees
from riskloom.learners.selection import with_probability
from riskloom.models.tree_walk import iter_leaf_values
from tests.samples import sigmoid, make_training_df, make_mixed_cardinality_data

LEARNING_RATE = 0.05
FEATURES, LABELS = make_mixed_cardinality_data(600)
PRIOR_LOG_ODDS = np.log(LABELS.mean() / (1 - LABELS.mean()))


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURES, LABELS)


def newton_step(leaf_mask: np.ndarray, prob: np.ndarray) -> float:
    return (
        LEARNING_RATE
        * (LABELS - prob)[leaf_mask].sum()
        / (prob * (1 - prob))[leaf_mask].sum()
    )


def reference_leaves(
    node_mask: np.ndarray, residuals: np.ndarray, depth: int
) -> list[np.ndarray]:
    splits = [
        (node_mask & (values <= threshold), node_mask & (values > threshold))
        for values in FEATURES.T
        for threshold in np.unique(values[node_mask])[:-1]
    ]
    if depth == 0 or not splits:
        return [node_mask]
    best_split = min(
        splits,
        key=lambda split: sum(residuals[child].var() * child.sum() for child in split),
    )
    return [
        leaf
        for child in best_split
        for leaf in reference_leaves(child, residuals, depth - 1)
    ]


def reference_margins(num_trees: int, depth: int) -> np.ndarray:
    margins = np.full(len(LABELS), PRIOR_LOG_ODDS)
    for _ in range(num_trees):
        prob = sigmoid(margins)
        for leaf in reference_leaves(np.ones(len(LABELS), bool), LABELS - prob, depth):
            margins[leaf] += newton_step(leaf, prob)
    return margins


def predict_margins(model) -> np.ndarray:
    return model.intercept + sum(iter_leaf_values(model.walks, FEATURES))


@pytest.mark.parametrize(("trees", "depth"), [(55, 1), (30, 3), (8, 5)])
def test_margins_match_reference(rows, trees, depth):
    model = GradientBoostedTrees(trees=trees, depth=depth).fit(rows)
    assert len(model.trees) == trees and model.intercept == pytest.approx(
        PRIOR_LOG_ODDS
    )
    assert predict_margins(model) == pytest.approx(
        reference_margins(trees, depth), abs=1e-9
    )


@pytest.mark.parametrize("guessing_rows", [0, 150])
def test_small_speculation_sample_does_not_change_trees(
    rows, monkeypatch, guessing_rows
):
    expected = GradientBoostedTrees(trees=12).fit(rows).trees
    monkeypatch.setattr(boosting, "_GUESSING_ROWS", guessing_rows)
    np.testing.assert_equal(GradientBoostedTrees(trees=12).fit(rows).trees, expected)


def test_constant_features_predict_base_rate(spark):
    df = make_training_df(spark, np.ones((4, 2)), np.array([0, 0, 0, 1]))
    scored_df = with_probability(df, GradientBoostedTrees(trees=3).fit(df))
    assert [row.prob for row in scored_df.collect()] == pytest.approx([0.25] * 4)


def test_leaf_values_stay_finite_on_separable_data(spark):
    df = make_training_df(spark, np.array([[0.0], [0.0], [1.0]]), np.array([0, 0, 1]))
    model = GradientBoostedTrees(trees=6, learning_rate=20).fit(df)
    assert all(np.isfinite(tree[-1]).all() for tree in model.trees)
    assert all(
        round(row.prob) == row.label for row in with_probability(df, model).collect()
    )
