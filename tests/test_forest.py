"""Tests for the random forest, using exhaustive search at each node as a reference."""

import pickle
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.learners.selection import with_probability
from riskloom.operators.splits import class_sizes
from riskloom.plans import training
from riskloom.plans.inputs import read_valid_responses
from tests.samples import roc_auc, make_training_df, make_mixed_cardinality_data

FEATURES, LABELS = make_mixed_cardinality_data(900)


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURES, LABELS)


def can_be_split(features: np.ndarray) -> bool:
    sorted_features = np.sort(features, axis=0)
    return len(features) >= 4 and (sorted_features[1] < sorted_features[-2]).any()


def assert_fully_grown(audit_pdf, features: np.ndarray, num_trees: int) -> None:
    """Assert leaves of the first `num_trees` trees have 2+ in-bag rows and are pure or unsplittable."""
    labels = audit_pdf.label.to_numpy()
    for draws, leaves in zip(
        np.stack(audit_pdf.draws).T[:num_trees], np.stack(audit_pdf.leaves).T
    ):
        leaf_sizes = []
        for leaf in np.unique(leaves):
            leaf_mask = (leaves == leaf) & (draws > 0)
            assert len(set(labels[leaf_mask])) == 1 or not can_be_split(
                features[leaf_mask]
            )
            leaf_sizes.append(leaf_mask.sum())
        assert min(leaf_sizes) == 2


def assert_same_trees(actual_pdf: pd.DataFrame, expected_pdf: pd.DataFrame) -> None:
    """Assert bootstrap draws, out-of-bag scores and leaf membership match, ignoring leaf IDs."""
    np.testing.assert_array_equal(
        np.stack(actual_pdf.draws), np.stack(expected_pdf.draws)
    )
    np.testing.assert_array_equal(actual_pdf.oob_prob, expected_pdf.oob_prob)
    for actual_leaves, expected_leaves in zip(
        np.stack(actual_pdf.leaves).T, np.stack(expected_pdf.leaves).T
    ):
        assert (
            len(set(actual_leaves))
            == len(set(expected_leaves))
            == len(set(zip(actual_leaves, expected_leaves)))
        )


def test_out_of_bag_scores_match_bootstrap_draws_and_leaf_assignments(spark, tables):
    audit_pdf = (
        training.forest_out_of_bag(spark, tables).toPandas().sort_values("response_id")
    )
    valid_pdf = (
        read_valid_responses(spark, tables).toPandas().sort_values("response_id")
    )
    draws = np.stack(audit_pdf.draws)
    leaves = np.stack(audit_pdf.leaves)
    labels = valid_pdf.label.to_numpy()
    assert draws.sum(axis=0).tolist() == [len(valid_pdf)] * 300
    assert_fully_grown(audit_pdf, np.stack(valid_pdf.features), 20)

    tree_probs = np.empty(draws.shape)
    for tree_no, (draw_counts, leaf_ids) in enumerate(zip(draws.T, leaves.T)):
        weights = draw_counts / np.bincount(labels, draw_counts)[labels]
        tree_probs[:, tree_no] = (
            np.bincount(leaf_ids, weights * labels)[leaf_ids]
            / np.bincount(leaf_ids, weights)[leaf_ids]
        )
    assert audit_pdf.oob_prob.to_numpy() == pytest.approx(
        tree_probs.mean(axis=1, where=draws == 0)
    )
    assert roc_auc(labels, audit_pdf.oob_prob) > 0.75
