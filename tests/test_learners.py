"""Tests for learners against reference implementations, and for model selection."""

from dataclasses import dataclass

import numpy as np
import pytest

from riskloom.learners import selection
from riskloom.learners.linear import LogisticRegression
from riskloom.models.linear import LOGISTIC_KIND, LinearModel
from riskloom.operators.scoring import score
from riskloom.operators.splits import stratified_folds, stratified_split
from tests.samples import (
    make_classification_data,
    logistic_objective,
    fit_reference_logistic,
    roc_auc,
    make_training_df,
)

FEATURE_NAMES = tuple("abcde")
FEATURES, LABELS = make_classification_data(1500)


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, FEATURES, LABELS).cache()


@pytest.mark.parametrize(("count", "c"), [(12, 1.0), (1500, 1.0), (1500, 0.001)])
def test_logistic_regression_converges_to_optimum_with_penalized_intercept(
    spark, count, c
):
    features = np.column_stack([FEATURES[:count], np.zeros(count)])
    labels = LABELS[:count]
    train_df = make_training_df(spark, features, labels)
    learner = LogisticRegression(c)
    model = learner.fit(train_df)
    optimum = fit_reference_logistic(features, labels, c)
    assert [model.intercept, *model.coefficients] == pytest.approx(optimum, abs=1e-3)
    min_objective = logistic_objective(features, labels, optimum, c)
    assert learner.objective(train_df, model).first().objective == pytest.approx(
        min_objective, rel=1e-6
    )


@dataclass
class RecordingLearner:
    """Fake learner that records each fit's row keys and checks the profile's class counts."""

    seen: list

    def fit(self, df, profile):
        keys, labels = zip(*df.select("row_key", "label").collect())
        assert profile.class_sizes() == (labels.count(0), labels.count(1))
        self.seen.append(frozenset(keys))
        return LinearModel(LOGISTIC_KIND, (1.0, 0.0, 0.0, 0.0, 0.0), -2.0)


def test_candidates_share_folds_and_never_train_on_validation_fold(rows):
    folds_df = stratified_folds(rows, "row_key")
    first = RecordingLearner([])
    second = RecordingLearner([])
    metrics_pdf = selection.cross_validate(
        folds_df, {"first": first, "second": second}
    ).toPandas()
    folds_pdf = folds_df.toPandas()
    expected_train_keys = {
        frozenset(folds_pdf.row_key[folds_pdf.fold != fold]) for fold in range(3)
    }
    assert set(first.seen) == set(second.seen) == expected_train_keys
    assert metrics_pdf.tp.sum() == 2 * LABELS[FEATURES[:, 0] >= 2].sum()
