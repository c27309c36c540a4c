"""Tests for training queries at full settings, using holdout metrics and exact recomputation."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from riskloom.jobs.retrain import labelled_examples
from riskloom.operators.evaluation import MODEL_ORDER
from riskloom.plans import ingest, streams, training
from riskloom.plans.inputs import health_messages, read_valid_responses
from tests.samples import (
    reference_best_threshold,
    logistic_objective,
    fit_reference_logistic,
    roc_auc,
    sigmoid,
)


@pytest.fixture(scope="module")
def usable(spark, tables):
    return read_valid_responses(spark, tables).toPandas().set_index("response_id")


def standardize_features(pdf, train_pdf) -> np.ndarray:
    train_features = np.stack(train_pdf.features)
    return (np.stack(pdf.features) - train_features.mean(axis=0)) / train_features.std(
        axis=0
    )


def optimal_probabilities(pdf, train_pdf) -> np.ndarray:
    scaled_features = standardize_features(train_pdf, train_pdf)
    coefficients = fit_reference_logistic(scaled_features, train_pdf.label.to_numpy())
    return sigmoid(
        coefficients[0] + standardize_features(pdf, train_pdf) @ coefficients[1:]
    )


def compute_auc_for_role(scored_pdf, role: str) -> float:
    return roc_auc(
        scored_pdf.label[scored_pdf.role == role],
        scored_pdf.prob_diabetes[scored_pdf.role == role],
    )


def test_logistic_coefficients_minimize_reported_objective(spark, tables, usable):
    terms_pdf = training.fit_logistic_coefficients(spark, tables).toPandas()
    train_data = (standardize_features(usable, usable), usable.label.to_numpy())
    objective = logistic_objective(*train_data, terms_pdf.coefficient.to_numpy())
    assert list(terms_pdf.term[:2]) == ["intercept", "HighBP"]
    assert terms_pdf.objective.to_numpy() == pytest.approx(objective, rel=1e-9)
    assert objective <= logistic_objective(
        *train_data, fit_reference_logistic(*train_data)
    ) * (1 + 1e-6)


def test_logistic_probabilities_match_reference_fit(spark, tables, usable):
    scored_pdf = training.train_logistic(spark, tables).toPandas()
    train_pdf = usable.loc[scored_pdf.response_id[scored_pdf.role == "train"]]
    expected_probs = optimal_probabilities(
        usable.loc[scored_pdf.response_id], train_pdf
    )
    assert scored_pdf.prob_diabetes.to_numpy() == pytest.approx(
        expected_probs, abs=1e-3
    )
    assert (scored_pdf.predicted == (scored_pdf.prob_diabetes >= 0.5)).all()
    assert (
        len(scored_pdf) == len(usable)
        and compute_auc_for_role(scored_pdf, "test") > 0.75
    )


def test_balanced_model_meets_minimum_holdout_recall(spark, tables, usable):
    metrics = training.evaluate_held_out(spark, tables).where("role = 'test'").first()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == math.ceil(
        len(usable) / 5
    )
    assert metrics.recall_pos > 0.6 and metrics.weighted_f1 > 0.7


def test_random_forest_generalizes(spark, tables):
    scored_pdf = training.train_forest(spark, tables).toPandas()
    assert (
        compute_auc_for_role(scored_pdf, "train")
        > compute_auc_for_role(scored_pdf, "test")
        > 0.75
    )


def test_boosted_trees_generalize_and_match_base_rate(spark, tables):
    scored_pdf = training.train_boosted_trees(spark, tables).toPandas()
    train_pdf = scored_pdf[scored_pdf.role == "train"]
    assert compute_auc_for_role(scored_pdf, "test") > 0.75
    assert train_pdf.prob_diabetes.mean() == pytest.approx(
        train_pdf.label.mean(), abs=0.01
    )


def test_cross_validation_covers_every_row_for_every_model(spark, tables, usable):
    by_model = (
        training.cross_validate_models(spark, tables).toPandas().groupby("model_name")
    )
    assert by_model.fold_rows.sum().to_dict() == dict.fromkeys(MODEL_ORDER, len(usable))
    assert (by_model.fold_pos.sum() == usable.label.sum()).all()
    assert np.allclose(by_model.weighted_f1.mean(), by_model.mean_weighted_f1.max())
    assert by_model.weighted_f1.mean().between(0.7, 0.9).all()
    assert (
        by_model.recall_pos.min()["logistic_regression"]
        > by_model.recall_pos.max()["gbt"]
    )


def test_margins_are_linear_per_fold_and_meet_minimum_out_of_fold_auc(
    spark, tables, usable
):
    scored_pdf = training.cross_validate_margin_model(spark, tables).toPandas()
    assert (
        len(scored_pdf) == len(usable)
        and roc_auc(scored_pdf.label, scored_pdf.score) > 0.75
    )
    assert np.allclose(scored_pdf.score, sigmoid(scored_pdf.margin))
    for _, fold_pdf in scored_pdf.groupby("fold"):
        design_matrix = np.column_stack(
            [np.ones(len(fold_pdf)), np.stack(usable.features[fold_pdf.response_id])]
        )
        assert np.allclose(
            design_matrix @ np.linalg.lstsq(design_matrix, fold_pdf.margin)[0],
            fold_pdf.margin,
        )


def test_regularization_search_selects_first_best_candidate(spark, tables, usable):
    result_pdf = (
        training.logistic_strength_search(spark, tables)
        .orderBy("candidate_no")
        .toPandas()
    )
    assert (
        tuple(result_pdf.c) == training.PENALTY_STRENGTHS
        and (result_pdf.row_count == len(usable)).all()
    )
    assert list(result_pdf.candidate_no[result_pdf.selected]) == [
        result_pdf.weighted_f1.idxmax()
    ]
    assert result_pdf.weighted_f1.max() > 0.7 and result_pdf.recall_pos.min() > 0.6


@pytest.mark.parametrize(("lead", "winner"), [(1e-15, 1), (1e-6, 3)])
def test_f1_difference_within_rounding_error_is_a_tie(
    spark, small_tables, monkeypatch, lead, winner
):
    scores = [
        (str(index), f1) for index, f1 in enumerate([0.7, 0.8, 0.7, 0.8 + lead, 0.7])
    ]
    other_metrics = ("tp", "fp", "fn", "tn", "pos_f1", "precision_pos", "recall_pos")
    fold_metrics_df = spark.createDataFrame(
        scores, "model_name string, weighted_f1 double"
    )
    fold_metrics_df = fold_metrics_df.selectExpr(
        "*", *(f"1 AS {name}" for name in other_metrics)
    )
    monkeypatch.setattr(
        training.selection, "cross_validate", lambda *_: fold_metrics_df
    )
    result_df = training.logistic_strength_search(spark, small_tables)
    assert [row.candidate_no for row in result_df.where("selected").collect()] == [
        winner
    ]


def test_tuned_threshold_is_optimal_for_returned_validation_scores(
    spark, tables, usable
):
    scored_pdf = training.tune_threshold_and_refit(spark, tables).toPandas()
    validation_pdf = scored_pdf[scored_pdf.role == "validation"]
    assert set(scored_pdf.threshold) == {
        reference_best_threshold(validation_pdf.label, validation_pdf.prob_diabetes)
    }
    assert (scored_pdf.predicted.isna() == (scored_pdf.role == "fit")).all()
    assert (
        (scored_pdf.predicted == 1)
        == (scored_pdf.prob_diabetes >= scored_pdf.threshold)
    ).all()
    assert (
        len(scored_pdf) == len(usable)
        and compute_auc_for_role(scored_pdf, "test") > 0.75
    )


def test_reloaded_bundle_produces_identical_scores(spark, tables, usable):
    scored_pdf = (
        training.bundle_save_reload(spark, tables).toPandas().set_index("response_id")
    )
    assert (scored_pdf.prob_before == scored_pdf.prob_after).all()
    assert (scored_pdf.threshold_before == scored_pdf.threshold_after).all()
    assert roc_auc(usable.label, scored_pdf.prob_after[usable.index]) > 0.75


def test_retraining_uses_earlier_messages_and_scores_later_ones(spark, tables, usable):
    scored_pdf = (
        training.retrain_from_messages(spark, tables).toPandas().set_index("message_id")
    )
    examples_pdf = labelled_examples(health_messages(spark, tables)).toPandas()
    is_holdout = examples_pdf.sent_date >= date(2025, 3, 22)
    expected_probs = optimal_probabilities(
        examples_pdf[is_holdout], pd.concat([usable, examples_pdf[~is_holdout]])
    )
    assert scored_pdf.index.is_unique and len(scored_pdf) == is_holdout.sum()
    assert list(
        scored_pdf.new_prob[examples_pdf.message_id[is_holdout]]
    ) == pytest.approx(expected_probs, abs=1e-3)


def test_promotion_evaluates_both_bundles_on_temporal_holdout(spark, tables):
    result_df = training.retrain_and_promote(spark, tables).orderBy("contender")
    challenger, live = result_df.collect()
    holdout_df = labelled_examples(health_messages(spark, tables)).where(
        "sent_date >= '2025-03-22'"
    )
    assert {row.tp + row.fp + row.fn + row.tn for row in (challenger, live)} == {
        holdout_df.count()
    }
    assert challenger.pos_f1 > 0.4 and challenger.threshold != 0.5
    assert challenger.chosen == (challenger.pos_f1 > live.pos_f1 + 0.005) != live.chosen


def test_training_run_evaluates_best_model_on_20_percent_holdout(spark, tables):
    default, tuned = (
        training.train_select_save(spark, tables).orderBy("evaluation").collect()
    )
    valid_line_count = ingest.csv_load_labeled(spark, tables).count()
    assert default.neg + default.pos == valid_line_count
    assert default.test_rows == tuned.test_rows == math.ceil(valid_line_count / 5)
    assert default.model_name == max(
        MODEL_ORDER, key=lambda name: default[f"cv_{name}"]
    )
    assert default.threshold == 0.5 and tuned.pos_f1 > 0.3


def test_online_split_is_scored_by_saved_model(spark, tables):
    scored_pdf = streams.survey_to_predictions(spark, tables).toPandas()
    data_line_count = ingest.csv_scan_raw(spark, tables).count()
    assert scored_pdf.line_id.is_unique and len(scored_pdf) == pytest.approx(
        data_line_count / 5, rel=0.03
    )
    assert (
        scored_pdf.predicted_diabetes
        == (scored_pdf.prob_diabetes >= scored_pdf.threshold)
    ).all()
    labelled_pdf = scored_pdf[scored_pdf.label_text.isin(["0", "0.0", "1", "1.0"])]
    assert (
        roc_auc(labelled_pdf.label_text.astype(float), labelled_pdf.prob_diabetes)
        > 0.75
    )
