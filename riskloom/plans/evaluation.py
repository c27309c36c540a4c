"""Metrics, model selection, thresholds and reports from the scores logged by training runs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.reports import write_calibrated, write_reports
from riskloom.operators import evaluation, thresholds
from riskloom.operators.reports import (
    DEFAULT_EVALUATION,
    MODEL_KEYS,
    TUNED_EVALUATION,
    filter_labelled_scores,
)
from riskloom.plans.inputs import RESPONSE_KEY
from riskloom.sources.tables import read_table
from riskloom.storage import new_work_path

SUBGROUP_FEATURES = ("Sex", "Age", "Income")
RECALL_TARGETS = (70, 80, 90)


def _read_labelled_scores(spark: SparkSession, sf_dir: str, *stages: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, sf_dir, "run_scores"), *stages)


def evaluate_default_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts and metrics at threshold 0.5, per run, model and stage."""
    return evaluation.evaluate(
        _read_labelled_scores(spark, sf_dir), [*MODEL_KEYS, "stage"]
    )


def cv_mean_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each model's four cross-validation metrics over its folds."""
    return evaluation.compute_cv_means(
        _read_labelled_scores(spark, sf_dir, "cv"), MODEL_KEYS
    )


def best_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each run's best model by mean cross-validated weighted F1."""
    return evaluation.select_best_models(cv_mean_scores(spark, sf_dir), ["run_id"])


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute positive F1 at up to 200 thresholds spaced evenly among each model's validation scores."""
    return thresholds.sweep_thresholds(
        _read_labelled_scores(spark, sf_dir, "validation"), MODEL_KEYS
    )


def best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each logged model's threshold with the highest validation F1; 0.5 if it has no scores."""
    score_log_df = read_table(spark, sf_dir, "run_scores")
    return thresholds.find_best_thresholds(
        filter_labelled_scores(score_log_df, "validation"),
        MODEL_KEYS,
        wanted=score_log_df,
    )


def best_threshold_all_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all distinct validation scores to measure the F1 lost by using only 200 candidates."""
    return thresholds.find_exact_thresholds(
        _read_labelled_scores(spark, sf_dir, "validation"), MODEL_KEYS
    )


def approx_best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find a threshold with F1 within 0.01 of the best, usually without ranking validation scores."""
    return thresholds.find_approximate_thresholds(
        _read_labelled_scores(spark, sf_dir, "validation"), MODEL_KEYS
    )


def threshold_for_recall(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the thresholds for 70, 80 and 90% validation recall, with their false positive counts."""
    scores_df = _read_labelled_scores(spark, sf_dir, "validation")
    return thresholds.find_thresholds_for_recall(scores_df, MODEL_KEYS, RECALL_TARGETS)


def evaluate_tuned_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's test metrics at 0.5 and at the threshold tuned on validation scores."""
    thresholds_df = best_threshold(spark, sf_dir)
    return evaluation.evaluate_default_and_tuned(
        _read_labelled_scores(spark, sf_dir, "test"), thresholds_df, MODEL_KEYS
    )


def training_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's nested JSON report and read back its key metrics."""
    score_log_df = read_table(spark, sf_dir, "run_scores")
    return write_reports(score_log_df, new_work_path(spark, "reports")).selectExpr(
        *MODEL_KEYS,
        "threshold",
        "size(cv_scores) AS cv_models",
        "cv_scores[model_name].weighted_f1 AS cv_weighted_f1",
        f"{DEFAULT_EVALUATION}.weighted_f1 AS default_weighted_f1",
        f"{DEFAULT_EVALUATION}.pos_f1 AS default_pos_f1",
        f"{TUNED_EVALUATION}.weighted_f1 AS tuned_weighted_f1",
        f"{TUNED_EVALUATION}.pos_f1 AS tuned_pos_f1",
        "class_distribution.*",
    )


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision to compare models across all thresholds."""
    return thresholds.compute_ranking_metrics(
        _read_labelled_scores(spark, sf_dir, "test"), MODEL_KEYS
    )


def calibration_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed rates in ten bins to show how class weights bias scores."""
    return evaluation.compute_calibration_bins(
        _read_labelled_scores(spark, sf_dir, "test"), MODEL_KEYS
    )


def calibrate_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrate test scores using isotonic regression fitted on each model's validation scores."""
    score_log_df = read_table(spark, sf_dir, "run_scores")
    return write_calibrated(score_log_df, new_work_path(spark, "calibration"))


def subgroup_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute test metrics by sex, age band and income band to find subgroups with low recall."""
    scores_df = _read_labelled_scores(spark, sf_dir, "test")
    responses_df = read_table(spark, sf_dir, "survey_responses")
    return evaluation.evaluate_subgroups(
        scores_df, MODEL_KEYS, responses_df, RESPONSE_KEY, SUBGROUP_FEATURES
    )


def bootstrap_f1_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's test F1 to tell real differences from noise."""
    return evaluation.compute_f1_intervals(
        _read_labelled_scores(spark, sf_dir, "test"), MODEL_KEYS
    )
