"""Batch scoring of survey responses with saved model bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.metrics import DEFAULT_THRESHOLD, meets_threshold
from riskloom.jobs.prediction_tables import score_table
from riskloom.layout import HEALTH
from riskloom.operators import diagnostics, explanations
from riskloom.operators.bundle_settings import get_feature_settings
from riskloom.operators.responses import with_filled_features
from riskloom.operators.scoring import score
from riskloom.plans.inputs import PREDICTION_EXPRS, RESPONSE_KEY, read_valid_responses
from riskloom.session import repartition_if_small
from riskloom.sources.bundles import load_catalog_bundle, load_catalog_bundles
from riskloom.sources.tables import read_table, write_table
from riskloom.storage import new_work_path


def bundle_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved bundle's serving settings: feature order, scaler parameters and threshold."""
    return get_feature_settings(read_table(spark, sf_dir, "model_bundles"))


def standardize_zero_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize responses with ``logistic_old``, setting features with zero training variance to 0."""
    scaler = load_catalog_bundle(spark, sf_dir, "logistic_old").scaler
    features_df = with_filled_features(
        read_table(spark, sf_dir, "survey_responses"), scaler.features
    )
    scaled_col = scaler.transform("features", zero_constants=True)
    return features_df.select(RESPONSE_KEY, scaled_col.alias("scaled"))


def _score_responses(spark: SparkSession, sf_dir: str, bundle_name: str) -> DataFrame:
    bundle = load_catalog_bundle(spark, sf_dir, bundle_name)
    responses_df = read_table(spark, sf_dir, "survey_responses")
    return score_table(
        responses_df, RESPONSE_KEY, bundle, new_work_path(spark, "scored")
    )


def score_table_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each response's probability and class with ``logistic_base``."""
    return _score_responses(spark, sf_dir, "logistic_base").selectExpr(
        RESPONSE_KEY, *PREDICTION_EXPRS
    )


def score_table_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each response's probability and class with the random forest ``forest_live``."""
    return _score_responses(spark, sf_dir, "forest_live").selectExpr(
        RESPONSE_KEY, *PREDICTION_EXPRS
    )


def score_table_boosted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each response's margin, probability and class with the boosted model ``boosted_next``."""
    scored_df = _score_responses(spark, sf_dir, "boosted_next")
    return scored_df.selectExpr(RESPONSE_KEY, "output AS margin", *PREDICTION_EXPRS)


def score_margin_sigmoid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The margins of ``svm_margin`` as scores between 0 and 1, decided at 0.5."""
    bundle = load_catalog_bundle(spark, sf_dir, "svm_margin")
    features_df = with_filled_features(
        read_table(spark, sf_dir, "survey_responses"), bundle.features
    )
    return (
        score(features_df, bundle)
        .selectExpr(RESPONSE_KEY, "output AS margin")
        .withColumn("score", bundle.model.link(col("margin")))
        .withColumn(
            "predicted", meets_threshold(col("score"), DEFAULT_THRESHOLD).cast("int")
        )
    )


def evaluate_saved_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every saved bundle on the current labelled responses."""
    responses_df = repartition_if_small(read_valid_responses(spark, sf_dir))
    return diagnostics.evaluate_bundles(
        responses_df, load_catalog_bundles(spark, sf_dir), HEALTH.features
    )


def zero_fill_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how ``logistic_base`` predictions change when each feature is missing and zero-filled."""
    bundle = load_catalog_bundle(spark, sf_dir, "logistic_base")
    responses_df = repartition_if_small(read_valid_responses(spark, sf_dir))
    return diagnostics.compute_zero_fill_effects(responses_df, bundle, HEALTH.features)


def boosting_round_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute log loss and positive-class F1 per ``boosted_next`` round to help tune the tree count."""
    bundle = load_catalog_bundle(spark, sf_dir, "boosted_next")
    responses_df = repartition_if_small(read_valid_responses(spark, sf_dir))
    return diagnostics.compute_staged_losses(responses_df, bundle, HEALTH.features)


def explain_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the feature contributions to each probability predicted by ``forest_live``."""
    bundle = load_catalog_bundle(spark, sf_dir, "forest_live")
    responses_df = repartition_if_small(read_table(spark, sf_dir, "survey_responses"))
    features_df = with_filled_features(responses_df, bundle.features)
    explanations_df = explanations.explain(
        features_df, bundle, bundle.features
    ).selectExpr(
        RESPONSE_KEY, PREDICTION_EXPRS[0], "base_prob", "contributions", "top_feature"
    )
    return write_table(explanations_df, new_work_path(spark, "explanations"))


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the drop in positive-class F1 for ``forest_live`` when each feature is permuted."""
    bundle = load_catalog_bundle(spark, sf_dir, "forest_live")
    responses_df = repartition_if_small(read_valid_responses(spark, sf_dir))
    return explanations.permutation_importance(
        responses_df, RESPONSE_KEY, bundle, HEALTH.features
    )
