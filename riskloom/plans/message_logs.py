"""Batch queries over the input and prediction topic logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.vectors import vector_to_select_exprs
from riskloom.jobs.prediction_tables import (
    archive,
    archived_predictions_table,
    backfill,
    scored_table,
)
from riskloom.jobs.retrain import retune_threshold
from riskloom.layout import HEALTH
from riskloom.operators import monitoring
from riskloom.operators.diagnostics import compare_bundles
from riskloom.operators.messages import sent_before, with_features, with_numbers
from riskloom.plans.inputs import (
    PREDICTION_EXPRS,
    health_messages,
    prediction_messages,
    read_valid_responses,
)
from riskloom.sources.bundles import load_catalog_bundle, load_catalog_bundles
from riskloom.storage import new_work_path

# Date bounds for two overlapping loads. The end date is exclusive and the start date is inclusive.
FIRST_LOAD_END = date(2025, 3, 20)
SECOND_LOAD_START = date(2025, 3, 10)


def decode_health_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode input messages into nullable label and feature columns, flagging malformed messages."""
    return with_numbers(health_messages(spark, sf_dir), HEALTH.columns).selectExpr(
        "message_id",
        "numbers IS NOT NULL AS is_object",
        *vector_to_select_exprs("numbers", HEALTH.columns)
    )


def prepare_message_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select, zero-fill and scale each input message's features for ``logistic_old``."""
    scaler = load_catalog_bundle(spark, sf_dir, "logistic_old").scaler
    return with_features(health_messages(spark, sf_dir), scaler.features).select(
        "message_id",
        "missing_count",
        col("features").alias("filled"),
        scaler.transform("features").alias("scaled"),
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily feature drift between serving and training data to detect a stale model."""
    messages_df = health_messages(spark, sf_dir)
    training_df = read_valid_responses(spark, sf_dir)
    return monitoring.compute_daily_drift(messages_df, training_df, HEALTH)


def shadow_compare_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predictions from ``forest_live`` and its challenger ``boosted_next`` on input messages."""
    champion, challenger = load_catalog_bundles(
        spark, sf_dir, ["forest_live", "boosted_next"]
    )
    features_df = with_features(
        health_messages(spark, sf_dir), HEALTH.features, HEALTH.label
    )
    return compare_bundles(features_df, champion, challenger, HEALTH.features)


def top_risk_per_site(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten messages per site, ranked by ``logistic_base`` probability."""
    bundle = load_catalog_bundle(spark, sf_dir, "logistic_base")
    top_risk_df = monitoring.get_top_risk_messages(
        health_messages(spark, sf_dir), bundle
    )
    return top_risk_df.selectExpr(
        "site_id", "risk_rank", "message_id", *PREDICTION_EXPRS
    )


def retune_bundle_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retune the ``logistic_base`` threshold on labelled messages, save a bundle copy and compare F1."""
    bundle = load_catalog_bundle(spark, sf_dir, "logistic_base")
    report_df = retune_threshold(
        health_messages(spark, sf_dir), bundle, new_work_path(spark, "bundle")
    )
    return report_df.select(lit(bundle.name).alias("bundle_name"), "*")


def rescore_upsert(
    spark: SparkSession,
    sf_dir: str,
    scored_until: date = FIRST_LOAD_END,
    rescore_from: date = SECOND_LOAD_START,
) -> DataFrame:
    """Write ``logistic_old`` predictions, then upsert a ``logistic_base`` backfill of recent days."""
    old_bundle, new_bundle = load_catalog_bundles(
        spark, sf_dir, ["logistic_old", "logistic_base"]
    )
    messages_df = health_messages(spark, sf_dir)
    output_dir = new_work_path(spark, "predictions")
    backfill(messages_df.filter(sent_before(scored_until)), old_bundle, output_dir)
    backfill(messages_df.filter(~sent_before(rescore_from)), new_bundle, output_dir)
    predictions_df = scored_table(output_dir).read(spark)
    return predictions_df.selectExpr(
        "message_id", "sent_date", "bundle_name", *PREDICTION_EXPRS
    )


def archive_predictions(
    spark: SparkSession,
    sf_dir: str,
    first_end: date = FIRST_LOAD_END,
    second_start: date = SECOND_LOAD_START,
) -> DataFrame:
    """Archive two overlapping loads of the prediction topic and return the deduplicated table."""
    messages_df = prediction_messages(spark, sf_dir)
    output_dir = new_work_path(spark, "archive")
    archive(messages_df.filter(sent_before(first_end)), output_dir)
    archive(messages_df.filter(~sent_before(second_start)), output_dir)
    archived_df = archived_predictions_table(output_dir).read(spark)
    return archived_df.select("message_id", "sent_date", "pred", "prob")


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily quantiles of served probabilities to monitor score drift against a threshold."""
    return monitoring.compute_daily_quantiles(
        prediction_messages(spark, sf_dir), HEALTH
    )
