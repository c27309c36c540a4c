"""Dataset splits, cross-validation folds, class weights and feature scaling for valid responses."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.prepare import write_training_tables
from riskloom.layout import HEALTH
from riskloom.operators import scaling, splits
from riskloom.operators.correlations import compute_correlations
from riskloom.plans.inputs import RESPONSE_KEY, read_valid_responses
from riskloom.sources.bundles import save_scaler
from riskloom.storage import checkpoint, new_work_path


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rows to a reproducible 80/20 train/test split with exact per-class quotas."""
    return splits.stratified_split(
        read_valid_responses(spark, sf_dir), RESPONSE_KEY
    ).drop("features")


def nested_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the ``stratified_split`` test set and hold out 20% of training rows for threshold tuning."""
    return splits.nested_split(read_valid_responses(spark, sf_dir), RESPONSE_KEY).drop(
        "features"
    )


def split_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count negatives and positives in each subset of the nested split to verify stratification."""
    return scaling.class_distribution(nested_split(spark, sf_dir), ["role"])


def stratified_kfold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign rows to three shuffled, stratified folds of balanced size."""
    return splits.stratified_folds(
        read_valid_responses(spark, sf_dir), RESPONSE_KEY
    ).drop("features")


def approx_stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out about 20% of each class by hash, so assignments stay stable as the table grows."""
    return splits.hash_split(read_valid_responses(spark, sf_dir), RESPONSE_KEY).drop(
        "features"
    )


def class_balance_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the row count, proportion and balanced training weight for each class."""
    return scaling.compute_class_weights(read_valid_responses(spark, sf_dir))


def scaler_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a scaler, returning each feature's mean and population standard deviation."""
    responses_df = read_valid_responses(spark, sf_dir)
    stats_df = checkpoint(
        scaling.compute_feature_statistics(responses_df, "features", HEALTH.features)
    )
    save_scaler(spark, scaling.build_scaler(stats_df), new_work_path(spark, "scaler"))
    return stats_df


def split_and_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training and test tables, standardizing both with training set statistics."""
    responses_df = read_valid_responses(spark, sf_dir)
    return write_training_tables(
        responses_df, RESPONSE_KEY, new_work_path(spark, "prepared")
    )


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations of the label and features to find predictive or redundant features."""
    vector_expr = "array_prepend(features, double(label)) AS features"
    return compute_correlations(
        read_valid_responses(spark, sf_dir).selectExpr(vector_expr), HEALTH.columns
    )
