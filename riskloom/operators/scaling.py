"""Training data statistics: feature means and scales, and class weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, get, lit, posexplode

from riskloom.functions.numeric import is_finite
from riskloom.models.scaler import Scaler


def compute_feature_statistics(
    df: DataFrame, vector_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and scale of each feature's finite values (batch or streaming).

    The scale is the population standard deviation, or exactly 1 for a constant feature. Constants
    are detected by ``min = max``, since rounding can leave their standard deviation just above 0.
    """
    return (
        df.select(posexplode(vector_col).alias("feature_no", "value"))
        .filter(is_finite(col("value")))
        .groupBy("feature_no")
        .agg(
            count("*").alias("row_count"),
            expr("if(min(value) = max(value), min(value), avg(value)) AS mean"),
            expr("if(min(value) = max(value), 1D, stddev_pop(value)) AS scale"),
        )
        .select(get(lit(list(feature_names)), "feature_no").alias("feature"), "*")
    )


def build_scaler(statistics_df: DataFrame) -> Scaler:
    """Build a scaler from the output of ``compute_feature_statistics``."""
    rows = sorted(statistics_df.collect(), key=lambda row: row.feature_no)
    return Scaler(
        *(tuple(row[name] for row in rows) for name in ("feature", "mean", "scale"))
    )


def fit_scaler(df: DataFrame, feature_names: Sequence[str]) -> Scaler:
    """Fit a scaler on the ``features`` column. Empty input yields an identity scaler."""
    scaler = build_scaler(compute_feature_statistics(df, "features", feature_names))
    if scaler.features:
        return scaler
    return Scaler(
        tuple(feature_names), (0.0,) * len(feature_names), (1.0,) * len(feature_names)
    )


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace ``features`` with their scaled values."""
    return df.withColumn("features", scaler.transform("features"))


def class_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each group's negative, positive and total row counts, and its fraction of positives."""
    return df.groupBy(*group_cols).agg(
        expr("count_if(label = 0) AS neg"),
        expr("count_if(label = 1) AS pos"),
        expr("count(*) AS row_count"),
        expr("try_divide(count_if(label = 1), count(*)) AS positive_share"),
    )


def compute_class_weights(df: DataFrame) -> DataFrame:
    """Compute the row count, fraction and balanced class weight of each 0/1 ``label`` present."""
    return (
        class_distribution(df, [])
        .selectExpr("neg", "pos", "posexplode(array(neg, pos)) AS (label, row_count)")
        .filter("row_count > 0")
        .selectExpr(
            "label",
            "row_count",
            "row_count / (neg + pos) AS share",
            "(neg + pos) / ((sign(neg) + sign(pos)) * row_count) AS weight",
        )
    )
