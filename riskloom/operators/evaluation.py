"""Evaluating scores against labels.

The operators expect a 0/1 ``label`` and a score ``prob``, and aggregate by ``group_cols``. Counts
use map-side partial aggregation, so large groups do not cause skew.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullifzero,
    struct,
)

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRIC_NAMES,
    confusion_counts,
    classification_metrics,
    positive_f1,
    meets_threshold,
)
from riskloom.functions.numeric import finite_or_null, safe_divide
from riskloom.functions.vectors import quote_identifier
from riskloom.models.linear import LOGISTIC_KIND
from riskloom.models.trees import BOOSTED, FOREST
from riskloom.operators.lookups import join_lookup
from riskloom.operators.lottery import SEED

MODEL_ORDER = (LOGISTIC_KIND, FOREST, BOOSTED)

# Treat means that differ only because of floating-point summation order as ties.
TIE_TOLERANCE = 1e-12


def _aggregate_confusion_counts(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    predicted = meets_threshold(col("prob"), threshold)
    return scores.groupBy(*group_cols).agg(*confusion_counts(col("label"), predicted))


def evaluate(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: Column | float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute each group's confusion counts and classification metrics at a threshold."""
    return _aggregate_confusion_counts(scores, group_cols, threshold).select(
        "*", *classification_metrics()
    )


def evaluate_default_and_tuned(
    scores: DataFrame, tuned_thresholds: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Evaluate each group in ``tuned_thresholds`` at both the default and its tuned threshold.

    Returns two rows per group, with ``evaluation`` set to ``default`` or ``tuned``.
    """
    thresholds_sql = f"stack(2, 'default', {DEFAULT_THRESHOLD}D, 'tuned', threshold)"
    stacked_df = join_lookup(
        scores, tuned_thresholds.select(*group_cols, "threshold"), group_cols
    ).selectExpr(
        *group_cols, "label", "prob", f"{thresholds_sql} AS (evaluation, threshold)"
    )
    return evaluate(
        stacked_df, [*group_cols, "evaluation", "threshold"], col("threshold")
    )


def compare_thresholds(scores: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Compute the positive-class F1 at each named threshold.

    Returns one row: ``labelled_count``, then ``<name>_threshold`` and ``<name>_pos_f1`` per name.
    """
    is_positive = col("label") == 1
    columns = [count("*").alias("labelled_count")]
    for name, threshold in thresholds.items():
        predicted = meets_threshold(col("prob"), threshold)
        f1 = safe_divide(
            2 * count_if(is_positive & predicted),
            count_if(is_positive) + count_if(predicted),
        )
        columns += [
            lit(threshold).alias(f"{name}_threshold"),
            f1.alias(f"{name}_pos_f1"),
        ]
    return scores.agg(*columns)


def average_fold_metrics(
    fold_metrics: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Average each metric over a group's evaluated folds, without weighting by fold size."""
    means = [avg(metric).alias(metric) for metric in METRIC_NAMES]
    return fold_metrics.groupBy(*group_cols).agg(count("*").alias("fold_count"), *means)


def compute_cv_means(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average per-fold metrics at the default threshold, ignoring rows with a null ``fold``."""
    return average_fold_metrics(
        evaluate(scores.filter("fold IS NOT NULL"), [*group_cols, "fold"]), group_cols
    )


def select_best_models(
    mean_metrics: DataFrame,
    run_cols: Sequence[str],
    model_order: Sequence[str] = MODEL_ORDER,
) -> DataFrame:
    """Select each run's best model by ``weighted_f1``; break ties by ``model_order``, then name."""
    priority = nullifzero(array_position(lit(list(model_order)), col("model_name")))
    is_below_best = (
        F.max("weighted_f1").over(Window.partitionBy(*run_cols)) - col("weighted_f1")
        > TIE_TOLERANCE
    )
    sort_key = struct(
        is_below_best,
        coalesce(priority, lit(len(model_order) + 1)),
        "model_name",
        "weighted_f1",
    )
    return (
        mean_metrics.withColumn("standing", sort_key)
        .groupBy(*run_cols)
        .agg(F.min("standing").alias("best"), count("*").alias("model_count"))
        .select(*run_cols, "best.model_name", "best.weighted_f1", "model_count")
    )


def compute_calibration_bins(
    scores: DataFrame, group_cols: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate in equal-width bins over [0, 1]."""
    return (
        scores.filter(col("prob").between(0, 1))
        .groupBy(
            *group_cols,
            expr(f"least(int(prob * {num_bins}), {num_bins - 1}) AS bin_no"),
        )
        .agg(
            count("*").alias("row_count"),
            expr("count_if(label = 1) AS pos"),
            avg("prob").alias("mean_prob"),
        )
        .withColumn("positive_rate", expr("pos / row_count"))
    )


def evaluate_subgroups(
    scores: DataFrame,
    group_cols: Sequence[str],
    features_df: DataFrame,
    join_key: str,
    features: Sequence[str],
) -> DataFrame:
    """Evaluate scores for each value of each feature in ``features_df``.

    Missing and non-finite values form one subgroup. To avoid skew, scores are pre-aggregated by
    join key, which reduces a hot or null key to one row per group.
    """
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            finite_or_null(col(quote_identifier(name.lower()))).alias("feature_value"),
        )
        for name in features
    ]
    return (
        _aggregate_confusion_counts(scores, [*group_cols, join_key])
        .join(
            features_df.select(
                join_key, *(quote_identifier(name.lower()) for name in features)
            ),
            join_key,
            "left",
        )
        .select(*group_cols, *CONFUSION_COLUMNS, inline(array(*feature_structs)))
        .groupBy(*group_cols, "feature", "feature_value")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in CONFUSION_COLUMNS))
        .select("*", *classification_metrics())
    )


def compute_f1_intervals(
    scores: DataFrame,
    group_cols: Sequence[str],
    num_resamples: int = 4_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each group's positive-class F1 with a 95% bootstrap confidence interval.

    F1 depends only on the four confusion counts, which are multinomial under row resampling.
    Sampling the counts directly means the rows are read only once.
    """

    def bootstrap_interval(counts: list[int]) -> list[float]:
        row_count = sum(counts)
        rng = np.random.default_rng([seed, *counts])
        tp, fp, fn, _ = rng.multinomial(
            row_count, np.divide(counts, max(row_count, 1)), num_resamples
        ).T
        return np.quantile(
            2 * tp / np.maximum(2 * tp + fp + fn, 1), [0.025, 0.975]
        ).tolist()

    @arrow_udf("array<double>")
    def bootstrap_interval_udf(counts: pa.Array) -> pa.Array:
        return pa.array(
            map(bootstrap_interval, counts.to_pylist()), pa.list_(pa.float64())
        )

    return (
        _aggregate_confusion_counts(scores, group_cols)
        .select(
            "*",
            positive_f1(),
            bootstrap_interval_udf(array(*CONFUSION_COLUMNS)).alias("ends"),
        )
        .selectExpr(
            *group_cols,
            "tp + fp + fn + tn AS row_count",
            "pos_f1",
            "ends[0] AS f1_low",
            "ends[1] AS f1_high",
        )
    )
