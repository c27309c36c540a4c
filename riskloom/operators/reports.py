"""Build training reports from a score log.

A score log has the columns ``run_id``, ``model_name``, ``stage`` (``cv``, ``validation`` or
``test``), ``fold``, ``label`` and ``prob``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    map_from_entries,
    sort_array,
    struct,
)

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRIC_NAMES,
)
from riskloom.operators.evaluation import (
    MODEL_ORDER,
    select_best_models,
    evaluate,
    evaluate_default_and_tuned,
    average_fold_metrics,
)
from riskloom.operators.lookups import join_lookup
from riskloom.operators.thresholds import find_best_thresholds
from riskloom.storage import checkpoint

MODEL_KEYS = ["run_id", "model_name"]

# Report keys for the test evaluations at the default and tuned thresholds.
DEFAULT_EVALUATION = "test_metrics_default_thr_0_5"
TUNED_EVALUATION = "test_metrics_threshold_tuned"


def filter_labelled_scores(score_log_df: DataFrame, *stages: str) -> DataFrame:
    """Return score log rows labelled 0 or 1, optionally restricted to the given stages."""
    labelled_df = score_log_df.filter("label IN (0, 1)")
    return labelled_df.filter(col("stage").isin(*stages)) if stages else labelled_df


def _build_evaluation_struct(evaluation_col: str, threshold_sql: str) -> Column:
    fields_sql = ", ".join(
        f"coalesce({evaluation_col}.{name}, 0) AS {name}"
        for name in METRIC_NAMES + CONFUSION_COLUMNS
    )
    return expr(f"struct({fields_sql}, {threshold_sql} AS threshold)")


def build_training_reports(
    score_log_df: DataFrame, model_order: Sequence[str] = MODEL_ORDER
) -> DataFrame:
    """Build a nested report per run: best model, threshold, CV and test metrics, class counts."""
    metrics_df = checkpoint(
        evaluate(
            filter_labelled_scores(score_log_df, "cv", "test"),
            [*MODEL_KEYS, "stage", "fold"],
        )
    )
    cv_means_df = average_fold_metrics(
        metrics_df.filter("stage = 'cv' AND fold IS NOT NULL"), MODEL_KEYS
    )
    cv_entries = sort_array(collect_list(struct("model_name", struct(*METRIC_NAMES))))
    cv_scores_df = cv_means_df.groupBy("run_id").agg(
        map_from_entries(cv_entries).alias("cv_scores")
    )
    class_counts_df = metrics_df.groupBy(*MODEL_KEYS).agg(
        expr("struct(sum(fp + tn) AS neg, sum(tp + fn) AS pos) AS class_distribution")
    )

    best_models_df = select_best_models(cv_means_df, ["run_id"], model_order).select(
        *MODEL_KEYS
    )
    validation_df = join_lookup(
        filter_labelled_scores(score_log_df, "validation"), best_models_df, MODEL_KEYS
    )
    thresholds_df = checkpoint(
        find_best_thresholds(validation_df, MODEL_KEYS, best_models_df).select(
            *MODEL_KEYS, "threshold"
        )
    )
    test_metrics_df = (
        evaluate_default_and_tuned(
            filter_labelled_scores(score_log_df, "test"), thresholds_df, MODEL_KEYS
        )
        .groupBy(*MODEL_KEYS)
        .pivot("evaluation", ["default", "tuned"])
        .agg(first(struct(*METRIC_NAMES, *CONFUSION_COLUMNS)))
    )
    return (
        thresholds_df.join(cv_scores_df, "run_id")
        .join(class_counts_df, MODEL_KEYS)
        .join(test_metrics_df, MODEL_KEYS, "left")
        .select(
            *MODEL_KEYS,
            "threshold",
            "cv_scores",
            _build_evaluation_struct("default", f"{DEFAULT_THRESHOLD}D").alias(
                DEFAULT_EVALUATION
            ),
            _build_evaluation_struct("tuned", "threshold").alias(TUNED_EVALUATION),
            "class_distribution",
        )
    )
