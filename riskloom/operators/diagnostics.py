"""Diagnostics for saved model bundles, each computed in a single pass over the data.

The operators expect a ``label`` column and unscaled ``features`` ordered as in ``feature_names``.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, get, lit, posexplode

from riskloom.functions.metrics import (
    confusion_counts,
    classification_metrics,
    positive_f1,
)
from riskloom.functions.vectors import elements, build_vector
from riskloom.models import tree_walk
from riskloom.models.bundle import Bundle
from riskloom.models.trees import BOOSTED
from riskloom.operators.scoring import score


def _group_by_index(df: DataFrame, index_col: str, num_groups: int) -> GroupedData:
    """Group by an index in ``range(num_groups)``, padding with null rows to keep empty groups."""
    index_df = df.sparkSession.range(0, num_groups, 1, 1).selectExpr(
        f"int(id) AS {index_col}"
    )
    return df.unionByName(index_df, allowMissingColumns=True).groupBy(index_col)


def evaluate_bundles(
    df: DataFrame, bundles: Sequence[Bundle], feature_names: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and metrics per bundle, using its features, scaler and threshold."""
    for i, bundle in enumerate(bundles):
        df = score(df, bundle, feature_names, prefix=f"bundle{i}_")
    classes = array(*(f"bundle{i}_predicted" for i in range(len(bundles))))
    bundle_names = lit([bundle.name for bundle in bundles]).cast("array<string>")
    thresholds = lit(
        [b.threshold if b.model.has_probability else None for b in bundles]
    )
    predictions = df.select(
        "label", posexplode(classes).alias("bundle_no", "predicted")
    )
    return (
        _group_by_index(predictions, "bundle_no", len(bundles))
        .agg(*confusion_counts(col("label"), col("predicted") == 1))
        .select(
            get(bundle_names, "bundle_no").alias("bundle_name"),
            get(thresholds, "bundle_no").cast("double").alias("threshold"),
            "*",
            *classification_metrics(),
        )
        .drop("bundle_no")
    )


def compare_bundles(
    df: DataFrame,
    live_bundle: Bundle,
    next_bundle: Bundle,
    feature_names: Sequence[str],
) -> DataFrame:
    """Cross-tabulate two bundles' predictions, with row and label counts and mean probabilities."""
    return (
        score(
            score(df, live_bundle, feature_names, "live_"),
            next_bundle,
            feature_names,
            "next_",
        )
        .groupBy(
            expr("live_predicted AS live_class"), expr("next_predicted AS next_class")
        )
        .agg(
            count("*").alias("message_count"),
            expr("count_if(label = 1) AS labelled_pos"),
            expr("count_if(label = 0) AS labelled_neg"),
            avg("live_prob").alias("mean_live_prob"),
            avg("next_prob").alias("mean_next_prob"),
        )
    )


def compute_zero_fill_effects(
    df: DataFrame, bundle: Bundle, feature_names: Sequence[str]
) -> DataFrame:
    """Measure how predictions change when the bundle's features are set to 0 one at a time."""
    feature_exprs = dict(zip(feature_names, elements("features", len(feature_names))))
    ablated_features = build_vector(
        f"if(feature_no = {i}, 0D, {feature_exprs[name]})"
        for i, name in enumerate(bundle.features)
    )
    ablated_df = (
        score(df, bundle, feature_names, prefix="old_")
        .withColumn(
            "feature_no", expr(f"explode(sequence(0, {len(bundle.features) - 1}))")
        )
        .withColumn("features", ablated_features)
    )
    changes = score(ablated_df, bundle).selectExpr(
        "feature_no", "label", "predicted", "old_predicted", "prob - old_prob AS change"
    )
    return (
        _group_by_index(changes, "feature_no", len(bundle.features))
        .agg(
            expr("count_if(predicted > old_predicted) AS turned_positive"),
            expr("count_if(predicted < old_predicted) AS turned_negative"),
            avg("change").alias("mean_prob_change"),
            *confusion_counts(col("label"), col("predicted") == 1),
        )
        .select(
            get(lit(list(bundle.features)), "feature_no").alias("feature"),
            "turned_positive",
            "turned_negative",
            "mean_prob_change",
            positive_f1(),
        )
    )


def compute_staged_losses(
    df: DataFrame, bundle: Bundle, feature_names: Sequence[str]
) -> DataFrame:
    """Compute a boosted bundle's log loss and positive-class F1 after each boosting stage.

    Each Arrow batch is aggregated to one row per tree to avoid exploding the input rows by tree.
    """
    if bundle.model.kind != BOOSTED:
        raise ValueError(f"Bundle {bundle.name} is not a boosted model")
    trees = bundle.model.broadcast(df.sparkSession)
    tree_numbers = bundle.model.numbers
    intercept = bundle.model.intercept
    threshold = bundle.threshold

    def compute_stage_totals(margin: np.ndarray, is_positive: np.ndarray) -> dict:
        with np.errstate(over="ignore"):
            predicted_positive = 1 / (1 + np.exp(-margin)) >= threshold
        return {
            "rows": len(margin),
            "loss": np.logaddexp(0, np.where(is_positive, -margin, margin)).sum(),
            "tp": np.count_nonzero(predicted_positive & is_positive),
            "fp": np.count_nonzero(predicted_positive & ~is_positive),
            "fn": np.count_nonzero(~predicted_positive & is_positive),
        }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_positive = batch["label"].to_numpy() == 1
            leaf_values = tree_walk.iter_leaf_values(
                trees, tree_walk.to_matrix(batch["scaled"])
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "tree_no": tree_no,
                        **compute_stage_totals(intercept + leaf_sum, is_positive),
                    }
                    for tree_no, leaf_sum in zip(tree_numbers, accumulate(leaf_values))
                ]
            )

    return (
        df.select(
            "label", bundle.scaler.transform("features", feature_names).alias("scaled")
        )
        .mapInArrow(
            aggregate_batches,
            "tree_no long, rows long, loss double, tp long, fp long, fn long",
        )
        .groupBy(col("tree_no").cast("int").alias("tree_no"))
        .agg(*(F.sum(name).alias(name) for name in ("rows", "loss", "tp", "fp", "fn")))
        .select("tree_no", expr("loss / rows AS log_loss"), positive_f1())
    )
