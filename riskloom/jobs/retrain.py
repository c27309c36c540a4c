"""Retune, retrain and promote served models using the labels in their input messages."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.layout import HEALTH, Layout
from riskloom.learners.selection import prepare, tune_and_refit
from riskloom.learners.training_rows import Learner
from riskloom.models.bundle import Bundle
from riskloom.operators.diagnostics import evaluate_bundles
from riskloom.operators.evaluation import compare_thresholds
from riskloom.operators.messages import sent_date, with_features
from riskloom.operators.scoring import score
from riskloom.operators.splits import validation_split
from riskloom.operators.thresholds import tune_threshold
from riskloom.sources.bundles import save_bundle
from riskloom.storage import checkpoint

# A challenger must beat the live model's positive F1 by more than this to justify a rollout.
MIN_GAIN = 0.005


def retune_threshold(
    messages_df: DataFrame, bundle: Bundle, model_dir: str, layout: Layout = HEALTH
) -> DataFrame:
    """Save a copy of a bundle with its threshold tuned on the labelled messages.

    Returns one row with the old and new thresholds and the positive F1 at each.
    """
    if not bundle.model.has_probability:
        raise ValueError(
            f"Bundle {bundle.name} has no probabilities, so no threshold applies"
        )
    labelled_df = with_features(messages_df, bundle.features, layout.label).filter(
        "label IS NOT NULL"
    )
    scores_df = checkpoint(score(labelled_df, bundle).select("label", "prob"))
    threshold = tune_threshold(scores_df)
    save_bundle(messages_df.sparkSession, bundle.with_threshold(threshold), model_dir)
    return compare_thresholds(scores_df, {"old": bundle.threshold, "new": threshold})


def labelled_examples(messages_df: DataFrame, layout: Layout = HEALTH) -> DataFrame:
    """Extract training examples from complete, labelled messages, deduplicating redeliveries.

    Returns ``message_id``, ``sent_date``, ``label`` and ``features``.
    """
    return (
        with_features(messages_df, layout.features, layout.label)
        .filter("status = 'complete' AND label IS NOT NULL")
        .select("message_id", sent_date(), "label", "features")
        .distinct()
    )


def build_training_history(
    responses_df: DataFrame, key: str, examples_df: DataFrame, cutoff_date: date
) -> DataFrame:
    """Union usable responses with ``labelled_examples`` sent before the cutoff, adding ``row_key``."""

    def with_row_key(df: DataFrame, source: str, id_column: str) -> DataFrame:
        row_key = xxhash64(lit(source), id_column).alias("row_key")
        return df.select(row_key, "label", "features")

    before_cutoff_df = examples_df.filter(col("sent_date") < cutoff_date)
    return with_row_key(responses_df, "response", key).union(
        with_row_key(before_cutoff_df, "message", "message_id")
    )


def retrain(
    history_df: DataFrame, learner: Learner, model_dir: str, layout: Layout = HEALTH
) -> Bundle:
    """Fit a scaler and a model on the history, and save them with the default threshold."""
    prepared_df, scaler = prepare(history_df, "row_key", layout.features)
    model = learner.fit(prepared_df)
    bundle = Bundle(model.kind, scaler, model)
    save_bundle(history_df.sparkSession, bundle, model_dir)
    return bundle


def train_challenger(
    history_df: DataFrame, learner: Learner, layout: Layout = HEALTH
) -> Bundle:
    """Fit a bundle on the full history, with its threshold tuned on a validation split."""
    prepared_df, scaler = prepare(
        history_df, "row_key", layout.features, validation_split
    )
    tuned = tune_and_refit(prepared_df, learner)
    return Bundle(tuned.model.kind, scaler, tuned.model, tuned.threshold)


def promote(
    live: Bundle,
    challenger: Bundle,
    holdout_df: DataFrame,
    model_dir: str,
    min_gain: float = MIN_GAIN,
    layout: Layout = HEALTH,
) -> DataFrame:
    """Compare both bundles on labelled rows neither has seen, and save the winner to ``model_dir``.

    The challenger is chosen if its positive F1 is more than ``min_gain`` above the live bundle's.
    Returns the counts and metrics of each ``contender``, and whether it was ``chosen``.
    """
    contenders = {"live": live, "challenger": challenger}
    renamed_bundles = [
        replace(bundle, name=name) for name, bundle in contenders.items()
    ]
    metrics_df = checkpoint(
        evaluate_bundles(holdout_df, renamed_bundles, layout.features)
    )
    f1 = {row.bundle_name: row.pos_f1 for row in metrics_df.collect()}
    chosen = "challenger" if f1["challenger"] > f1["live"] + min_gain else "live"
    save_bundle(holdout_df.sparkSession, contenders[chosen], model_dir)
    return metrics_df.withColumnRenamed("bundle_name", "contender").withColumn(
        "chosen", col("contender") == chosen
    )
