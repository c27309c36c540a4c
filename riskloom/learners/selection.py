"""Model selection: compare learners, tune the best one's threshold and evaluate it on test data."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRIC_NAMES,
)
from riskloom.learners.boosting import GradientBoostedTrees
from riskloom.learners.forest import MAX_TRAINING_ROWS, RandomForest
from riskloom.learners.linear import LogisticRegression
from riskloom.learners.training_rows import Bins, Learner, Profile, shared_bins
from riskloom.models.bundle import Bundle, Model
from riskloom.models.linear import LOGISTIC_KIND
from riskloom.models.scaler import Scaler
from riskloom.models.trees import BOOSTED, FOREST
from riskloom.operators.evaluation import (
    select_best_models,
    evaluate,
    average_fold_metrics,
)
from riskloom.operators.lottery import SEED
from riskloom.operators.reports import DEFAULT_EVALUATION, TUNED_EVALUATION
from riskloom.operators.scaling import fit_scaler, standardize
from riskloom.operators.splits import (
    NUM_FOLDS,
    TEST_FRACTION,
    nested_split,
    stratified_folds,
)
from riskloom.operators.thresholds import tune_threshold
from riskloom.session import run_concurrently
from riskloom.sources.score_log import ScoreLog
from riskloom.storage import checkpoint

logger = logging.getLogger(__name__)

# A function from ``riskloom.operators.splits``, which takes a DataFrame and its key column name.
SplitFunction = Callable[[DataFrame, str], DataFrame]


def default_candidates(forest_rows: int = MAX_TRAINING_ROWS) -> dict[str, Learner]:
    """Return the three learners that a training run compares, in tie-breaking order."""
    forest = RandomForest(max_training_rows=forest_rows)
    return {
        LOGISTIC_KIND: LogisticRegression(),
        FOREST: forest,
        BOOSTED: GradientBoostedTrees(),
    }


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for ``train_and_select``: data splits, candidate learners and score logging."""

    test_share: float = TEST_FRACTION
    folds: int = NUM_FOLDS
    seed: int = SEED
    candidates: Mapping[str, Learner] = field(default_factory=default_candidates)
    score_log: ScoreLog | None = None


@dataclass(frozen=True)
class TunedFit:
    """A model fitted on all training rows, and a threshold from a separate fit's validation scores."""

    model: Model
    threshold: float
    validation_scores: DataFrame


def prepare(
    rows: DataFrame,
    key: str,
    names: Sequence[str],
    split_fn: SplitFunction | None = None,
) -> tuple[DataFrame, Scaler]:
    """Return standardized rows, with the role or fold assigned by ``split_fn``, and their scaler.

    The rows are checkpointed first, since splitting, scaling and fitting each read them. Test rows
    are excluded when fitting the scaler.
    """
    rows = checkpoint(rows.withColumn("row_key", col(key)))
    if split_fn is not None:
        rows = split_fn(rows, "row_key")
    scaler = fit_scaler(
        rows.filter("role != 'test'") if "role" in rows.columns else rows, names
    )
    return standardize(rows, scaler), scaler


def with_probability(prepared_df: DataFrame, model: Model) -> DataFrame:
    """Add a model's ``output`` and ``prob`` (the sigmoid of the output for a margin-only model)."""
    output_df = model.with_output(prepared_df, "features", "output")
    return output_df.withColumn("prob", model.link(col("output")))


def held_out_scores(
    folded: DataFrame, by_fold: Profile, learner: Learner, fold: int
) -> DataFrame:
    """Score one fold's rows with a model fitted on the other folds."""
    is_held_out = col("fold") == fold
    model = learner.fit(folded.filter(~is_held_out), by_fold.without(fold))
    return with_probability(folded.filter(is_held_out), model)


def cross_validate(
    folded: DataFrame,
    candidates: Mapping[str, Learner],
    folds: int = NUM_FOLDS,
    score_log: ScoreLog | None = None,
    bins: Bins | None = None,
) -> DataFrame:
    """Return counts and metrics at the default threshold, per ``model_name`` and held-out ``fold``.

    The fits run concurrently, since each leaves the cluster idle between its passes. They share one
    checkpoint of the scaled rows and their folds, the class counts and one set of ``bins``, which
    like the scaler come from the features of all folds. Models are discarded after evaluation.
    """
    folded = checkpoint(folded)
    by_fold = Profile.of(folded, "fold", bins)

    def evaluate_fold(name: str, fold: int) -> DataFrame:
        scores = held_out_scores(folded, by_fold, candidates[name], fold)
        logger.info("Fitted %s without fold %d", name, fold)
        if score_log is not None:
            scores = score_log.write(scores, name, "cv", fold)
        metrics_df = evaluate(scores, [])
        return checkpoint(
            metrics_df.withColumns({"model_name": lit(name), "fold": lit(fold)})
        )

    tasks = [
        partial(evaluate_fold, name, fold)
        for name in candidates
        for fold in range(folds)
    ]
    return reduce(DataFrame.union, run_concurrently(folded.sparkSession, tasks))


def _profile_by_role(prepared_df: DataFrame) -> Profile:
    """Profile the class counts per role, with bins computed from non-test rows only."""
    return Profile.of(
        prepared_df, "role", shared_bins(prepared_df.filter("role != 'test'"))
    )


def tune_and_refit(
    prepared_df: DataFrame, learner: Learner, role_profile: Profile | None = None
) -> TunedFit:
    """Train on the ``fit`` role, tune a threshold on ``validation``, and refit on both."""
    train_profile = (role_profile or _profile_by_role(prepared_df)).without("test")
    tuning_model, final_model = run_concurrently(
        prepared_df.sparkSession,
        [
            partial(
                learner.fit,
                prepared_df.filter("role = 'fit'"),
                train_profile.without("validation"),
            ),
            partial(learner.fit, prepared_df.filter("role != 'test'"), train_profile),
        ],
    )
    scores = checkpoint(
        with_probability(prepared_df.filter("role = 'validation'"), tuning_model).drop(
            "features"
        )
    )
    return TunedFit(final_model, tune_threshold(scores), scores)


def _cross_validate_candidates(
    train_df: DataFrame, bins: Bins, settings: TrainingSettings
) -> tuple[str, dict]:
    """Return the best candidate's name, and every candidate's mean cross-validation metrics."""
    folded = stratified_folds(train_df, "row_key", settings.folds, settings.seed)
    fold_metrics_df = cross_validate(
        folded, settings.candidates, settings.folds, settings.score_log, bins
    )
    means_df = checkpoint(average_fold_metrics(fold_metrics_df, ["model_name"]))
    best_name = (
        select_best_models(means_df, [], list(settings.candidates)).first().model_name
    )
    metrics_by_model = {
        row.model_name: {name: row[name] for name in METRIC_NAMES}
        for row in means_df.collect()
    }
    return best_name, {name: metrics_by_model[name] for name in settings.candidates}


def _evaluate_scores(scores: DataFrame, threshold: float) -> dict:
    metrics = (
        evaluate(scores, [], threshold)
        .select(*METRIC_NAMES, *CONFUSION_COLUMNS)
        .first()
    )
    return {**metrics.asDict(), "threshold": threshold}


def train_and_select(
    rows: DataFrame, key: str, names: Sequence[str], settings: TrainingSettings
) -> Bundle:
    """Return the best candidate and its report, given rows with ``label`` and unscaled ``features``.

    The model is selected by mean weighted F1 in cross-validation, and its threshold by positive F1
    on the validation rows. The test rows are used only for the reported evaluations.
    """
    score_log = settings.score_log
    if score_log is not None:
        score_log.check_unused(rows.sparkSession)
    split_fn = partial(nested_split, test_share=settings.test_share, seed=settings.seed)
    prepared_df, scaler = prepare(rows, key, names, split_fn)
    role_profile = _profile_by_role(prepared_df)
    negatives, positives = role_profile.class_sizes()
    logger.info("Training on %d negative and %d positive rows", negatives, positives)

    best_name, cv_scores = _cross_validate_candidates(
        prepared_df.filter("role != 'test'"), role_profile.bins, settings
    )
    logger.info(
        "Chose %s, with cross-validated means %s", best_name, cv_scores[best_name]
    )
    tuned = tune_and_refit(prepared_df, settings.candidates[best_name], role_profile)

    test_scores = with_probability(prepared_df.filter("role = 'test'"), tuned.model)
    test_scores = checkpoint(test_scores.select("row_key", "label", "prob"))
    if score_log is not None:
        score_log.write(tuned.validation_scores, best_name, "validation")
        score_log.write(test_scores, best_name, "test")
    report = {
        "model_name": best_name,
        "threshold": tuned.threshold,
        "cv_scores": cv_scores,
        DEFAULT_EVALUATION: _evaluate_scores(test_scores, DEFAULT_THRESHOLD),
        TUNED_EVALUATION: _evaluate_scores(test_scores, tuned.threshold),
        "class_distribution": {"neg": negatives, "pos": positives},
    }
    return Bundle(best_name, scaler, tuned.model, tuned.threshold, json.dumps(report))
