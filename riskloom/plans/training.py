"""Fitting, comparing, tuning and saving models."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, avg, col, expr, get, inline, lit, when

from riskloom.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    METRIC_NAMES,
    meets_threshold,
)
from riskloom.jobs import retrain
from riskloom.jobs.train import train_from_csv
from riskloom.layout import HEALTH
from riskloom.learners import selection
from riskloom.learners.boosting import GradientBoostedTrees
from riskloom.learners.forest import RandomForest
from riskloom.learners.linear import LeastSquaresSvm, LogisticRegression
from riskloom.learners.out_of_bag import out_of_bag
from riskloom.learners.training_rows import Learner, Profile
from riskloom.models.bundle import Bundle
from riskloom.models.scaler import Scaler
from riskloom.operators import splits
from riskloom.operators.evaluation import MODEL_ORDER, TIE_TOLERANCE, evaluate
from riskloom.operators.reports import DEFAULT_EVALUATION, TUNED_EVALUATION
from riskloom.operators.responses import with_filled_features
from riskloom.operators.scoring import score
from riskloom.plans.inputs import RESPONSE_KEY, health_messages, read_valid_responses
from riskloom.session import run_concurrently, repartition_if_small
from riskloom.sources.bundles import (
    load_catalog_bundle,
    get_current_version_path,
    load_bundle,
    save_bundle,
)
from riskloom.sources.tables import read_table, table_path
from riskloom.storage import checkpoint, new_work_path

PENALTY_STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0)
RETRAINING_DAY = date(2025, 3, 22)


def _prepare_training_data(
    spark: SparkSession, sf_dir: str, split_fn: selection.SplitFunction | None = None
) -> tuple[DataFrame, Scaler]:
    responses = repartition_if_small(read_valid_responses(spark, sf_dir))
    return selection.prepare(responses, RESPONSE_KEY, HEALTH.features, split_fn)


def _probability_column() -> Column:
    return col("prob").alias(HEALTH.probability_key)


def _prediction_column(threshold: float = DEFAULT_THRESHOLD) -> Column:
    prob = col("prob")
    return when(prob.isNotNull(), meets_threshold(prob, threshold).cast("int")).alias(
        "predicted"
    )


def fit_logistic_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a balanced logistic model on all valid responses; return coefficients and objective."""
    df, _ = _prepare_training_data(spark, sf_dir)
    learner = LogisticRegression()
    model = learner.fit(df)
    terms = arrays_zip(
        lit(["intercept", *HEALTH.features]),
        lit([model.intercept, *model.coefficients]),
    )
    objective_df = learner.objective(df, model)
    return objective_df.select(inline(terms).alias("term", "coefficient"), "objective")


def _train_and_score(spark: SparkSession, sf_dir: str, learner: Learner) -> DataFrame:
    df, _ = _prepare_training_data(spark, sf_dir, splits.stratified_split)
    scored_df = selection.with_probability(df, learner.fit(df.filter("role = 'train'")))
    return scored_df.select(
        RESPONSE_KEY, "label", "role", _probability_column(), _prediction_column()
    )


def train_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a balanced logistic model on the training split and score training and test rows."""
    return _train_and_score(spark, sf_dir, LogisticRegression())


def evaluate_held_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the balanced logistic model on the held-out and training splits."""
    scored_df = train_logistic(spark, sf_dir).withColumnRenamed(
        HEALTH.probability_key, "prob"
    )
    return evaluate(scored_df, ["role"])


def train_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a balanced random forest on the training split and score training and test rows."""
    return _train_and_score(spark, sf_dir, RandomForest())


def forest_out_of_bag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid response's out-of-bag score, with its bootstrap draws and tree leaves."""
    df = repartition_if_small(read_valid_responses(spark, sf_dir)).withColumnRenamed(
        RESPONSE_KEY, "row_key"
    )
    oob_df = out_of_bag(df, RandomForest())
    return oob_df.withColumnRenamed("row_key", RESPONSE_KEY).drop("features")


def train_boosted_trees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the training split and score training and test rows."""
    return _train_and_score(spark, sf_dir, GradientBoostedTrees())


def cross_validate_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return confusion counts and metrics for the three default models on the same three folds."""
    folds_df, _ = _prepare_training_data(spark, sf_dir, splits.stratified_folds)
    return selection.cross_validate(
        folds_df, selection.default_candidates()
    ).selectExpr(
        "model_name",
        "fold",
        "tp + fp + fn + tn AS fold_rows",
        "tp + fn AS fold_pos",
        *CONFUSION_COLUMNS,
        *METRIC_NAMES,
        "avg(weighted_f1) OVER (PARTITION BY model_name) AS mean_weighted_f1",
    )


def cross_validate_margin_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's out-of-fold SVM margin and the score derived from it."""
    folds_df, _ = _prepare_training_data(spark, sf_dir, splits.stratified_folds)
    fold_profiles = Profile.of(folds_df, "fold")
    score_fold = partial(
        selection.held_out_scores, folds_df, fold_profiles, LeastSquaresSvm()
    )
    fold_scores = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(splits.NUM_FOLDS)]
    )
    return reduce(DataFrame.union, fold_scores).select(
        RESPONSE_KEY,
        "label",
        "fold",
        col("output").alias("margin"),
        col("prob").alias("score"),
        _prediction_column(),
    )


def logistic_strength_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate five values of the logistic regularization parameter and flag the best."""
    folds_df, _ = _prepare_training_data(spark, sf_dir, splits.stratified_folds)
    candidates = {
        str(index): LogisticRegression(c) for index, c in enumerate(PENALTY_STRENGTHS)
    }
    mean_metrics = (
        selection.cross_validate(folds_df, candidates)
        .groupBy(col("model_name").cast("int").alias("candidate_no"))
        .agg(
            expr("sum(tp + fp + fn + tn) AS row_count"),
            *(avg(m).alias(m) for m in METRIC_NAMES),
        )
    )
    is_below_best = expr(f"max(weighted_f1) OVER () - weighted_f1 > {TIE_TOLERANCE}D")
    return mean_metrics.withColumn("behind", is_below_best).select(
        "candidate_no",
        get(lit(list(PENALTY_STRENGTHS)), "candidate_no").alias("c"),
        "row_count",
        *METRIC_NAMES,
        expr("row_number() OVER (ORDER BY behind, candidate_no) = 1 AS selected"),
    )


def tune_threshold_and_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune the threshold on validation scores, refit, and score the test split at it."""
    df, _ = _prepare_training_data(spark, sf_dir, splits.nested_split)
    tuned = selection.tune_and_refit(df, LogisticRegression())
    test_scores = selection.with_probability(df.filter("role = 'test'"), tuned.model)
    all_splits_df = test_scores.unionByName(
        tuned.validation_scores, allowMissingColumns=True
    ).unionByName(df.filter("role = 'fit'"), allowMissingColumns=True)
    threshold = lit(tuned.threshold).alias("threshold")
    return all_splits_df.select(
        RESPONSE_KEY,
        "label",
        "role",
        _probability_column(),
        threshold,
        _prediction_column(tuned.threshold),
    )


def bundle_save_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every response with a newly trained bundle before and after a save/load round trip."""
    df, scaler = _prepare_training_data(spark, sf_dir, splits.nested_split)
    tuned = selection.tune_and_refit(df, LogisticRegression())
    original = Bundle(tuned.model.kind, scaler, tuned.model, tuned.threshold)
    bundle_dir = new_work_path(spark, "bundle")
    save_bundle(spark, original, bundle_dir)
    reloaded = load_bundle(spark, bundle_dir)

    responses = with_filled_features(
        read_table(spark, sf_dir, "survey_responses"), original.features
    )
    return score(
        score(responses, original, prefix="fresh_"), reloaded, original.features
    ).select(
        RESPONSE_KEY,
        col("fresh_prob").alias("prob_before"),
        col("prob").alias("prob_after"),
        lit(original.threshold).alias("threshold_before"),
        lit(reloaded.threshold).alias("threshold_after"),
        "predicted",
    )


def _split_messages_by_date(
    spark: SparkSession, sf_dir: str, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    examples = checkpoint(retrain.labelled_examples(health_messages(spark, sf_dir)))
    responses = repartition_if_small(read_valid_responses(spark, sf_dir))
    history_df = retrain.build_training_history(
        responses, RESPONSE_KEY, examples, cutoff_date
    )
    return history_df, examples.filter(col("sent_date") >= cutoff_date)


def retrain_from_messages(
    spark: SparkSession, sf_dir: str, cutoff_date: date = RETRAINING_DAY
) -> DataFrame:
    """Retrain on pre-cutoff data; score the remaining messages with it and ``logistic_base``."""
    history_df, holdout_df = _split_messages_by_date(spark, sf_dir, cutoff_date)
    retrained = retrain.retrain(
        history_df, LogisticRegression(), new_work_path(spark, "bundle")
    )
    baseline = load_catalog_bundle(spark, sf_dir, "logistic_base")
    scored_df = score(
        score(holdout_df, baseline, HEALTH.features, "old_"), retrained, prefix="new_"
    )
    return scored_df.select("message_id", "label", "old_prob", "new_prob")


def retrain_and_promote(
    spark: SparkSession, sf_dir: str, cutoff_date: date = RETRAINING_DAY
) -> DataFrame:
    """Check if a challenger fit and tuned before the cutoff beats ``logistic_base`` from then on."""
    history_df, holdout_df = _split_messages_by_date(spark, sf_dir, cutoff_date)
    champion = load_catalog_bundle(spark, sf_dir, "logistic_base")
    challenger = retrain.train_challenger(history_df, LogisticRegression())
    return retrain.promote(
        champion, challenger, holdout_df, new_work_path(spark, "bundle")
    )


def train_select_save(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train end to end on the CSV lines; return the saved report, one row per test evaluation."""
    bundle_dir = new_work_path(spark, "bundle")
    train_from_csv(spark, table_path(sf_dir, "survey_lines"), bundle_dir)
    unpivot_expr = (
        f"stack(2, 'default', {DEFAULT_EVALUATION}, 'tuned', {TUNED_EVALUATION})"
    )
    report_df = spark.read.json(
        f"{get_current_version_path(spark, bundle_dir)}/report.json", multiLine=True
    )
    return report_df.selectExpr(
        "*", f"{unpivot_expr} AS (evaluation, test)"
    ).selectExpr(
        "evaluation",
        "model_name",
        "test.threshold",
        *(f"cv_scores.{name}.weighted_f1 AS cv_{name}" for name in MODEL_ORDER),
        *(f"test.{name}" for name in CONFUSION_COLUMNS + METRIC_NAMES),
        "test.tp + test.fp + test.fn + test.tn AS test_rows",
        "test.tp + test.fn AS test_pos",
        "class_distribution.*",
    )
