"""Decision thresholds and ranking metrics from scores.

The operators take rows with a 0/1 ``label`` and a score ``prob``, grouped by ``group_cols``.
A null or NaN score is never predicted positive, but its row is still counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    lit,
    struct,
    when,
)

from riskloom.functions.metrics import DEFAULT_THRESHOLD, is_valid_score, positive_f1
from riskloom.operators.lookups import join_lookup
from riskloom.operators.ranking import (
    compute_quantile_edges,
    with_running_totals,
    with_value_buckets,
)
from riskloom.storage import checkpoint

MAX_CANDIDATES = 200
GRID_CELLS = 2**12


def _class_counts() -> list[Column]:
    return [expr("count_if(label = 1) AS pos"), expr("count_if(label = 0) AS neg")]


def compute_score_curve(scores_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts per group, using each distinct score as the ``threshold``.

    ``pos`` and ``neg`` count the rows with exactly this score. ``rank`` is its 0-based position
    among the group's ``distinct_scores``. Ties are aggregated before the shuffle and the result is
    ranked in buckets, so one group can use the whole cluster.
    """
    # Negate scores so that ascending order puts the highest score first and NaN last.
    negated_df = scores_df.selectExpr(
        *group_cols, "label", "coalesce(-prob, double('nan')) AS place"
    )
    score_counts_df = negated_df.groupBy(*group_cols, "place").agg(*_class_counts())
    bucketed_df = with_value_buckets(
        score_counts_df, "place", compute_quantile_edges(negated_df, "place")
    )
    measures = {
        "pos": col("pos"),
        "neg": col("neg"),
        "scores": expr("int(NOT isnan(place))"),
    }
    return (
        with_running_totals(bucketed_df, group_cols, ["place"], measures)
        .filter("NOT isnan(place)")
        .selectExpr(
            *group_cols,
            "0 - place AS threshold",
            "pos",
            "neg",
            "scores_total - scores_before - 1 AS rank",
            "scores_total AS distinct_scores",
            "pos_before + pos AS tp",
            "neg_before + neg AS fp",
            "pos_total - pos_before - pos AS fn",
        )
        .select("*", positive_f1())
    )


def _candidate_index(max_candidates: int) -> Column:
    """Return a curve row's index among up to ``max_candidates`` evenly spaced ranks, else null."""
    if max_candidates < 2:
        raise ValueError(
            f"A threshold search needs at least 2 candidates, not {max_candidates}"
        )
    num_steps = max_candidates - 1
    max_rank_sql = "(distinct_scores - 1)"
    index_sql = (
        f"((rank * {num_steps} + {max_rank_sql} - 1) div greatest({max_rank_sql}, 1))"
    )
    return expr(
        f"""int(CASE
        WHEN distinct_scores <= {max_candidates} THEN rank
        WHEN {index_sql} * {max_rank_sql} div {num_steps} = rank THEN {index_sql} END)"""
    )


def _best_threshold_aggs() -> list[Column]:
    """Return aggregates that select the threshold with the highest F1; ties go to the lowest."""
    return [
        expr("min(struct(-pos_f1, threshold)).threshold AS threshold"),
        F.max("pos_f1").alias("pos_f1"),
    ]


def sweep_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Compute counts and positive F1 at up to ``max_candidates`` distinct scores, evenly spaced by rank."""
    return (
        compute_score_curve(scores_df, group_cols)
        .withColumn("candidate_no", _candidate_index(max_candidates))
        .filter("candidate_no IS NOT NULL")
        .select(*group_cols, "candidate_no", "threshold", "tp", "fp", "fn", "pos_f1")
    )


def find_best_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    wanted: DataFrame | None = None,
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return each group's best candidate from ``sweep_thresholds``, or 0.5 if it has none.

    If ``wanted`` is given, the result contains exactly its groups, including those without scores.
    """
    best_df = (
        sweep_thresholds(scores_df, group_cols, max_candidates)
        .groupBy(*group_cols)
        .agg(count("*").cast("int").alias("candidate_count"), *_best_threshold_aggs())
    )
    if wanted is not None:
        best_df = (
            wanted.select(*group_cols)
            .distinct()
            .join(best_df, list(group_cols), "left")
        )
    return best_df.fillna(
        {"candidate_count": 0, "threshold": DEFAULT_THRESHOLD, "pos_f1": 0.0}
    )


def tune_threshold(scores_df: DataFrame) -> float:
    """Return the best threshold for a single model's scores."""
    return find_best_thresholds(scores_df, []).collect()[0].threshold


def find_exact_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    max_candidates: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return each group's best threshold over all scores, plus the downsampled sweep's best F1."""
    best_sweep_f1 = F.max(
        when(_candidate_index(max_candidates).isNotNull(), col("pos_f1"))
    )
    return (
        compute_score_curve(scores_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("distinct_scores"),
            *_best_threshold_aggs(),
            best_sweep_f1.alias("thinned_pos_f1"),
        )
    )


def find_thresholds_for_recall(
    scores_df: DataFrame, group_cols: Sequence[str], target_pcts: Sequence[int]
) -> DataFrame:
    """Return the highest threshold that reaches each recall target ``target_pct``, per group.

    A target is omitted if the group has no positives, or if too many of them lack a score.
    """
    required_tp_x100 = expr("target_pct * (tp + fn)")
    return (
        compute_score_curve(scores_df, group_cols)
        .withColumn("target_pct", explode(lit(list(target_pcts))))
        .filter(
            (expr("100 * (tp - pos)") < required_tp_x100)
            & (required_tp_x100 <= expr("100 * tp"))
        )
        .selectExpr(
            *group_cols,
            "target_pct",
            "threshold",
            "tp",
            "fp",
            "fn",
            "tp / (tp + fp) AS precision_pos",
            "tp / (tp + fn) AS recall_pos",
        )
    )


def find_approximate_thresholds(
    scores_df: DataFrame,
    group_cols: Sequence[str],
    tolerance: float = 0.01,
    cells: int = GRID_CELLS,
) -> DataFrame:
    """Find a threshold per group with F1 within ``tolerance`` of the best, usually in one pass.

    Scores are binned on a fixed grid, so shuffle size does not grow with the row count. F1 within
    a cell is bounded above by including all of the cell's positives and none of its negatives.
    Only groups whose gap to that bound reaches the tolerance get a full search. ``pos_f1`` is exact.
    """
    prob = when(is_valid_score(col("prob")), col("prob"))
    cell = when(prob.isNotNull(), expr(f"int(least(greatest(prob, 0), 1) * {cells})"))
    cumulative_window = Window.partitionBy(*group_cols).orderBy(desc_nulls_last("cell"))
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    upper_bound_sql = (
        "try_divide(2 * tp, 2 * tp + fp + fn - if(threshold < highest, neg, 0))"
    )
    estimates_df = checkpoint(
        scores_df.groupBy(*group_cols, cell.alias("cell"))
        .agg(
            *_class_counts(),
            F.min(prob).alias("threshold"),
            F.max(prob).alias("highest"),
        )
        .withColumns(
            {
                "tp": F.sum("pos").over(cumulative_window),
                "fp": F.sum("neg").over(cumulative_window),
                "fn": F.sum("pos").over(group_window)
                - F.sum("pos").over(cumulative_window),
                "row_count": F.sum(col("pos") + col("neg")).over(group_window),
            }
        )
        .filter("cell IS NOT NULL")
        .select("*", positive_f1())
        .groupBy(*group_cols, "row_count", expr("tp + fn AS pos"))
        .agg(
            *_best_threshold_aggs(),
            expr(f"coalesce(max({upper_bound_sql}), 0) AS bound"),
        )
    )
    is_within_tolerance = col("bound") - col("pos_f1") < tolerance
    resolved_df = estimates_df.filter(is_within_tolerance).drop("bound")
    unresolved_df = estimates_df.filter(~is_within_tolerance).select(
        struct(*group_cols).alias("_group"), "row_count", col("pos").alias("positives")
    )
    if unresolved_df.isEmpty():
        return resolved_df
    unresolved_scores_df = join_lookup(
        scores_df.withColumn("_group", struct(*group_cols)), unresolved_df, ["_group"]
    )
    exact_df = find_exact_thresholds(
        unresolved_scores_df, [*group_cols, "row_count", "positives"]
    )
    return resolved_df.union(
        exact_df.withColumnRenamed("positives", "pos").select(resolved_df.columns)
    )


def compute_ranking_metrics(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute exact ROC AUC and average precision over the rows with a valid score."""
    return (
        compute_score_curve(scores_df.filter(is_valid_score(col("prob"))), group_cols)
        .groupBy(*group_cols)
        .agg(
            expr("sum(pos) AS pos"),
            expr("sum(neg) AS neg"),
            expr(
                "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
            ),
            expr(
                "try_divide(sum(pos * (tp / (tp + fp))), sum(pos)) AS average_precision"
            ),
        )
    )
