"""Thresholding, confusion counts and classification metrics. Label 1 is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, count_if, expr, isnan, lit, nanvl

DEFAULT_THRESHOLD = 0.5

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

_POSITIVE_F1 = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0)"
_NEGATIVE_F1 = "coalesce(try_divide(2 * tn, 2 * tn + fp + fn), 0)"
_METRIC_FORMULAS = {
    "weighted_f1": f"""coalesce(try_divide(
        (tp + fn) * {_POSITIVE_F1} + (tn + fp) * {_NEGATIVE_F1}, tp + fp + fn + tn), 0)""",
    "pos_f1": _POSITIVE_F1,
    "precision_pos": "coalesce(try_divide(tp, tp + fp), 0)",
    "recall_pos": "coalesce(try_divide(tp, tp + fn), 0)",
}
METRIC_NAMES = tuple(_METRIC_FORMULAS)


def is_valid_score(prob: Column) -> Column:
    """Check that a score is neither null nor NaN, so it can be ranked."""
    return prob.isNotNull() & ~isnan(prob)


def meets_threshold(prob: Column, threshold: Column | float) -> Column:
    """Check that a score is at or above the threshold. Returns false for null and NaN."""
    return coalesce(nanvl(prob, lit(None)) >= threshold, lit(False))


def confusion_counts(label: Column, predicted_positive: Column) -> list[Column]:
    """Aggregate ``tp``, ``fp``, ``fn`` and ``tn`` from a 0/1 label and a boolean prediction."""
    actual_positive = label == 1
    return [
        count_if(actual_positive & predicted_positive).alias("tp"),
        count_if(~actual_positive & predicted_positive).alias("fp"),
        count_if(actual_positive & ~predicted_positive).alias("fn"),
        count_if(~actual_positive & ~predicted_positive).alias("tn"),
    ]


def positive_f1() -> Column:
    """Compute ``pos_f1`` from columns ``tp``, ``fp`` and ``fn``; 0 if the denominator is zero."""
    return expr(_POSITIVE_F1).alias("pos_f1")


def classification_metrics() -> list[Column]:
    """Compute each of ``METRIC_NAMES`` from ``CONFUSION_COLUMNS``; 0 if the denominator is zero.

    ``weighted_f1`` is the average F1 of both classes, weighted by support.
    """
    return [expr(formula).alias(name) for name, formula in _METRIC_FORMULAS.items()]
