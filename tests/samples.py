"""Small test datasets and Python reference implementations. All data here is synthetic."""

import gc
import tracemalloc
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.layout import Layout
from riskloom.models.bundle import Bundle
from riskloom.models.linear import LOGISTIC_KIND, LinearModel
from riskloom.models.scaler import Scaler
from riskloom.sources.tables import SCHEMAS

TINY_LAYOUT = Layout("y", ("a", "b"), "p", "c", "old", "YES", "NO")

# This model's margin is a - 1, independent of b.
A_OVER_ONE_BUNDLE = Bundle(
    "a_over_one",
    Scaler(("a", "b"), (1.0, 0.0), (2.0, 0.0)),
    LinearModel(LOGISTIC_KIND, (2.0, 0.0), 0.0),
)


def sigmoid(margin):
    return 1 / (1 + np.exp(-margin))


def make_lines_df(spark: SparkSession, *files: Sequence[str]) -> DataFrame:
    """Build a ``survey_lines`` DataFrame from file contents. Line 2 of the first file gets ID 102."""
    rows = [
        (100 * file_id + line_no, file_id, line_no, line)
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMAS["survey_lines"])


def make_message(
    message_id: int, payload: str | bytes | None, day: int = 1, site: int | None = 1
):
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    return (message_id, site, datetime(2025, 3, day, 9, 30), payload_bytes)


def make_messages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS["health_messages"]).coalesce(2)


def make_classification_data(
    num_rows: int, width: int = 5, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate small integer-valued features and mostly 0 labels that depend on the first three features."""
    rng = np.random.default_rng(seed)
    features = rng.integers(-3, 4, (num_rows, width)).astype(float)
    margin = (
        features[:, 0]
        - 0.7 * features[:, 1]
        + 0.3 * features[:, 0] * features[:, 2]
        - 2
    )
    return features, (rng.random(num_rows) < sigmoid(margin)).astype(int)


def make_mixed_cardinality_data(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate ``make_classification_data`` rows with a unique first feature and nine sparse binary flags."""
    rng = np.random.default_rng(1)
    features, labels = make_classification_data(num_rows, width=3)
    features[:, 0] += rng.random(num_rows)
    flags = rng.random((num_rows, 9)) < np.geomspace(0.003, 0.3, 9)
    return np.column_stack([features, flags]), labels


def make_training_df(
    spark: SparkSession, features: np.ndarray, labels: np.ndarray
) -> DataFrame:
    rows = zip(range(len(labels)), labels.tolist(), features.tolist())
    return spark.createDataFrame(
        list(rows), "row_key long, label int, features array<double>"
    )


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def f1_at_threshold(
    labels: Sequence[int], scores: Sequence[float | None], threshold: float
) -> float:
    labels = np.asarray(labels)
    predicted_positive = np.asarray(scores, float) >= threshold
    return float(
        2
        * labels[predicted_positive].sum()
        / max(labels.sum() + predicted_positive.sum(), 1)
    )


def candidates(scores: Sequence[float | None], limit: int = 200) -> list[float]:
    distinct = sorted(
        {score for score in scores if score is not None and score == score}
    )
    if len(distinct) <= limit:
        return distinct
    return [
        distinct[step * (len(distinct) - 1) // (limit - 1)] for step in range(limit)
    ]


def reference_best_threshold(
    labels: Sequence[int], scores: Sequence[float | None], limit: int = 200
) -> float:
    return max(
        candidates(scores, limit),
        key=lambda threshold: f1_at_threshold(labels, scores, threshold),
        default=0.5,
    )


def _build_design_and_weights(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    return np.column_stack([np.ones(len(labels)), features]), weights


def logistic_objective(
    features: np.ndarray, labels: np.ndarray, params, c: float = 1.0
) -> float:
    """Return the L2-regularized, class-balanced log loss for ``params`` (intercept, then coefficients)."""
    design, weights = _build_design_and_weights(features, labels)
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ params))
    return float(np.dot(params, params) / 2 + c * weights @ losses)


def fit_reference_logistic(
    features: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Return the parameters that minimize ``logistic_objective``, using Newton's method."""
    design, weights = _build_design_and_weights(features, labels)
    params = np.zeros(design.shape[1])
    for _ in range(50):
        prob = sigmoid(design @ params)
        gradient = params + c * design.T @ (weights * (prob - labels))
        hessian = (
            np.eye(len(params)) + c * (design.T * weights * prob * (1 - prob)) @ design
        )
        params -= np.linalg.solve(hessian, gradient)
    return params


def reference_leaf_value(tree, row: Sequence[float]) -> float:
    """Traverse the tree node by node and return the leaf value for a single row."""
    left, right, feature, threshold, value = tree
    node = 0
    while left[node] >= 0:
        node = left[node] if row[feature[node]] <= threshold[node] else right[node]
    return float(value[node])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak Python and NumPy memory usage of ``func``, with cyclic garbage collection disabled."""
    gc.disable()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        gc.enable()
