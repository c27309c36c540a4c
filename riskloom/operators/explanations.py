"""Forest model explanations: per-row feature contributions and global permutation importance.

The operators expect unscaled, finite ``features`` ordered as in ``feature_names``. Each makes two
passes without shuffling the input rows. The data collected to the driver between passes is no
larger than the model.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    expr,
    get,
    lit,
    transform,
)

from riskloom.models.bundle import Bundle
from riskloom.models.tree_walk import (
    TraversalTree,
    to_list_array,
    to_matrix,
    iter_leaf_values,
    iter_leaf_indices,
    advance_nodes,
)
from riskloom.models.trees import FOREST
from riskloom.operators.lottery import SEED, HASH_RANGE, sampling_hash

NUM_PERMUTATIONS = 8

# Large enough to amortize the fixed per-node cost of traversing the forest.
_VARIANTS_PER_BATCH = 65_536

# Treat contributions that differ only because of floating-point summation order as ties.
_TIE_TOLERANCE = 1e-12

_COUNT_COLUMNS = [
    "feature_no",
    "pos",
    "tp",
    "flagged",
    "shuffled_tp",
    "shuffled_flagged",
]


def _with_scaled_features(
    df: DataFrame, bundle: Bundle, feature_names: Sequence[str]
) -> DataFrame:
    if bundle.model.kind != FOREST:
        raise ValueError(f"Bundle {bundle.name} is not a forest")
    return df.withColumn("scaled", bundle.scaler.transform("features", feature_names))


def _compute_histograms(
    scaled_df: DataFrame,
    sizes: Sequence[int],
    assign_bins: Callable[[np.ndarray], Iterable[np.ndarray]],
) -> list[np.ndarray]:
    """Compute histograms of the given sizes over all rows.

    ``assign_bins`` maps a feature matrix to one array of bin indices per histogram.
    """

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(sum(sizes), np.int64)
        for batch in batches:
            for start, bins in zip(
                np.cumsum([0, *sizes]), assign_bins(to_matrix(batch["scaled"]))
            ):
                np.add.at(counts[start:], bins, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    partial_counts = scaled_df.select("scaled").mapInArrow(
        count_bins, "cell long, rows long"
    )
    nonempty_bins, row_counts = (
        partial_counts.groupBy("cell").sum("rows").toArrow().columns
    )
    totals = np.zeros(sum(sizes), np.int64)
    totals[nonempty_bins.to_numpy()] = row_counts.to_numpy()
    return np.split(totals, np.cumsum(sizes[:-1], dtype=int))


def _compute_node_values(walk: TraversalTree, leaf_rows: np.ndarray) -> np.ndarray:
    """Compute the mean leaf value of the rows that reach each node."""
    children, *_, leaf_value = walk
    levels, nodes = [], np.zeros(1, int)
    while len(nodes := nodes[children[nodes, 0] != nodes]):
        levels.append(nodes)
        nodes = children[nodes].ravel()
    sums = np.array([leaf_rows, np.where(leaf_rows > 0, leaf_value, 0) * leaf_rows])
    for nodes in reversed(levels):
        sums[:, nodes] = sums[:, children[nodes]].sum(axis=2)
    return sums[1] / np.maximum(sums[0], 1)


def explain(df: DataFrame, bundle: Bundle, feature_names: Sequence[str]) -> DataFrame:
    """Add ``prob``, split into the dataset mean ``base_prob`` and per-feature ``contributions``.

    At each split on a row's decision path, the change in mean leaf value is attributed to the
    split feature. ``top_feature`` has the highest contribution, with ties broken by feature order.
    """
    scaled_df = _with_scaled_features(df, bundle, feature_names)
    trees = bundle.model.broadcast(df.sparkSession)
    node_counts = bundle.model.node_counts
    leaf_rows = _compute_histograms(
        scaled_df, node_counts, lambda matrix: iter_leaf_indices(trees, matrix)
    )
    node_values = list(map(_compute_node_values, bundle.model.walks, leaf_rows))
    broadcast_node_values = df.sparkSession.sparkContext.broadcast(node_values)

    @arrow_udf("prob double, contributions array<double>")
    def explain_udf(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        contributions = np.zeros(matrix.shape)
        for tree, means in zip(trees, broadcast_node_values.value):
            active_rows = np.arange(len(matrix))
            nodes = np.zeros(len(matrix), np.intp)
            while len(active_rows):
                next_nodes = advance_nodes(tree, matrix, active_rows, nodes)
                contributions[active_rows, tree[1].take(nodes)] += means.take(
                    next_nodes
                ) - means.take(nodes)
                active_rows = active_rows[next_nodes != nodes]
                nodes = next_nodes[next_nodes != nodes]
        num_trees = len(trees)
        leaf_sum = sum(iter_leaf_values(trees, matrix))
        fields = [leaf_sum / num_trees, to_list_array(contributions / num_trees)]
        return pa.StructArray.from_arrays(fields, ["prob", "contributions"])

    is_top = transform(
        "contributions", lambda x: array_max("contributions") - x <= _TIE_TOLERANCE
    )
    top_feature = get(
        lit(list(bundle.features)), array_position(is_top, True).cast("int") - 1
    )
    base_prob = lit(float(np.mean([values[0] for values in node_values]))).alias(
        "base_prob"
    )
    return (
        scaled_df.withColumn("_credited", explain_udf("scaled"))
        .select(*df.columns, "_credited.prob", base_prob, "_credited.contributions")
        .withColumn("top_feature", top_feature)
    )


def _get_split_points(bundle: Bundle) -> list[np.ndarray]:
    """Return each feature's upper bin edges: its sorted distinct split thresholds and infinity."""
    left, _, feature, threshold, _ = map(np.concatenate, zip(*bundle.model.trees))
    feature_thresholds = (
        threshold[(left >= 0) & (feature == i)] for i in range(len(bundle.features))
    )
    return [
        np.unique(np.append(thresholds, np.inf)) for thresholds in feature_thresholds
    ]


def _build_permuted_variants(
    offset: np.ndarray, column: np.ndarray, points: np.ndarray, share: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, new values and counts for the permutations that change a feature's bin.

    ``points`` holds the upper bin edges and ``share`` the cumulative distribution over the bins.
    """
    sampled_bins = np.searchsorted(
        share, (np.arange(1, NUM_PERMUTATIONS + 1) - offset[:, None]) / NUM_PERMUTATIONS
    )
    run_starts = np.flatnonzero(np.diff(sampled_bins, prepend=-1))
    row_idx = run_starts // NUM_PERMUTATIONS
    bins = sampled_bins.take(run_starts)
    changed = bins != np.searchsorted(points, column)[row_idx]
    return (
        row_idx[changed],
        points[bins[changed]],
        np.diff(run_starts, append=sampled_bins.size)[changed],
    )


def permutation_importance(
    df: DataFrame,
    key_col: str,
    bundle: Bundle,
    feature_names: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Compute the positive-class F1 of labelled rows before and after permuting each feature.

    Permutation is simulated by sampling from the feature's exact distribution, which avoids a
    shuffle. Each row is scored at ``NUM_PERMUTATIONS`` evenly spaced quantiles, offset by a hash
    of its key. The result is empty if there are no positive rows.
    """
    scaled_df = _with_scaled_features(df, bundle, feature_names)
    trees = bundle.model.broadcast(df.sparkSession)
    bin_edges = _get_split_points(bundle)
    threshold = bundle.threshold
    sizes = [len(points) for points in bin_edges]
    histograms = _compute_histograms(
        scaled_df, sizes, lambda matrix: map(np.searchsorted, bin_edges, matrix.T)
    )
    cdfs = [counts.cumsum() / max(counts.sum(), 1) for counts in histograms]

    def predict(matrix: np.ndarray) -> np.ndarray:
        return sum(iter_leaf_values(trees, matrix)) / len(trees) >= threshold

    def predict_variants(
        matrix: np.ndarray,
        row_idx: np.ndarray,
        feature_idx: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        predictions = np.empty(len(row_idx), np.int64)
        for start in range(0, len(row_idx), _VARIANTS_PER_BATCH):
            chunk = slice(start, start + _VARIANTS_PER_BATCH)
            variants = matrix[row_idx[chunk]]
            variants[np.arange(len(variants)), feature_idx[chunk]] = values[chunk]
            predictions[chunk] = predict(variants)
        return predictions

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["scaled"])
            offset = batch["offset"].to_numpy()
            is_positive, base_preds = batch["label"].to_numpy() == 1, predict(matrix)
            variants = map(
                partial(_build_permuted_variants, offset), matrix.T, bin_edges, cdfs
            )
            row_idx, values, weights = zip(*variants)
            feature_idx = np.repeat(np.arange(len(bin_edges)), list(map(len, row_idx)))
            row_idx, values, weights = map(np.concatenate, (row_idx, values, weights))
            deltas = weights * (
                predict_variants(matrix, row_idx, feature_idx, values)
                - base_preds[row_idx]
            )
            base_counts = [
                mask.sum()
                for mask in (is_positive, base_preds[is_positive], base_preds)
            ]
            totals = (
                NUM_PERMUTATIONS * base_count
                + np.bincount(feature_idx, delta, len(bin_edges)).astype(np.int64)
                for base_count, delta in zip(
                    base_counts[1:], (deltas * is_positive[row_idx], deltas)
                )
            )
            columns = (
                np.arange(len(bin_edges)),
                *(np.full(len(bin_edges), count) for count in base_counts),
                *totals,
            )
            yield pa.record_batch(list(columns), names=_COUNT_COLUMNS)

    offset = (sampling_hash(key_col, seed, "shuffle") / HASH_RANGE).alias("offset")
    base_f1 = expr("2 * tp / (pos + flagged)")
    permuted_f1 = expr(
        f"2 * shuffled_tp / ({NUM_PERMUTATIONS} * pos + shuffled_flagged)"
    )
    return (
        scaled_df.select("label", "scaled", offset)
        .mapInArrow(
            count_predictions, ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        )
        .groupBy("feature_no")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS[1:]))
        .filter("pos > 0")
        .select(
            get(lit(list(bundle.features)), col("feature_no").cast("int")).alias(
                "feature"
            ),
            "pos",
            base_f1.alias("base_pos_f1"),
            permuted_f1.alias("shuffled_pos_f1"),
            (base_f1 - permuted_f1).alias("importance"),
        )
    )
