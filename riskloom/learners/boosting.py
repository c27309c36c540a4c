"""Gradient-boosted trees with logistic loss, as in Friedman, "Greedy Function Approximation".

Rows are cached in blocks of bin indices. In each pass, every block sums its residuals into a
fixed-size histogram, Spark merges the histograms, and splits are chosen from the result. Every
split and leaf is computed from all rows, with all previous trees applied. MLlib's implementation
has no prior and no Newton leaf values.

To reduce passes, the upper levels of a tree are first built speculatively from a small sample, as
in Gehrke et al., "BOAT" (SIGMOD 1999). The full pass then yields the exact splits down to the first
mismatch, and only the levels below that need another pass. Speculation never changes the model.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from riskloom.learners import residuals
from riskloom.learners.residuals import TrainingBlock, ShallowTree
from riskloom.learners.training_rows import Profile, in_full_partitions
from riskloom.models.tree_walk import Tree, to_matrix
from riskloom.models.trees import BOOSTED, TreeEnsemble
from riskloom.operators.lottery import SEED, HASH_RANGE, sampling_hash
from riskloom.storage import get_shared_root

# Each row's node index is stored in a single byte.
MAX_DEPTH = 8

_GUESSING_ROWS = 50_000
_TREES_PER_CACHE = 5
_TREES_PER_CHECKPOINT = 50
_HISTOGRAMS_PER_MERGE = 64

# Up to this many histograms are summed on the driver, as another stage is not worth the overhead.
_COLLECTED_HISTOGRAMS = 4

# Lower bound on the Hessian, which keeps the step of an empty or perfectly fitted leaf finite.
_MIN_CURVATURE = 1e-6


@dataclass(frozen=True)
class GradientBoostedTrees:
    """Gradient boosting learner. Classes are not weighted, to avoid biasing the probabilities.

    Training uses all rows and is deterministic. Trees may split between any two values of a feature
    with at most ``max_bins`` distinct values, and otherwise at that many exact quantiles.
    """

    trees: int = 200
    learning_rate: float = 0.05
    depth: int = 3
    max_bins: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be between 1 and {MAX_DEPTH}")

    def fit(self, rows: DataFrame, profile: Profile | None = None) -> TreeEnsemble:
        """Fit on training rows, starting from the log odds of the positive class."""
        profile = profile or Profile.of(rows)
        negatives, positives = profile.class_sizes()
        prior = math.log(positives / negatives)
        edges = profile.bins(self.max_bins)
        row_count = negatives + positives
        blocks = _build_binned_blocks(in_full_partitions(rows, row_count), edges, prior)
        sample = _build_sample_block(rows, row_count, edges, prior)
        # Smallest fixed-point unit for which block sums are exact doubles and the total fits a long.
        unit = 2.0 ** -min(36, 62 - row_count.bit_length())
        trees = self._boost(
            blocks, sample, [len(feature_edges) + 1 for feature_edges in edges], unit
        )
        return TreeEnsemble(
            BOOSTED, tuple(_to_serving_tree(tree, edges) for tree in trees), prior
        )

    def _boost(
        self,
        blocks: RDD[TrainingBlock],
        sample: TrainingBlock,
        bin_counts: list[int],
        unit: float,
    ) -> list[ShallowTree]:
        """Run the boosting iterations and return the fitted trees.

        The cached margins include the ``applied_trees``. Every pass reapplies the few
        ``pending_trees``, until the cache is replaced with blocks that include them too.
        """
        applied_trees, pending_trees, cached_rdds, scales = (
            [],
            [],
            [blocks],
            [[1], [unit], [unit]],
        )

        def compute_full_histogram(tree: ShallowTree) -> np.ndarray:
            histogram_fn = partial(
                residuals.histogram, pending_trees, tree, bin_counts, unit
            )
            return _total(cached_rdds[-1].map(histogram_fn))

        def compute_sample_histogram(tree: ShallowTree) -> np.ndarray:
            return residuals.histogram([], tree, bin_counts, unit, sample)

        def add_level(tree: ShallowTree, histogram: np.ndarray) -> ShallowTree:
            leaf_histograms = histogram.reshape(
                len(tree.leaves), -1, *histogram.shape[1:]
            ).sum(axis=1)
            return self._deepened(tree, leaf_histograms * scales, bin_counts)

        try:
            for tree_index in range(self.trees):
                if len(pending_trees) == _TREES_PER_CACHE:
                    updated_blocks = cached_rdds[-1].map(
                        partial(residuals.advanced, pending_trees)
                    )
                    cached_rdds.append(
                        _kept(updated_blocks, tree_index % _TREES_PER_CHECKPOINT == 0)
                    )
                    applied_trees, pending_trees = applied_trees + pending_trees, []
                pending_trees.append(
                    _grow_tree(
                        self.depth,
                        compute_full_histogram,
                        compute_sample_histogram,
                        add_level,
                    )
                )
                sample = residuals.advanced(pending_trees[-1:], sample)
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for cached_blocks in cached_rdds:
                cached_blocks.unpersist()
        return applied_trees + pending_trees

    def _deepened(
        self, tree: ShallowTree, leaf_histograms: np.ndarray, bin_counts: list[int]
    ) -> ShallowTree:
        """Return the tree with each leaf split in two, using damped Newton steps as leaf values."""
        splits, child_sums = zip(
            *(_find_best_split(histogram, bin_counts) for histogram in leaf_histograms)
        )
        _, residual, hessian = np.hstack(child_sums)
        leaf_values = (
            self.learning_rate * residual / np.maximum(hessian, _MIN_CURVATURE)
        )
        return ShallowTree((*tree.levels, splits), tuple(leaf_values.tolist()))


def _grow_tree(
    depth: int,
    compute_full_histogram: Callable[[ShallowTree], np.ndarray],
    compute_sample_histogram: Callable[[ShallowTree], np.ndarray],
    add_level: Callable[[ShallowTree, np.ndarray], ShallowTree],
) -> ShallowTree:
    """Grow one tree from its leaf histograms, in one to ``depth`` passes over the data."""
    tree = residuals.ROOT_ONLY_TREE
    while len(tree.levels) < depth:
        speculative_tree = tree
        while len(speculative_tree.levels) < depth - 1:
            speculative_tree = add_level(
                speculative_tree, compute_sample_histogram(speculative_tree)
            )
        histogram = compute_full_histogram(speculative_tree)
        while tree.levels == speculative_tree.levels[: len(tree.levels)]:
            tree = add_level(tree, histogram)
    return tree


def _total(histograms: RDD[np.ndarray]) -> np.ndarray:
    """Sum histograms, merging on the executors to bound the data collected to the driver."""

    def sum_partition(partition: Iterator[np.ndarray]) -> list[np.ndarray]:
        return [sum(partition)]

    sums = histograms.mapPartitions(sum_partition)
    while (num_partitions := sums.getNumPartitions()) > _COLLECTED_HISTOGRAMS:
        sums = sums.repartition(
            math.ceil(num_partitions / _HISTOGRAMS_PER_MERGE)
        ).mapPartitions(sum_partition)
    return sum(sums.collect())


def _bin_features(vectors: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    """Return one array of bin indices per feature: the number of edges below each row's value."""
    columns = to_matrix(vectors).reshape(-1, len(edges)).T
    return np.array(list(map(np.searchsorted, edges, columns)), _bin_dtype(edges))


def _bin_dtype(edges: list[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _build_sample_block(
    rows: DataFrame, row_count: int, edges: list[np.ndarray], prior: float
) -> TrainingBlock:
    sample_df = rows.filter(
        sampling_hash("row_key", SEED, "guess") / HASH_RANGE
        <= _GUESSING_ROWS / row_count
    )
    labels, vectors = sample_df.select("label", "features").toArrow().columns
    is_positive = labels.to_numpy() == 1
    return TrainingBlock(
        _bin_features(vectors.combine_chunks(), edges),
        is_positive,
        np.full(len(is_positive), prior),
    )


def _kept(
    blocks: RDD[TrainingBlock], with_checkpoint: bool = True
) -> RDD[TrainingBlock]:
    """Persist blocks for later passes. Lost partitions are recomputed from the last checkpoint."""
    if with_checkpoint:
        blocks.checkpoint()
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def _build_binned_blocks(
    rows: DataFrame, edges: list[np.ndarray], prior: float
) -> RDD[TrainingBlock]:
    """Bin the rows into one block per Arrow batch. An RDD avoids query planning on every pass."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = _bin_features(batch["features"], edges)
            labels = batch["label"].to_numpy() == 1
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def deserialize_block(row: Row) -> TrainingBlock:
        labels = np.frombuffer(row.labels, bool)
        bins = np.frombuffer(row.bins, _bin_dtype(edges)).reshape(
            len(edges), len(labels)
        )
        return TrainingBlock(bins, labels, np.full(len(labels), prior))

    get_shared_root(rows.sparkSession)
    serialized_df = rows.select("label", "features").mapInArrow(
        serialize_blocks, "bins binary, labels binary"
    )
    return _kept(serialized_df.rdd.map(deserialize_block))


def _find_best_split(
    histogram: np.ndarray, bin_counts: list[int]
) -> tuple[tuple[int, int], np.ndarray]:
    """Return the highest-gain split as (feature, last left bin), and the sums of both children.

    If no split separates a node's rows, all of them go to the left child.
    """
    feature_histograms = np.split(histogram, np.cumsum(bin_counts[:-1]), axis=1)
    left_sums = np.hstack([sums.cumsum(axis=1) for sums in feature_histograms])
    child_sums = np.stack([left_sums, left_sums[:, -1:] - left_sums], axis=2)
    row_counts, residual, _ = child_sums
    gains = (residual**2 / np.maximum(row_counts, 1)).sum(axis=1)
    is_valid_split = row_counts.min(axis=1) > 0
    best_index = (
        np.where(is_valid_split, gains, -1).argmax() if is_valid_split.any() else -1
    )
    splits = [
        (feature, last_bin)
        for feature, count in enumerate(bin_counts)
        for last_bin in range(count)
    ]
    return splits[best_index], child_sums[:, best_index]


def _to_serving_tree(tree: ShallowTree, edges: list[np.ndarray]) -> Tree:
    """Convert a tree to node arrays, replacing bin indices with feature value thresholds."""
    splits = [split for level in tree.levels for split in level]
    features = [feature for feature, _ in splits]
    thresholds = [
        edges[feature][last_bin] if last_bin < len(edges[feature]) else math.inf
        for feature, last_bin in splits
    ]
    left = 2 * np.arange(len(splits)) + 1
    leaf_padding = np.full(len(tree.leaves), -1)
    return (
        *(
            np.append(column, leaf_padding).astype(np.int32)
            for column in (left, left + 1, features)
        ),
        np.append(thresholds, np.zeros(len(tree.leaves))),
        np.append(np.zeros(len(splits)), tree.leaves),
    )
