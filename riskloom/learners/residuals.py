"""Executor-side boosting step: aggregate one block's residuals into a histogram."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class TrainingBlock(NamedTuple):
    """A block of training rows: an array of bin indices per feature, plus labels and margins."""

    bins: np.ndarray
    labels: np.ndarray
    margins: np.ndarray


class ShallowTree(NamedTuple):
    """A complete binary tree. Each level lists its nodes' splits as (feature, last left bin)."""

    levels: tuple[tuple[tuple[int, int], ...], ...]
    leaves: tuple[float, ...]


ROOT_ONLY_TREE = ShallowTree(levels=(), leaves=(0.0,))


def _get_leaf_indices(tree: ShallowTree, block: TrainingBlock) -> np.ndarray:
    row_nodes = np.zeros(len(block.labels), np.uint8)
    for splits in tree.levels:
        goes_right = np.zeros(len(row_nodes), bool)
        for node_index, (feature, last_bin) in enumerate(splits):
            goes_right |= (row_nodes == node_index) & (block.bins[feature] > last_bin)
        row_nodes = 2 * row_nodes + goes_right
    return row_nodes


def advanced(trees: Sequence[ShallowTree], block: TrainingBlock) -> TrainingBlock:
    """Return the block with the predictions of ``trees`` added to its margins."""
    predictions = (
        np.take(tree.leaves, _get_leaf_indices(tree, block)) for tree in trees
    )
    return block._replace(margins=sum(predictions, block.margins))


def histogram(
    recent: Sequence[ShallowTree],
    growing: ShallowTree,
    bin_counts: Sequence[int],
    unit: float,
    block: TrainingBlock,
) -> np.ndarray:
    """Compute row counts, residual sums and Hessian sums after applying the ``recent`` trees.

    The axes are the leaves of the ``growing`` tree, these three statistics, and the concatenated
    bins of all features. Residuals and Hessians are quantized to integer counts of ``unit``, so
    their sums do not depend on the order of addition.
    """
    prob = (1 + np.tanh(advanced(recent, block).margins / 2)) / 2
    stat_weights = (
        None,
        np.rint((block.labels - prob) / unit),
        np.rint(prob * (1 - prob) / unit),
    )
    leaf_indices = _get_leaf_indices(growing, block)
    leaf_count = len(growing.leaves)

    sums = []
    for bins, bin_count in zip(block.bins, bin_counts):
        flat_indices = bins.astype(np.intp) * leaf_count + leaf_indices
        sums.append(
            [
                np.bincount(flat_indices, weights, bin_count * leaf_count)
                for weights in stat_weights
            ]
        )
    return (
        np.hstack(sums).astype(np.int64).reshape(3, -1, leaf_count).transpose(2, 0, 1)
    )
