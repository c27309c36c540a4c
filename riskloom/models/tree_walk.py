"""Following decision trees for one Arrow batch of rows. This runs inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Per node: its two children, the feature and value it splits at, and its value as a leaf.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# The same with the children as one table of (right, left), in which a leaf leads back to itself.
TraversalTree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_COMPACTION_INTERVAL = 4
_SHARED_MASKS = 4096


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Limits a hair above halfway, so that rounding never decides for a value in the middle."""
    limit = low * (0.5 - 1e-9) + high * (0.5 + 1e-9)
    return np.where((low <= limit) & (limit < high), limit, low)


def to_traversal_tree(tree: Tree) -> TraversalTree:
    """A tree in the form in which rows follow it."""
    left, right, feature, limit, value = tree
    itself = np.arange(len(left), dtype=np.int32)[:, None]
    successors = np.where(left[:, None] < 0, itself, np.column_stack([right, left]))
    return successors, np.where(left < 0, 0, feature), limit, value


def advance_nodes(
    walk: TraversalTree, matrix: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """The next node of some rows. A row goes left when its feature is at most the limit."""
    successors, feature, limit, _ = walk
    goes_left = matrix.take(rows * matrix.shape[1] + feature.take(nodes)) <= limit.take(
        nodes
    )
    return successors.take(2 * nodes + goes_left).astype(np.intp)


def find_leaves(walk: TraversalTree, matrix: np.ndarray) -> np.ndarray:
    """The node at which each row ends. Finished rows need only be swept out now and then."""
    rows = np.arange(len(matrix))
    nodes = np.zeros(len(matrix), np.intp)
    leaves = np.empty_like(nodes)
    while len(rows):
        for _ in range(_COMPACTION_INTERVAL):
            nodes = advance_nodes(walk, matrix, rows, nodes)
        leaves[rows] = nodes
        walking = np.flatnonzero(walk[0].take(2 * nodes) != nodes)
        rows = rows.take(walking)
        nodes = nodes.take(walking)
    return leaves


def _select_leaves(walk: TraversalTree, goes_left: Callable) -> np.ndarray | int:
    """``find_leaves`` for a small tree, where every node picks one of its children's answers.

    That is more steps than a walk, but each is a bitwise operation on one byte per row, and all of
    them together take a fraction of the time of the walk's scattered reads.
    """
    return _traverse_subtree(0, *(array.tolist() for array in walk[:-1]), goes_left)


def _traverse_subtree(
    node: int, successors: list, feature: list, limit: list, goes_left: Callable
) -> np.ndarray | int:
    """The leaf that each row would reach from a node.

    A nested function that calls itself would be a reference cycle. That keeps each batch's masks
    until a full garbage collection, which a worker may not run for hundreds of batches.
    """
    right, left = successors[node]
    if left == node:
        return node
    otherwise = _traverse_subtree(right, successors, feature, limit, goes_left)
    leaves = _traverse_subtree(left, successors, feature, limit, goes_left)
    leaves ^= otherwise
    leaves &= goes_left(feature[node], limit[node])
    leaves ^= otherwise
    return leaves


def iter_trees_with_leaf_indices(
    walks: Iterable[TraversalTree], matrix: np.ndarray
) -> Iterator[tuple[TraversalTree, np.ndarray]]:
    """Each tree in turn, with the leaf that each row reaches."""
    columns = np.ascontiguousarray(matrix.T)

    @lru_cache(_SHARED_MASKS)
    def goes_left(feature: int, limit: float) -> np.ndarray:
        return (columns[feature] <= limit) * np.uint8(0xFF)

    for walk in walks:
        small = 1 < len(walk[-1]) <= 0xFF
        yield walk, (
            _select_leaves(walk, goes_left) if small else find_leaves(walk, matrix)
        )


def iter_leaf_indices(
    walks: Iterable[TraversalTree], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree in turn, the leaf that each row reaches."""
    return (leaves for _, leaves in iter_trees_with_leaf_indices(walks, matrix))


def iter_leaf_values(
    walks: Iterable[TraversalTree], matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree in turn, the leaf value that each row reaches."""
    return (
        walk[-1].take(leaves)
        for walk, leaves in iter_trees_with_leaf_indices(walks, matrix)
    )
