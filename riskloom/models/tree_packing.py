"""Compact, lossless serialization of trees for transfer and in-memory storage.

A deep tree has many nodes but few distinct ones, since the same splits and leaf values recur. Nodes
are therefore dictionary-encoded, and their left-child indices are delta-encoded.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from riskloom.models.tree_walk import Tree, TraversalTree, to_traversal_tree

# Maximum number of unpacked nodes per cache (about 14 MB).
_MAX_CACHED_NODES = 500_000

# Node count, dictionary size, and uncompressed size in bytes.
_HEADER_DTYPE = np.dtype((np.int64, 3))

# ``left`` is 0 for all internal nodes, and ``right`` is an offset from the left child.
_NODE_DTYPE = np.dtype(
    [
        ("left", np.int32),
        ("right", np.int32),
        ("feature", np.int32),
        ("limit", float),
        ("value", float),
    ]
)


def _read_header(packed: bytes) -> list[int]:
    return np.frombuffer(packed, _HEADER_DTYPE, 1)[0].tolist()


def node_count(packed: bytes) -> int:
    """Return the number of nodes in a packed tree."""
    return _read_header(packed)[0]


def pack_tree(tree: Tree) -> bytes:
    """Serialize a tree to compressed bytes."""
    left, right, *other_fields = map(np.asarray, tree)
    nodes = np.rec.fromarrays(
        [np.minimum(left, 0), right - left, *other_fields], _NODE_DTYPE
    )
    dictionary, codes = np.unique(
        np.frombuffer(nodes, f"V{_NODE_DTYPE.itemsize}"), return_inverse=True
    )
    left_deltas = np.diff(left[left >= 0], prepend=0).astype(np.int32)
    parts = dictionary, codes.astype(np.min_scalar_type(len(dictionary))), left_deltas
    body = b"".join(part.tobytes() for part in parts)
    header = np.array([len(nodes), len(dictionary), len(body)], _HEADER_DTYPE.base)
    return header.tobytes() + pa.compress(body, "zstd", asbytes=True)


def unpack(packed: bytes) -> Tree:
    """Deserialize a tree produced by ``pack_tree``."""
    num_nodes, dictionary_size, uncompressed_size = _read_header(packed)
    body = pa.decompress(
        packed[_HEADER_DTYPE.itemsize :], uncompressed_size, "zstd", asbytes=True
    )
    dictionary = np.frombuffer(body, _NODE_DTYPE, dictionary_size)
    codes = np.frombuffer(
        body, np.min_scalar_type(dictionary_size), num_nodes, dictionary.nbytes
    )
    left_deltas = np.frombuffer(body, np.int32, offset=dictionary.nbytes + codes.nbytes)
    left, right, *other_fields = (
        dictionary[name].take(codes) for name in _NODE_DTYPE.names
    )
    left[np.flatnonzero(left == 0)] = left_deltas.cumsum()
    return left, left + right, *other_fields


class TraversalTreeCache:
    """Lazily unpack the trees returned by ``packed``, caching the first that fit, without eviction."""

    def __init__(self, packed: Callable[[], Sequence[bytes]]) -> None:
        self._packed = packed
        self._kept = {}
        self._room = _MAX_CACHED_NODES

    def __len__(self) -> int:
        return len(self._packed())

    def __iter__(self) -> Iterator[TraversalTree]:
        return (self[index] for index in range(len(self)))

    def __getitem__(self, index: int) -> TraversalTree:
        if index in self._kept:
            return self._kept[index]
        tree = to_traversal_tree(unpack(self._packed()[index]))
        if len(tree[-1]) <= self._room:
            self._kept[index], self._room = tree, self._room - len(tree[-1])
        return tree
