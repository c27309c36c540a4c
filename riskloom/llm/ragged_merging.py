"""Vectorized byte-pair merging of a batch of sequences stored as one ragged array."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

_NO_MERGE = np.iinfo(np.uint32).max


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """A lookup table of BPE merges, given as (left, right, result) ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        table = np.array(merges, np.int32).reshape(-1, 3)
        left, right, self.results = table.T
        self._pairs = pd.Index(_pack_pair_keys(left, right))
        ranks = np.arange(len(table))
        rank_by_token = np.full(table.max(initial=0) + 1, -1)
        np.maximum.at(rank_by_token, self.results, ranks)
        # Required so that merging all occurrences of a pair at once matches sequential merging.
        if (
            not self._pairs.is_unique
            or (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any()
        ):
            raise ValueError(
                "Every merge must be listed once, after the merges of its parts"
            )

        first_symbol, last_symbol = (list(range(len(rank_by_token))) for _ in range(2))
        for left_id, right_id, result_id in merges:
            first_symbol[result_id], last_symbol[result_id] = (
                first_symbol[left_id],
                last_symbol[right_id],
            )
        self._seams = pd.Index(
            _pack_pair_keys(np.take(last_symbol, left), np.take(first_symbol, right))
        ).unique()

    def never_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the base symbol pairs that never merge into one token in any context."""
        return self._seams.get_indexer(_pack_pair_keys(left, right)) < 0

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair. For unknown pairs, -1 wraps to ``_NO_MERGE``."""
        return self._pairs.get_indexer(_pack_pair_keys(left, right)).astype(np.uint32)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) % 2 == 0]


def merge_by_rank(
    symbols: np.ndarray, lengths: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to concatenated non-empty sequences and return the new symbols and lengths.

    Each iteration merges all occurrences of each sequence's lowest-ranked pair. Only pairs
    adjacent to a merge are re-ranked, and finished sequences are dropped from the working arrays.
    """
    output = np.full(len(symbols), -1, np.int32)
    if not len(lengths):
        return output, lengths
    sequence_offsets = np.cumsum(lengths) - lengths
    symbols, original_indices = symbols.copy(), np.arange(len(symbols), dtype=np.int32)
    # Split at boundaries no merge can cross: same result, but fewer iterations on long sequences.
    is_last = merges.never_joined(symbols, np.roll(symbols, -1))
    is_last[sequence_offsets + lengths - 1] = True
    lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
    # ranks[i] is the rank of the pair (i, i + 1). The last symbol of a sequence has no pair.
    ranks = merges.ranks(symbols, np.roll(symbols, -1))
    while len(lengths):
        ends = np.cumsum(lengths)
        starts = ends - lengths
        ranks[ends - 1] = _NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, starts)
        target_ranks = np.repeat(min_ranks, lengths)
        is_active = target_ranks != _NO_MERGE
        output[original_indices[~is_active]] = symbols[~is_active]

        positions = _drop_overlapping_positions(
            np.flatnonzero(is_active & (ranks == target_ranks))
        )
        symbols[positions] = merges.results[ranks[positions]]
        is_merged = np.zeros(len(symbols), bool)
        is_merged[positions] = True
        is_active[positions + 1] = False
        lengths = np.add.reduceat(is_active, starts, dtype=np.int64)[
            min_ranks != _NO_MERGE
        ]
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        original_indices = original_indices[active_idx]
        ranks = ranks[active_idx]

        positions = np.flatnonzero(is_merged[active_idx])
        stale_idx = np.concatenate([positions - 1, positions])
        ranks[stale_idx] = merges.ranks(
            symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
        )
    has_token = output >= 0
    return output[has_token], np.add.reduceat(
        has_token, sequence_offsets, dtype=np.int64
    )
