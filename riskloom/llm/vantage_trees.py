"""Exact Hamming-radius search that links 64-bit fingerprints using vantage-point trees.

By the triangle inequality, if two fingerprints are within r of each other, so are their distances
to any vantage point. Spark therefore shards the top of the tree by that distance: each fingerprint
is indexed in one shard and replicated as a query (``visiting``) to the shards its radius overlaps.
Each task builds the rest of the tree over a shard's indexed points and uses the same bound to prune
branches for each query.
"""

from collections.abc import Iterator
from itertools import combinations, count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    explode_outer,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from riskloom.llm.components import union_components
from riskloom.llm.staging import materialize
from riskloom.operators.lookups import join_lookup
from riskloom.storage import checkpoint

# Maximum number of indexed points held by a task, and of fingerprints in a single tree.
MAX_SHARD_SIZE = 120_000
MAX_TREE_SIZE = 1_000_000

_FOREST_TREE_SIZE = 8_192
_LEAF_SIZE = 48
_QUERIES_PER_BATCH = 2_048
_PAIRS_PER_BATCH = 2**18


def _find_pairs_within_radius(
    points: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield all (point, query) index pairs within ``radius``, in batches."""
    stack = [(np.arange(len(points)), np.arange(len(queries)))]
    while stack:
        point_indices, query_indices = stack.pop()
        if len(point_indices) <= _LEAF_SIZE:
            for start in range(0, len(query_indices), _QUERIES_PER_BATCH):
                batch_indices = query_indices[start : start + _QUERIES_PER_BATCH]
                within_radius = (
                    np.bitwise_count(
                        points[point_indices, None] ^ queries[batch_indices]
                    )
                    <= radius
                )
                point_pos, query_pos = np.divmod(
                    np.flatnonzero(within_radius), len(batch_indices)
                )
                yield np.stack([point_indices[point_pos], batch_indices[query_pos]])
        elif len(query_indices):
            # The last point is farthest from the parent's vantage point, so it is the most informative.
            vantage_point = points[point_indices[-1]]
            distances = np.bitwise_count(points[point_indices] ^ vantage_point)
            inner, outer = np.array_split(distances.argsort(kind="stable"), 2)
            query_distances = np.bitwise_count(queries[query_indices] ^ vantage_point)
            stack.append(
                (
                    point_indices[inner],
                    query_indices[
                        query_distances <= int(distances[inner[-1]]) + radius
                    ],
                )
            )
            stack.append(
                (
                    point_indices[outer],
                    query_indices[query_distances >= int(distances[outer[0]]) - radius],
                )
            )


def _find_spanning_edges(
    points: np.ndarray, queries: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the neighbor graph's connected components."""
    vertices, inverse = np.unique(
        np.concatenate([points, queries]), return_inverse=True
    )
    point_vertex_ids, query_vertex_ids = np.split(inverse, [len(points)])
    roots = np.arange(len(vertices))
    pending_edges = [np.empty((2, 0), int)]
    num_pending = 0
    for point_indices, query_indices in _find_pairs_within_radius(
        points.view(np.uint64), queries.view(np.uint64), radius
    ):
        pending_edges.append(
            np.stack([point_vertex_ids[point_indices], query_vertex_ids[query_indices]])
        )
        if (num_pending := num_pending + len(point_indices)) > _PAIRS_PER_BATCH:
            roots = union_components(roots, *np.hstack(pending_edges))
            pending_edges = pending_edges[:1]
            num_pending = 0
    roots = union_components(roots, *np.hstack(pending_edges))
    is_non_root = roots != np.arange(len(vertices))
    return pa.record_batch(
        [vertices[is_non_root], vertices[roots[is_non_root]]], ["one", "other"]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search rows sorted by shard, indexed points first. Replicated queries are streamed in chunks."""

    def iter_shard_runs() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for batch in batches:
            shards, is_replica, values = (
                column.to_numpy(False) for column in batch.columns
            )
            boundaries = np.flatnonzero(shards[1:] != shards[:-1]) + 1
            for start, end in pairwise([0, *boundaries, len(shards)]):
                yield shards[start], is_replica[start:end], values[start:end]

    for _, shard_runs in groupby(iter_shard_runs(), key=lambda run: run[0]):
        points = queries = np.empty(0, np.int64)
        for _, is_replica, values in shard_runs:
            points = np.append(points, values[~is_replica])
            queries = np.append(queries, values)
            if is_replica[-1] and len(queries) >= 2 * MAX_SHARD_SIZE:
                yield _find_spanning_edges(points, queries, radius)
                queries = queries[:0]
        yield _find_spanning_edges(points, queries, radius)


def _assign_trees(num_fingerprints: int, radius: int, max_tree_size: int) -> Column:
    """Return a fingerprint's tree IDs: a single tree, or several in a forest above ``max_tree_size``.

    Shard overlap grows with tree size, so a forest splits the bits into bands. Neighbors differ in
    at most ``radius`` bands, and matching on the remaining bands puts them in the same tree.
    """
    if num_fingerprints <= max_tree_size:
        return array(lit(0).cast("long"))
    num_bands = radius + 1
    while (
        num_bands < 64
        and num_fingerprints / 2 ** (64 - 64 * radius / num_bands) > _FOREST_TREE_SIZE
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    key_masks = np.array(
        [sum(subset) for subset in combinations(band_masks, num_bands - radius)],
        np.uint64,
    )
    apply_mask = col("fingerprint").bitwiseAND
    return array(
        *(
            xxhash64(lit(mask), apply_mask(mask))
            for mask in key_masks.view(np.int64).tolist()
        )
    )


def _split_shards(
    assignments: DataFrame, vantage_points: DataFrame, radius: int
) -> DataFrame:
    """Split each shard that has a vantage point into one shard per distance from that point."""
    distance = bit_count(col("fingerprint").bitwiseXOR(col("vantage")))
    # For two indexed points, the nearer one queries the farther, so they are only replicated outward.
    min_ring = when(col("visiting"), distance - radius).otherwise(distance)
    rings = join_lookup(assignments, vantage_points, ["shard"], how="left").withColumn(
        "ring", explode_outer(sequence(min_ring, distance + radius))
    )
    is_unsplit = col("ring").isNull()
    return rings.select(
        when(is_unsplit, col("shard"))
        .otherwise(xxhash64("shard", "ring"))
        .alias("shard"),
        (col("visiting") | ~col("ring").eqNullSafe(distance)).alias("visiting"),
        "fingerprint",
    )


def find_neighbor_edges(
    fingerprints: DataFrame,
    radius: int,
    max_shard_size: int = MAX_SHARD_SIZE,
    max_tree_size: int = MAX_TREE_SIZE,
) -> DataFrame:
    """Return edges (one, other) with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have distinct longs in column ``fingerprint``. A dense cluster yields a few
    edges per member, never all pairs. A shard is split again while it indexes more than
    ``max_shard_size`` points or a quarter of the total. Both size limits affect only performance.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    num_fingerprints = fingerprints.count()
    split_threshold = max(min(max_shard_size, num_fingerprints // 4), _LEAF_SIZE)
    assignments = fingerprints.select(
        explode(_assign_trees(num_fingerprints, radius, max_tree_size)).alias("shard"),
        lit(False).alias("visiting"),
        "fingerprint",
    )
    for depth in count():
        sampled_point = min_by("fingerprint", xxhash64(lit(depth), "fingerprint"))
        shards = assignments.filter(~col("visiting")).groupBy("shard")
        shard_stats = shards.agg(
            sampled_point.alias("vantage"), F.count("*").alias("size")
        )
        vantage_points = checkpoint(
            shard_stats.filter(col("size") > split_threshold).drop("size")
        )
        if vantage_points.isEmpty():
            break
        assignments = materialize(
            _split_shards(assignments, vantage_points, radius), "shards"
        )
    return (
        assignments.repartitionByRange("shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            lambda batches: _search_shards(batches, radius), "one long, other long"
        )
    )
