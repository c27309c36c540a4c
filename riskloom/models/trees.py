"""Random forests and boosted trees, scored in Arrow batches against broadcast node arrays.

Hundreds of trees as nested ``CASE`` expressions are far beyond what Spark can compile, and a
join against the nodes would multiply the row count by the number of trees.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, size

from riskloom.functions.numeric import sigmoid
from riskloom.models import tree_walk
from riskloom.models.tree_packing import (
    TraversalTreeCache,
    node_count,
    pack_tree,
    unpack,
)
from riskloom.storage import cached

FOREST = "random_forest"
BOOSTED = "gbt"

# Maximum node count for a model to be loaded and broadcast (about 1 GB unpacked).
MAX_NODES = 40_000_000

NODE_TYPES = {
    "left_child": pa.int32(),
    "right_child": pa.int32(),
    "split_feature": pa.int32(),
    "split_value": pa.float64(),
    "leaf_value": pa.float64(),
}
TREE_SCHEMA = pa.schema(
    {"tree_no": pa.int32()}
    | {name: pa.list_(dtype) for name, dtype in NODE_TYPES.items()}
)
PACKED_SCHEMA = "tree_no long, nodes long, tree binary"


def packed_row(tree_no: int, tree: tree_walk.Tree) -> pa.RecordBatch:
    """Serialize a tree to a single-row batch with ``PACKED_SCHEMA``."""
    tree_numbers = pa.array([tree_no], pa.int64())
    return pa.record_batch(
        {"tree_no": tree_numbers, "nodes": [len(tree[0])], "tree": [pack_tree(tree)]}
    )


def validate_model_size(num_nodes: int) -> None:
    """Raise ``ValueError`` if the model is empty or too large to broadcast."""
    if not 0 < num_nodes <= MAX_NODES:
        raise ValueError(f"A tree model needs 1 to {MAX_NODES} nodes, not {num_nodes}")


def validate_stored_model_size(trees: DataFrame) -> None:
    """Run ``validate_model_size`` on a DataFrame of trees before it is collected."""
    validate_model_size(trees.agg(F.sum(size("left_child"))).first()[0] or 0)


class TreeEnsemble:
    """A ``random_forest``, which averages leaf values, or a ``gbt``, which sums them into a margin.

    Each tree is a tuple of the arrays in ``NODE_TYPES``, or the output of ``tree_packing.pack_tree``.
    Node 0 is the root, and leaves have a left child of -1. Trees are always held and broadcast packed.
    """

    has_probability: ClassVar[bool] = True

    def __init__(
        self,
        kind: str,
        trees: Iterable[tree_walk.Tree | bytes],
        intercept: float = 0.0,
        tree_numbers: Sequence[int] | None = None,
    ) -> None:
        self.kind, self.intercept = kind, intercept
        self.packed = tuple(
            tree if isinstance(tree, bytes) else pack_tree(tree) for tree in trees
        )
        self.numbers = list(tree_numbers or range(len(self.packed)))
        self.node_counts = list(map(node_count, self.packed))
        validate_model_size(sum(self.node_counts))

    @classmethod
    def from_stored(
        cls, kind: str, trees_df: DataFrame, intercept: float
    ) -> "TreeEnsemble":
        """Build a model from a ``TREE_SCHEMA`` DataFrame, packing the trees on the executors."""

        def pack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree_no, *node_fields in zip(*batch.columns):
                    tree = tuple(
                        field.values.to_numpy(zero_copy_only=False)
                        for field in node_fields
                    )
                    yield packed_row(tree_no.as_py(), tree)

        packed_df = trees_df.select(TREE_SCHEMA.names).mapInArrow(
            pack_trees, PACKED_SCHEMA
        )
        return cls.from_packed(kind, packed_df, intercept)

    @classmethod
    def from_packed(
        cls, kind: str, rows: DataFrame, intercept: float = 0.0
    ) -> "TreeEnsemble":
        """Build a model from a ``PACKED_SCHEMA`` DataFrame, validating its size before collecting."""
        with cached(rows):
            validate_model_size(rows.agg(F.sum("nodes")).first()[0] or 0)
            sorted_rows = sorted(
                rows.collect(), key=lambda row: (row.tree_no is None, row.tree_no)
            )
        trees = (bytes(row.tree) for row in sorted_rows)
        tree_numbers = [row.tree_no for row in sorted_rows]
        return cls(kind, trees, intercept, tree_numbers)

    def to_tables(self, trees_per_table: int) -> Iterator[pa.Table]:
        """Yield the trees as ``TREE_SCHEMA`` tables, unpacking one table at a time."""
        for start in range(0, len(self.packed), trees_per_table):
            chunk = slice(start, start + trees_per_table)
            node_columns = map(list, zip(*map(unpack, self.packed[chunk])))
            yield pa.table([self.numbers[chunk], *node_columns], schema=TREE_SCHEMA)

    @property
    def trees(self) -> tuple[tree_walk.Tree, ...]:
        """All trees unpacked at once, for inspection. Uses 28 bytes per node."""
        return tuple(map(unpack, self.packed))

    @property
    def walks(self) -> TraversalTreeCache:
        """The trees in traversal layout, unpacked lazily."""
        return TraversalTreeCache(lambda: self.packed)

    def broadcast(self, spark: SparkSession) -> TraversalTreeCache:
        """Broadcast the packed trees once per executor and return a traversal cache for use in tasks."""
        broadcast_trees = spark.sparkContext.broadcast(self.packed)
        return TraversalTreeCache(lambda: broadcast_trees.value)

    def with_output(self, rows: DataFrame, features_col: str, name: str) -> DataFrame:
        """Add the forest's mean leaf value or the GBT margin, from an array column of scaled features."""
        trees = self.broadcast(rows.sparkSession)

        @arrow_udf("double")
        def sum_leaf_values(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sum(tree_walk.iter_leaf_values(trees, tree_walk.to_matrix(vectors)))
            )

        if self.kind == FOREST:
            return rows.withColumn(
                name, sum_leaf_values(features_col) / len(self.packed)
            )
        return rows.withColumn(name, self.intercept + sum_leaf_values(features_col))

    def link(self, output: Column) -> Column:
        """An output as a score between 0 and 1."""
        return output if self.kind == FOREST else sigmoid(output)
