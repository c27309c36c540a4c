"""Connected components, computed within a task using NumPy or across a cluster using joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from riskloom.llm.staging import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair and return the lowest index in each item's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("parent"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one star contraction step, preserving connectivity. ``moved`` flags changed edges."""
    min_parents = _get_min_parents(edges)
    # Keep each node's minimum parent and link its other parents to that one.
    relinked_edges = (
        edges.join(min_parents.toDF("node", "lowest"), "node")
        .filter(col("parent") != col("lowest"))
        .select("parent", "lowest", lit(True))
    )
    # Pointer jumping: link each node to that parent's own minimum parent, halving every path.
    compressed_edges = min_parents.join(
        min_parents.toDF("parent", "grandparent"), "parent", "left"
    ).select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )
    return compressed_edges.union(relinked_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the component's minimum node.

    ``edges`` has two columns of the same type. Self-loops and edges with a null endpoint are
    ignored. No step collects a node's neighbours: minima are pre-aggregated, and adaptive query
    execution splits the skewed join partition of a large star. Each iteration is materialized in
    the shared directory.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = valid_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges = materialize(edges, "links")
    while True:
        edges = materialize(_contract_edges(edges), "links")
        if edges.filter("moved").isEmpty():
            return edges.select("node", col("parent").alias("root"))
