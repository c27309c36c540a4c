"""Pairwise Pearson correlations of vector elements, without exploding rows by feature pair."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, signum, when

from riskloom.models.tree_walk import to_matrix
from riskloom.operators.scaling import fit_scaler, standardize

_SUM_COLUMNS = ("n", "a", "b", "aa", "bb", "ab")


def _compute_pairwise_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = to_matrix(batch["features"])
        totals = matrix.sum(axis=0)
        products = matrix.T @ matrix
        a, b = np.triu_indices(len(totals), 1)
        n = np.full(len(a), float(len(matrix)))
        sums = [n, totals[a], totals[b], products[a, a], products[b, b], products[a, b]]
        yield pa.record_batch([a, b, *sums], names=["first", "second", *_SUM_COLUMNS])


def compute_correlations(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return the correlation of each feature pair, or null if either feature is constant.

    ``features`` must be finite. Values are standardized first to avoid precision loss when means
    are large.
    """
    schema = ", ".join(
        ["first long", "second long", *(f"{name} double" for name in _SUM_COLUMNS)]
    )
    corr = expr(
        "try_divide(ab - a * b / n, sqrt(aa - a * a / n) * sqrt(bb - b * b / n))"
    )
    return (
        standardize(df, fit_scaler(df, feature_names))
        .select("features")
        .mapInArrow(_compute_pairwise_sums, schema)
        .groupBy("first", "second")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .select(
            get(lit(list(feature_names)), col("first").cast("int")).alias("column_a"),
            get(lit(list(feature_names)), col("second").cast("int")).alias("column_b"),
            col("n").cast("long").alias("row_count"),
            when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias("correlation"),
        )
    )
