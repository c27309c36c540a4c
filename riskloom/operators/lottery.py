"""Deterministic stratified sampling with exact sample sizes, without sorting whole groups.

Each row's key is hashed, so the sample is the same under any row order, partitioning or task
retry. The rows with the ``k`` lowest hashes are those at or below a cutoff. Once that cutoff is
known, sampling is a filter that needs no shuffle. The cutoff search follows
Meng, "Scalable Simple Random Sampling and Stratified Sampling" (ICML 2013).
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

SEED = 42
HASH_RANGE = 2**62


def sampling_hash(key_col: str, seed: int, salt: str) -> Column:
    """Hash the key into ``[0, HASH_RANGE)``. Different salts give independent hashes."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), key_col), 2)


def to_exact_fraction(fraction: float) -> Fraction:
    """Convert a float via its decimal string, so that 0.2 of 15 is not rounded up to 4."""
    if not 0 < fraction < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {fraction}")
    return Fraction(str(fraction))


def compute_train_size(row_count: int, holdout_fraction: float) -> int:
    """Return the number of training rows left after the holdout, whose size is rounded up."""
    return row_count - math.ceil(row_count * to_exact_fraction(holdout_fraction))


def find_hash_cutoffs(hashed_df: DataFrame, group_col: str) -> DataFrame:
    """For each group and ``rank``, find the ``cut`` with exactly ``rank`` hashes at or below it.

    ``hashed_df`` has the columns ``ticket`` (sampling hash), ``size`` (group size) and ``rank``
    (target rank). Hashes are uniform, so the cutoff lies within ``5 / sqrt(size)`` of its expected
    relative position, except with probability below 1e-21. Hashes outside this interval are
    clamped and aggregated map-side, so a group of a trillion rows leaves ten million to sort.
    """
    lower_bound = (
        f"bigint(greatest(try_divide(rank - 5 * sqrt(size), size), 0) * {HASH_RANGE})"
    )
    upper_bound = (
        f"bigint(least(try_divide(rank + 5 * sqrt(size), size), 1) * {HASH_RANGE})"
    )
    clamped_hash = expr(f"greatest(least(ticket, {upper_bound}), {lower_bound})")
    cutoff_sql = """CASE
        WHEN rank = 0 THEN -1
        WHEN reached = rank THEN ticket
        ELSE raise_error('Cannot split exactly: the key is not unique') END AS cut"""
    return (
        hashed_df.groupBy(group_col, "size", "rank", clamped_hash.alias("ticket"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy(group_col, "rank").orderBy("ticket")
            ),
        )
        .filter("greatest(rank, 1) BETWEEN reached - count + 1 AND reached")
        .selectExpr(group_col, "size", "rank", cutoff_sql)
    )
