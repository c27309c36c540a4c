"""Stratified split on raw text labels, whose cardinality may be as high as the row count.

In a file with the wrong delimiter, each line's first cell is a separate class. Class sizes, quotas
and cutoffs therefore stay distributed, whereas ``splits`` collects them for its two classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, octet_length, sha2, when

from riskloom.operators.lookups import join_lookup
from riskloom.operators.lottery import (
    SEED,
    find_hash_cutoffs,
    compute_train_size,
    sampling_hash,
)
from riskloom.operators.ranking import with_running_totals, with_range_buckets
from riskloom.storage import cached

_DIGEST_LENGTH = 64


def _allocate_train_quotas(
    class_sizes_df: DataFrame, holdout_fraction: float
) -> DataFrame:
    """Allocate training rows to classes by largest remainder; ties go to the text that sorts first."""
    eligible_df = class_sizes_df.withColumn("members", expr("if(size > 1, size, 0)"))
    total = eligible_df.agg(F.sum("members")).collect()[0][0] or 0
    train_size = compute_train_size(total, holdout_fraction)
    numerator_sql = (
        f"(CAST(members AS decimal(18)) * CAST({train_size} AS decimal(18)))"
    )
    allocations_df = eligible_df.selectExpr(
        "*",
        f"{numerator_sql} div {total or 1} AS whole",
        f"{numerator_sql} % {total or 1} AS remainder",
    )
    order_by = [desc("remainder"), "text"]
    measures = {"classes": lit(1), "whole": col("whole")}
    return with_running_totals(
        with_range_buckets(allocations_df, order_by), [], order_by, measures
    ).selectExpr(
        "stratum",
        "size",
        f"whole + int(classes_before < {train_size} - whole_total) AS rank",
    )


def _stratum_key(text: Column) -> Column:
    """Return a compact join key for a class: its text, or its SHA-256 digest if the text is long."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))


def split_by_text(
    df: DataFrame, key: str, text: Column, holdout_fraction: float, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, with exact quotas per distinct ``text``; null for single-row classes."""
    hashed_df = df.withColumns(
        {"stratum": _stratum_key(text), "ticket": sampling_hash(key, seed, "online")}
    )
    class_sizes_df = df.groupBy(text.alias("text")).agg(count("*").alias("size"))
    with cached(
        class_sizes_df.withColumn("stratum", _stratum_key(col("text")))
    ) as class_sizes_df:
        quotas_df = _allocate_train_quotas(class_sizes_df, holdout_fraction)
    hashes_with_quotas_df = join_lookup(
        hashed_df.select("stratum", "ticket"), quotas_df, ["stratum"]
    )
    cutoffs_df = find_hash_cutoffs(hashes_with_quotas_df, "stratum").selectExpr(
        "stratum", "if(size > 1, cut, NULL) AS cut"
    )
    return join_lookup(hashed_df, cutoffs_df, ["stratum"]).select(
        *df.columns, expr("ticket > cut AS held_out")
    )
