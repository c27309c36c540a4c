"""Stratified splits and folds of rows with a unique key and a 0/1 ``label``.

Each exact split runs two aggregations over a few columns to find each class's hash cutoffs. The
rows themselves are never shuffled, so class imbalance does not cause data skew.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, when

from riskloom.operators.lottery import (
    SEED,
    HASH_RANGE,
    to_exact_fraction,
    find_hash_cutoffs,
    compute_train_size,
    sampling_hash,
)
from riskloom.operators.scaling import class_distribution

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.2
NUM_FOLDS = 3


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Count the rows labelled 0 and 1. Raise ``ValueError`` for any other label."""
    counts = class_distribution(rows, []).first()
    if counts.neg + counts.pos != counts.row_count:
        raise ValueError("Every label must be 0 or 1")
    return {0: counts.neg, 1: counts.pos}


def allocate_train_quotas(
    sizes: Mapping[int, int], holdout_fraction: float
) -> dict[int, int]:
    """Allocate training rows to classes by largest remainder; ties go to the lower label."""
    if 1 in sizes.values():
        raise ValueError("A class of one row cannot be stratified")
    total = sum(sizes.values())
    train_size = compute_train_size(total, holdout_fraction)
    allocations = {
        label: divmod(size * train_size, total or 1) for label, size in sizes.items()
    }
    num_unallocated = train_size - sum(
        base_quota for base_quota, _ in allocations.values()
    )
    rounded_up_labels = sorted(
        allocations, key=lambda label: (-allocations[label][1], label)
    )[:num_unallocated]
    return {
        label: base_quota + (label in rounded_up_labels)
        for label, (base_quota, _) in allocations.items()
    }


def _value_by_label(values: Mapping[int, object]) -> Column:
    return when(col("label") == 1, lit(values[1])).otherwise(lit(values[0]))


def _assign_split_index(
    rows: DataFrame,
    row_hash: Column,
    sizes: Mapping[int, int],
    cutoff_ranks: Mapping[int, Sequence[int]],
) -> Column:
    """Return a 0-based split index, splitting each class in hash order after ``cutoff_ranks``."""
    hashes_df = rows.select(
        "label",
        row_hash.alias("ticket"),
        _value_by_label(sizes).alias("size"),
        explode(array_distinct(_value_by_label(cutoff_ranks))).alias("rank"),
    )
    cutoffs = {
        (row.label, row.rank): row.cut
        for row in find_hash_cutoffs(hashes_df, "label").collect()
    }
    boundaries = [
        _value_by_label(
            {
                label: cutoffs.get((label, ranks[i]))
                for label, ranks in cutoff_ranks.items()
            }
        )
        for i in range(len(cutoff_ranks[0]))
    ]
    return sum((row_hash > boundary).cast("int") for boundary in boundaries)


def _is_held_out(
    rows: DataFrame, row_hash: Column, sizes: Mapping[int, int], holdout_fraction: float
) -> Column:
    cutoff_ranks = {
        label: [quota]
        for label, quota in allocate_train_quotas(sizes, holdout_fraction).items()
    }
    return _assign_split_index(rows, row_hash, sizes, cutoff_ranks) == 1


def stratified_split(
    rows: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``role``, ``train`` or ``test``, with exact per-class row counts in each split."""
    is_test = _is_held_out(
        rows, sampling_hash(key, seed, "test"), class_sizes(rows), test_share
    )
    return rows.withColumn("role", when(is_test, "test").otherwise("train"))


def stratified_sample(
    rows: DataFrame,
    key: str,
    sizes: Mapping[int, int],
    sample_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows in proportion to the class ``sizes``.

    Smaller inputs are returned in full. Every non-empty class keeps at least one row.
    """
    if sample_size < 2:
        raise ValueError(
            f"A stratified sample needs at least 2 rows, not {sample_size}"
        )
    if (total := sum(sizes.values())) <= sample_size:
        return rows
    num_positives = round(sample_size * sizes[1] / total)
    num_positives = min(
        max(num_positives, min(sizes[1], 1)), sample_size - min(sizes[0], 1)
    )
    cutoff_ranks = {0: [sample_size - num_positives], 1: [num_positives]}
    return rows.filter(
        _assign_split_index(
            rows, sampling_hash(key, seed, "sample"), sizes, cutoff_ranks
        )
        == 0
    )


def validation_split(
    rows: DataFrame,
    key: str,
    validation_share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``role``, ``fit`` or ``validation``, for a model with a separate test set."""
    is_validation = _is_held_out(
        rows,
        sampling_hash(key, seed, "validation"),
        class_sizes(rows),
        validation_share,
    )
    return rows.withColumn("role", when(is_validation, "validation").otherwise("fit"))


def nested_split(
    rows: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    validation_share: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``role``: ``test`` as in ``stratified_split``, else ``validation`` or ``fit``."""
    sizes = class_sizes(rows)
    is_test = _is_held_out(rows, sampling_hash(key, seed, "test"), sizes, test_share)
    is_validation = _is_held_out(
        rows.filter(~is_test),
        sampling_hash(key, seed, "validation"),
        allocate_train_quotas(sizes, test_share),
        validation_share,
    )
    role = when(is_test, "test").when(is_validation, "validation").otherwise("fit")
    return rows.withColumn("role", role)


def assign_fold(
    rows: DataFrame, key: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> Column:
    """Return a 0-based fold index. Fold sizes differ by at most one, per class and overall."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
    sizes = class_sizes(rows)
    negative_counts = [len(range(fold, sizes[0], folds)) for fold in range(folds)]
    fold_sizes = [len(range(fold, sizes[0] + sizes[1], folds)) for fold in range(folds)]
    positive_counts = [
        size - num_negatives for size, num_negatives in zip(fold_sizes, negative_counts)
    ]
    cutoff_ranks = {
        0: list(accumulate(negative_counts[:-1])),
        1: list(accumulate(positive_counts[:-1])),
    }
    return _assign_split_index(
        rows, sampling_hash(key, seed, "fold"), sizes, cutoff_ranks
    )


def stratified_folds(
    rows: DataFrame, key: str, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column computed by ``assign_fold``."""
    return rows.withColumn("fold", assign_fold(rows, key, folds, seed))


def hash_split(
    rows: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``role`` based only on the key's hash, so assignments stay stable as the table grows.

    Per-class proportions are approximate, and no prior pass over the data is needed.
    """
    is_test = sampling_hash(key, seed, "test") >= int(
        HASH_RANGE * (1 - to_exact_fraction(test_share))
    )
    return rows.withColumn("role", when(is_test, "test").otherwise("train"))
