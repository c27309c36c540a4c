"""Tests for exact quotas, reproducibility and order independence of splits and folds."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, desc, expr, lit

from riskloom.jobs.split import SplitFolders, count_split, split_csv
from riskloom.operators import splits
from riskloom.operators.text_split import split_by_text
from tests.compare import assert_rows_equal
from tests.samples import TINY_LAYOUT, physical_plan

CLASS_SIZE = st.integers(2, 10**13)


def create_labelled_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).withColumn(
        "label", expr(f"int(id >= {negatives})")
    )


def count_by_label_and_column(df, column: str) -> Counter:
    return Counter((row.label, row[column]) for row in df.collect())


@given(CLASS_SIZE, CLASS_SIZE, st.integers(1, 99))
def test_quotas_sum_to_train_size_and_are_proportional_within_rounding(
    negatives, positives, percent
):
    total = negatives + positives
    quotas = splits.allocate_train_quotas({0: negatives, 1: positives}, percent / 100)
    train_size = total - math.ceil(Fraction(total * percent, 100))
    assert sum(quotas.values()) == train_size
    assert abs(quotas[1] - Fraction(positives * train_size, total)) <= Fraction(1, 2)


def test_remainder_tie_goes_to_lower_label():
    assert splits.allocate_train_quotas({0: 2, 1: 2}, 0.2) == {0: 2, 1: 1}


@pytest.mark.parametrize(
    ("sizes", "share", "held_out"),
    [
        ((874, 139), 0.2, (175, 28)),
        ((174_667, 28_277), 0.2, (34_934, 5_655)),
        ((8, 2), 0.5, (4, 1)),
        ((15, 0), 0.2, (3, 0)),
        ((8, 2), 0.9, (7, 2)),
        ((0, 0), 0.2, (0, 0)),
    ],
)
def test_stratified_split_holds_out_exact_quotas(spark, sizes, share, held_out):
    split_df = splits.stratified_split(create_labelled_df(spark, *sizes), "id", share)
    assert splits.class_sizes(split_df.filter("role = 'test'")) == dict(
        enumerate(held_out)
    )
    assert split_df.count() == sum(sizes)


def test_split_depends_on_seed_but_not_on_row_or_id_order(spark):
    df = create_labelled_df(spark, 4000, 1000)
    split_df = splits.stratified_split(df, "id")
    reordered_df = df.repartition(5).sortWithinPartitions(desc("id"))
    assert_rows_equal(splits.stratified_split(reordered_df, "id"), split_df.collect())
    assert splits.stratified_split(df, "id", seed=1).collect() != split_df.collect()
    assert split_df.filter("role = 'test'").agg(avg("id")).first()[0] == pytest.approx(
        2500, abs=150
    )


def test_split_assignment_does_not_shuffle(spark):
    assert "Exchange" not in physical_plan(
        splits.nested_split(create_labelled_df(spark, 80, 20), "id")
    )


def test_splits_reject_invalid_input(spark):
    with pytest.raises(ValueError, match="one row"):
        splits.stratified_split(create_labelled_df(spark, 9, 1), "id")
    with pytest.raises(ValueError, match="one row"):
        splits.nested_split(create_labelled_df(spark, 2, 2), "id")
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.stratified_split(create_labelled_df(spark, 9, 9), "id", 1.0)
    with pytest.raises(ValueError, match="0 or 1"):
        splits.stratified_split(spark.range(9).withColumn("label", col("id")), "id")
    with pytest.raises(Exception, match="key is not unique"):
        splits.stratified_split(
            create_labelled_df(spark, 50, 50).withColumn("id", lit(1)), "id"
        )


def test_nested_split_preserves_test_set_and_subdivides_training_set(spark):
    df = create_labelled_df(spark, 874, 139)
    nested_df = splits.nested_split(df, "id")
    train_test_df = splits.stratified_split(df, "id")
    assert_rows_equal(
        nested_df.filter("role = 'test'"),
        train_test_df.filter("role = 'test'").collect(),
    )
    counts = count_by_label_and_column(nested_df.filter("role != 'test'"), "role")
    assert (counts[0, "fit"], counts[0, "validation"]) == (559, 140)
    assert (counts[1, "fit"], counts[1, "validation"]) == (89, 22)


@pytest.mark.parametrize(
    ("negatives", "positives", "folds"), [(874, 139, 3), (7, 1, 5), (1, 0, 3)]
)
def test_fold_sizes_match_round_robin_assignment(spark, negatives, positives, folds):
    expected = Counter(
        (int(n >= negatives), n % folds) for n in range(negatives + positives)
    )
    folds_df = splits.stratified_folds(
        create_labelled_df(spark, negatives, positives), "id", folds
    )
    assert count_by_label_and_column(folds_df, "fold") == expected


def test_hash_split_assignments_are_stable_as_table_grows(spark):
    full_df = splits.hash_split(create_labelled_df(spark, 9000, 1000), "id")
    assert_rows_equal(
        splits.hash_split(create_labelled_df(spark, 500, 0), "id"),
        full_df.limit(500).collect(),
    )
    counts = count_by_label_and_column(full_df, "role")
    for label, size in enumerate((9000, 1000)):
        assert abs(counts[label, "test"] - size / 5) <= 1 + 1.6 * math.sqrt(size)


def test_text_split_allocates_quotas_by_largest_remainder_then_byte_order(spark):
    sizes = {"0.0": 900, "": 3, " 1": 7, "é": 2, "lonely": 1}
    sizes |= {f"class {number}": 2 + number % 3 for number in range(300)}
    labels = [label for label, size in sizes.items() for _ in range(size)]
    df = spark.createDataFrame(list(enumerate(labels)), "id long, label string")
    counts = count_by_label_and_column(
        split_by_text(df, "id", col("label"), 0.2), "held_out"
    )

    assert counts["lonely", None] == sizes.pop("lonely")
    total = sum(sizes.values())
    train_size = total - math.ceil(total / 5)
    quotas = {label: size * train_size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * train_size % total), label.encode())
    )
    for label in labels_by_remainder[: train_size - sum(quotas.values())]:
        quotas[label] += 1
    for label, size in sizes.items():
        assert (counts[label, False], counts[label, True]) == (
            quotas[label],
            size - quotas[label],
        )


def test_split_csv_writes_every_line_once_and_overwrites_previous_output(
    spark, tmp_path
):
    lines = [f"0,{n}, x" for n in range(8)] + [
        '"1",8',
        '1,"9,5",,,',
        "y,a,b",
        "y,a,b",
        "1.0,1,1",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(["y,a,b", "", *lines]))
    folders = SplitFolders.under(str(tmp_path / "out"))
    for seed in (1, 2):
        split_csv(spark, str(tmp_path / "raw.csv"), folders, 0.5, seed, TINY_LAYOUT)

    parts = [
        part.read_text().splitlines() for part in (tmp_path / "out").glob("*/*.csv")
    ]
    assert sorted(line for part in parts for line in part[1:]) == sorted(lines)
    split_counts = [
        (split, *label_count)
        for split in ("offline", "online")
        for label_count in zip("01y", (4, 1, 1))
    ]
    assert_rows_equal(
        count_split(spark, folders, TINY_LAYOUT),
        [*split_counts, ("rejected", "1.0", 1)],
    )
