"""Tests that results are unchanged when tasks fail partway through and are retried."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskloom.learners.boosting import GradientBoostedTrees
from riskloom.operators.splits import stratified_split
from riskloom.operators.thresholds import sweep_thresholds
from riskloom.sources.keyed_table import KeyedTable
from tests.compare import assert_rows_equal
from tests.samples import make_classification_data, make_training_df


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(spark, *make_classification_data(600)).coalesce(3)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_stratified_split_is_unchanged_by_task_retries(rows):
    expected = stratified_split(rows, "row_key").collect()
    assert_rows_equal(stratified_split(inject_task_failures(rows), "row_key"), expected)


@pytest.mark.parametrize("learner", [GradientBoostedTrees(trees=4)])
def test_fitted_trees_are_unchanged_by_task_retries(rows, learner):
    np.testing.assert_equal(
        learner.fit(inject_task_failures(rows)).trees, learner.fit(rows).trees
    )


def test_threshold_sweep_is_unchanged_by_task_retries(rows):
    scores_df = rows.selectExpr("label", "row_key / 600 AS prob")
    assert_rows_equal(
        sweep_thresholds(inject_task_failures(scores_df), []),
        sweep_thresholds(scores_df, []).collect(),
    )


def test_insert_and_upsert_store_each_row_once_despite_task_retries(
    spark, rows, tmp_path
):
    table = KeyedTable(
        str(tmp_path), "row_key long, label int, features array<double>", "row_key"
    )
    table.insert_new(inject_task_failures(rows.filter("row_key < 400")))
    table.upsert(inject_task_failures(rows.filter("row_key >= 200")))
    assert_rows_equal(table.read(spark), rows.collect())
