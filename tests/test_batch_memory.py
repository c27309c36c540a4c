"""Tests that tree traversal UDFs do not retain memory from processed batches."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.models.bundle import Bundle
from riskloom.models.scaler import Scaler
from riskloom.models.tree_walk import to_list_array
from riskloom.models.trees import BOOSTED, FOREST, TreeEnsemble
from riskloom.operators.diagnostics import compare_bundles
from riskloom.operators.explanations import explain
from riskloom.sources.topics import FolderTopic, open_table_as_topic
from riskloom.streaming.control import Run
from riskloom.streaming.scorer import Scorer
from tests.samples import (
    TINY_LAYOUT,
    make_classification_data,
    make_message,
    make_messages_df,
    measure_peak_bytes,
    make_training_df,
)

STUMP = tuple(
    map(np.array, ([1, -1, -1], [2, -1, -1], [0, -1, -1], [0.5, 0, 0], [0, 0.2, 0.8]))
)
IDENTITY_SCALER = Scaler(TINY_LAYOUT.features, (0.0, 0.0), (1.0, 1.0))
LIVE_BUNDLE = Bundle("live", IDENTITY_SCALER, TreeEnsemble(FOREST, (STUMP,)))


@pytest.fixture(scope="module")
def rows(spark):
    return make_training_df(
        spark, make_classification_data(20)[0][:, :2], np.arange(20) % 2
    )


@pytest.fixture
def batch_functions(monkeypatch) -> list:
    """Capture the functions wrapped by ``F.arrow_udf``, which Spark runs on each Arrow batch."""
    original_arrow_udf, functions = arrow_udf, []

    def spy_arrow_udf(return_type: str):
        return lambda function: functions.append(function) or original_arrow_udf(
            function, return_type
        )

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    return functions


def assert_bounded_memory(functions: list) -> None:
    batch = to_list_array(make_classification_data(5_000)[0][:, :2])

    def measure_peak(num_batches: int) -> int:
        return measure_peak_bytes(
            lambda: [len(function(batch)) for function in functions * num_batches]
        )

    # Warm up, since the first batch also loads the broadcast variable.
    measure_peak(1)
    assert functions and measure_peak(40) < 2 * measure_peak(1)


def test_compare_bundles_releases_processed_batches(rows, batch_functions):
    candidate_bundle = Bundle("next", IDENTITY_SCALER, TreeEnsemble(BOOSTED, (STUMP,)))
    compare_bundles(rows, LIVE_BUNDLE, candidate_bundle, TINY_LAYOUT.features)
    assert_bounded_memory(batch_functions)


def test_stream_scorer_releases_processed_batches(spark, tmp_path, batch_functions):
    messages = make_messages_df(spark, [make_message(1, '{"a": 1, "b": 2}')])
    messages.write.parquet(f"{tmp_path}/health_messages.parquet")
    source = open_table_as_topic(spark, str(tmp_path), "health_messages")
    sink = FolderTopic(f"{tmp_path}/predictions")
    Scorer(LIVE_BUNDLE, source, sink, layout=TINY_LAYOUT).serve(
        spark, Run(f"{tmp_path}/progress", drain=True)
    )
    assert sink.read(spark).count() == 1
    assert_bounded_memory(batch_functions)


def test_explain_releases_processed_batches(rows, batch_functions):
    explain(rows, LIVE_BUNDLE, TINY_LAYOUT.features)
    assert_bounded_memory(batch_functions)
