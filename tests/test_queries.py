"""Tests for queries against their reference SQL, and approximations against their error bounds."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from riskloom.plans import (
    evaluation,
    evaluation_sql,
    ingest,
    ingest_sql,
    message_logs,
    message_logs_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from riskloom.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows_equal

MODULES = [
    (ingest, ingest_sql),
    (preparation, preparation_sql),
    (evaluation, evaluation_sql),
    (scoring, scoring_sql),
    (message_logs, message_logs_sql),
    (streams, streams_sql),
]
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in MODULES
    for name, query in vars(query_module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


def test_standardized_training_features_have_zero_mean_and_unit_variance(spark, tables):
    standardized_df = preparation.split_and_standardize(spark, tables)
    split_df = preparation.stratified_split(spark, tables)
    assert_rows_equal(standardized_df.select(split_df.columns), split_df.collect())
    train_features = (
        standardized_df.where("role = 'train'")
        .drop(*split_df.columns)
        .toPandas()
        .to_numpy()
    )
    assert train_features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert train_features.std(axis=0) == pytest.approx(1)


@pytest.mark.parametrize(
    ("query", "shares"),
    [
        (preparation.nested_split, {"fit": 0.64, "validation": 0.16, "test": 0.2}),
        (preparation.stratified_kfold, dict.fromkeys(range(3), 1 / 3)),
        (preparation.approx_stratified_split, {"train": 0.8, "test": 0.2}),
    ],
)
def test_split_assigns_every_valid_row_once(spark, tables, query, shares):
    split_pdf = query(spark, tables).toPandas()
    class_sizes = dict(
        row[:2] for row in preparation.class_balance_weights(spark, tables).collect()
    )
    assert (
        split_pdf.response_id.is_unique
        and split_pdf.label.value_counts().to_dict() == class_sizes
    )
    actual_shares = split_pdf.iloc[:, -1].value_counts(normalize=True).to_dict()
    assert actual_shares == pytest.approx(shares, abs=1.6 / math.sqrt(len(split_pdf)))


def test_approximate_thresholds_give_near_optimal_f1(spark, tables):
    exact_f1, approx_f1 = (
        {row[:2]: row.pos_f1 for row in query(spark, tables).collect()}
        for query in (
            evaluation.best_threshold_all_scores,
            evaluation.approx_best_threshold,
        )
    )
    assert approx_f1 == pytest.approx(exact_f1, abs=0.01)


def test_bootstrap_intervals_contain_exact_f1(spark, tables):
    intervals_df = evaluation.bootstrap_f1_intervals(spark, tables)
    exact_df = evaluation.evaluate_default_threshold(spark, tables).where(
        "stage = 'test'"
    )
    columns = ["run_id", "model_name", "pos_f1"]
    assert_rows_equal(intervals_df.select(columns), exact_df.select(columns).collect())
    assert all(
        0 <= row.f1_low <= row.pos_f1 <= row.f1_high <= 1
        for row in intervals_df.collect()
    )


def parse_served_probability(payload) -> float | None:
    try:
        value = json.loads(payload.decode(errors="replace"), parse_int=float)[
            "prob_diabetes"
        ]
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return value if isinstance(value, float) and math.isfinite(value) else None


def test_daily_quantile_rank_error_is_within_half_a_percentile(spark, tables):
    probs_by_date = defaultdict(list)
    for row in read_table(spark, tables, "prediction_messages").collect():
        if (prob := parse_served_probability(row.payload)) is not None:
            probs_by_date[row.sent_at.date()].append(prob)
    quantiles = message_logs.approx_score_quantiles(spark, tables).collect()
    assert len(quantiles) == 4 * len(probs_by_date)
    for row in quantiles:
        probs = np.array(probs_by_date[row.sent_date])
        assert row.score_count == len(probs) and row.prob in probs
        assert (probs < row.prob).mean() <= (row.pct + 0.5) / 100
        assert (probs <= row.prob).mean() >= (row.pct - 0.5) / 100
