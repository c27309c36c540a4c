"""Tests for isotonic calibration, using the max-min formula as a reference."""

import math

import numpy as np
import pytest

from riskloom.jobs.reports import write_calibrated
from riskloom.operators import calibration
from riskloom.operators.reports import MODEL_KEYS
from riskloom.plans import evaluation
from riskloom.sources.tables import SCHEMAS, read_table
from tests.compare import assert_rows_equal


def reference_isotonic_fit(scores_pdf) -> tuple[np.ndarray, np.ndarray]:
    counts_by_prob = scores_pdf.groupby("prob").label.agg(["size", "sum"])
    cum_rows, cum_positives = (
        np.append(0, counts_by_prob[name].cumsum()) for name in ("size", "sum")
    )
    means = (cum_positives[1:] - cum_positives[:-1, None]) / np.maximum(
        cum_rows[1:] - cum_rows[:-1, None], 1
    )
    suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return counts_by_prob.index.to_numpy(), np.triu(suffix_min).max(axis=0)


def test_saved_calibration_map_matches_hand_computed_values(spark, tmp_path):
    validation_rows = [
        (0, 0.2),
        (1, 0.4),
        (0, 0.6),
        (1, 0.8),
        (2, 0.1),
        (0, 1.5),
        (1, math.nan),
        (1, None),
    ]
    expected = [
        (0.3, 0.25),
        (0.3, 0.25),
        (0.9, 1.0),
        (0.0, 0.0),
        (0.6, 0.5),
        (1.0, 1.0),
    ]
    expected += [(1.5, None), (-1e300, None), (math.nan, None), (None, None)]
    score_log = [
        (1, "a", "validation", None, None, label, prob)
        for label, prob in validation_rows
    ]
    score_log += [
        (1, name, "test", None, None, 0, prob) for prob, _ in expected for name in "aA"
    ]
    score_log = spark.createDataFrame(score_log, SCHEMAS["run_scores"])
    calibrated_df = write_calibrated(score_log, str(tmp_path))
    assert_rows_equal(
        calibrated_df.where("model_name = 'a'").select("prob", "calibrated_prob"),
        expected,
    )
    assert calibrated_df.where(
        "model_name = 'A' AND calibrated_prob IS NULL"
    ).count() == len(expected)

    new_scores_df = spark.sql("SELECT 1L AS run_id, 'a' AS model_name, 0.7D AS prob")
    maps_df = spark.read.parquet(f"{tmp_path}/maps")
    assert_rows_equal(
        calibration.apply_calibration(new_scores_df, maps_df, MODEL_KEYS),
        [(1, "a", 0.7, 0.75)],
    )
    assert write_calibrated(score_log.where("false"), str(tmp_path)).isEmpty()


@pytest.mark.parametrize(("merged", "broadcast"), [(128, 10**6), (3, 0)])
def test_calibration_query_matches_least_squares_fit(
    spark, tables, monkeypatch, merged, broadcast
):
    monkeypatch.setattr(calibration, "_BUCKETS_PER_MERGE", merged)
    monkeypatch.setattr(calibration, "MAX_BROADCAST_ROWS", broadcast)
    log_pdf = read_table(spark, tables, "run_scores").toPandas()
    valid_pdf = log_pdf[
        (log_pdf.stage == "validation")
        & log_pdf.label.isin([0, 1])
        & log_pdf.prob.between(0, 1)
    ]
    maps = {
        group: reference_isotonic_fit(group_pdf)
        for group, group_pdf in valid_pdf.groupby(list(MODEL_KEYS))
    }
    calibrated_pdf = evaluation.calibrate_scores(spark, tables).toPandas()
    assert len(calibrated_pdf) == (log_pdf.stage == "test").sum()
    for group, group_pdf in calibrated_pdf[calibrated_pdf.prob.between(0, 1)].groupby(
        list(MODEL_KEYS)
    ):
        expected = np.interp(group_pdf.prob, *maps[group]) if group in maps else np.nan
        np.testing.assert_allclose(group_pdf.calibrated_prob, expected, atol=1e-12)
