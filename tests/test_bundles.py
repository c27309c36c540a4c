"""Scaling, scoring, and saving and loading bundles. Damaged files are made up for the tests."""

import json
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import storage
from riskloom.models import trees
from riskloom.models.bundle import Bundle
from riskloom.models.linear import SVM_KIND
from riskloom.models.scaler import Scaler
from riskloom.models.trees import BOOSTED, FOREST, TreeEnsemble
from riskloom.operators import diagnostics, scaling
from riskloom.operators.bundle_settings import resolve_defaults
from riskloom.operators.scoring import score
from riskloom.sources.bundles import load_catalog_bundle, load_bundle, save_bundle
from riskloom.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal
from tests.samples import (
    A_OVER_ONE_BUNDLE,
    reference_leaf_value,
    make_classification_data,
    sigmoid,
    make_training_df,
)

IDENTITY_SCALER = Scaler(tuple("abcde"), (0.0,) * 5, (1.0,) * 5)


def make_features_df(spark, *rows):
    return spark.createDataFrame(
        [(list(row),) for row in rows], "features array<double>"
    )


def make_random_tree(num_splits: int, seed: int):
    """Build a tree by splitting random leaves, with thresholds that often equal feature values."""
    rng = np.random.default_rng(seed)
    size = 2 * num_splits + 1
    left = np.full(size, -1, np.int32)
    right = np.full(size, -1, np.int32)
    for next_node in range(1, size, 2):
        node = rng.choice(np.flatnonzero(left[:next_node] < 0)[-6:])
        left[node], right[node] = rng.permutation([next_node, next_node + 1])
    feature = np.where(left < 0, -1, rng.integers(5, size=size)).astype(np.int32)
    return (
        left,
        right,
        feature,
        rng.integers(-3, 3, size).astype(float),
        rng.random(size),
    )


RANDOM_TREES = tuple(
    make_random_tree(splits, splits) for splits in (0, 1, 7, 40, 127, 128, 300, 2000)
)


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    scaler = scaling.fit_scaler(
        make_features_df(spark, (1.0, 0.1), (2.0, 0.1), (3.0, 0.1)), ["a", "b"]
    )
    assert scaler.mean == (2.0, 0.1)
    assert scaler.scale == (pytest.approx(math.sqrt(2 / 3)), 1.0)


def test_zero_scale_defaults_to_one_or_zeroes_feature(spark):
    scaler = Scaler(("b",), (5.0,), (0.0,))
    scaled_cols = [
        scaler.transform("features", ["a", "b"], zero_out) for zero_out in (False, True)
    ]
    assert make_features_df(spark, (1.0, 7.0)).select(scaled_cols).first() == (
        [2.0],
        [0.0],
    )


def test_class_weights_balance_observed_labels(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label int")
    assert_rows_equal(
        scaling.compute_class_weights(df), [(0, 3, 0.75, 2 / 3), (1, 1, 0.25, 2.0)]
    )
    assert_rows_equal(
        scaling.compute_class_weights(df.where("label = 0")), [(0, 3, 1.0, 1.0)]
    )


def test_linear_scores_are_bounded_and_threshold_is_inclusive(spark):
    df = make_features_df(spark, (1.0, 5.0), (-1e300, 0.0), (1e300, 0.0))
    scored_df = score(df, A_OVER_ONE_BUNDLE).select("prob", "predicted")
    assert_rows_equal(scored_df, [(0.5, 1), (0.0, 0), (1.0, 1)])
    svm_bundle = replace(
        A_OVER_ONE_BUNDLE,
        model=replace(A_OVER_ONE_BUNDLE.model, kind=SVM_KIND),
        threshold=0.0,
    )
    svm_scored_df = score(df, svm_bundle).select("prob", "predicted")
    assert_rows_equal(svm_scored_df, [(None, 0), (None, 0), (None, 1)])


@pytest.mark.parametrize("kind", [FOREST, BOOSTED])
def test_tree_scores_match_reference_traversal(spark, kind):
    features, labels = make_classification_data(500)
    bundle = Bundle(
        "trees", IDENTITY_SCALER, TreeEnsemble(kind, RANDOM_TREES, intercept=-2.0)
    )
    leaf_values = np.array(
        [[reference_leaf_value(tree, row) for tree in RANDOM_TREES] for row in features]
    )
    expected = (
        leaf_values.mean(axis=1)
        if kind == FOREST
        else sigmoid(leaf_values.sum(axis=1) - 2)
    )
    scored_df = score(make_training_df(spark, features, labels), bundle)
    assert_rows_equal(scored_df.select("row_key", "prob"), enumerate(expected))


def test_final_staged_loss_matches_full_model(spark):
    features, labels = make_classification_data(300)
    bundle = Bundle(
        "trees", IDENTITY_SCALER, TreeEnsemble(BOOSTED, RANDOM_TREES, intercept=-4.0)
    )
    df = make_training_df(spark, features, labels)
    last_stage = (
        diagnostics.compute_staged_losses(df, bundle, IDENTITY_SCALER.features)
        .orderBy("tree_no")
        .tail(1)[0]
    )
    prob = np.array(
        [row.prob for row in score(df, bundle).orderBy("row_key").collect()]
    )
    assert last_stage.log_loss == pytest.approx(
        -np.log(np.where(labels, prob, 1 - prob)).mean()
    )
    full_metrics = diagnostics.evaluate_bundles(
        df, [bundle], IDENTITY_SCALER.features
    ).first()
    assert (last_stage.tree_no, last_stage.pos_f1) == (
        len(RANDOM_TREES) - 1,
        full_metrics.pos_f1,
    )


def test_zero_fill_effects_with_and_without_rows(spark):
    df = make_training_df(spark, np.array([[3.0, 1.0]]), np.array([1]))
    expected = [("a", 0, 1, sigmoid(-1) - sigmoid(2), 0.0), ("b", 0, 0, 0.0, 1.0)]
    assert_rows_equal(
        diagnostics.compute_zero_fill_effects(df, A_OVER_ONE_BUNDLE, ["a", "b"]),
        expected,
    )
    empty_input_effects_df = diagnostics.compute_zero_fill_effects(
        df.limit(0), A_OVER_ONE_BUNDLE, ["a", "b"]
    )
    assert_rows_equal(
        empty_input_effects_df, [("a", 0, 0, None, 0.0), ("b", 0, 0, None, 0.0)]
    )


def test_rejects_model_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="1 to 100 nodes"):
        TreeEnsemble(FOREST, RANDOM_TREES)


def test_only_finite_top_level_threshold_overrides_default(spark):
    valid_cases = {'{"threshold": 0.3}': 0.3, '{"x": NaN, "threshold": " 0.58"}': 0.58}
    invalid_cases = [
        '{"threshold": "auto"}',
        '{"threshold": true}',
        '{"threshold": "inf"}',
        None,
    ]
    invalid_cases += [
        '{"test": {"threshold": 0.3}}',
        '[{"threshold": 0.3}]',
        '{"threshold": 0.3, "a',
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases, 0.5)
    bundle_rows = [
        ("b", SVM_KIND, "\r\n b\t\r\n \na", None, None, [], 0.0, info)
        for info in expected
    ]
    resolved_df = resolve_defaults(
        spark.createDataFrame(bundle_rows, SCHEMAS["model_bundles"])
    )
    assert_rows_equal(resolved_df.select("info", "threshold"), expected.items())
    defaults = resolved_df.select("features", "scaler_mean", "scaler_scale").first()
    assert defaults == (["b", "a"], [0, 0], [1, 1])


def test_bundle_round_trips_and_overwrites_other_model_kind(spark, tmp_path):
    bundle_dir = str(tmp_path / "live")
    model = TreeEnsemble(BOOSTED, RANDOM_TREES, intercept=0.1)
    save_bundle(
        spark, Bundle("trees", IDENTITY_SCALER, model, threshold=1 / 3), bundle_dir
    )
    loaded = load_bundle(spark, bundle_dir)
    assert (loaded.name, loaded.threshold, loaded.model.intercept) == (
        "live",
        1 / 3,
        0.1,
    )
    np.testing.assert_equal(loaded.model.trees, RANDOM_TREES)

    save_bundle(
        spark,
        replace(A_OVER_ONE_BUNDLE, info='{"note": 1, "threshold": 0.9}'),
        bundle_dir,
    )
    loaded = load_bundle(spark, bundle_dir)
    assert (loaded.scaler, loaded.model) == (
        A_OVER_ONE_BUNDLE.scaler,
        A_OVER_ONE_BUNDLE.model,
    )
    assert json.loads(loaded.info) == {
        "model_name": loaded.model.kind,
        "note": 1,
        "threshold": 0.5,
    }
    assert (tmp_path / "live" / "v2" / "feature_names.txt").read_text() == "a\nb\n"


def test_single_file_forest_loads_without_collecting_node_arrays(
    spark, tmp_path, monkeypatch
):
    tree_rows = [
        dict(zip(trees.TREE_SCHEMA.names, (tree_no, *tree)))
        for tree_no, tree in enumerate(RANDOM_TREES)
    ]
    table = pa.Table.from_pylist(tree_rows[::-1], trees.TREE_SCHEMA)
    pq.write_table(table, tmp_path / "trees.parquet")
    (tmp_path / "feature_names.txt").write_text("\n".join(IDENTITY_SCALER.features))
    (tmp_path / "model.json").write_text(json.dumps({"kind": FOREST, "intercept": 0}))
    df_class = type(spark.range(0))
    collected_columns = set()

    def spy_on_action(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, spy_on_action(getattr(df_class, name)))
    np.testing.assert_equal(load_bundle(spark, str(tmp_path)).model.trees, RANDOM_TREES)
    assert collected_columns and collected_columns.isdisjoint(trees.NODE_TYPES)


def test_saving_forest_limits_peak_memory(spark, tmp_path, monkeypatch):
    forest = RANDOM_TREES * 10 + RANDOM_TREES[:3]
    write_table = pq.write_table
    allocated_bytes = []

    def write_and_record_memory(table, *args, **kwargs):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        write_table(table, *args, **kwargs)

    monkeypatch.setattr(pq, "write_table", write_and_record_memory)
    baseline_bytes = pa.total_allocated_bytes()
    save_bundle(
        spark,
        Bundle("trees", IDENTITY_SCALER, TreeEnsemble(FOREST, forest)),
        str(tmp_path),
    )
    assert (
        max(allocated_bytes)
        < sum(array.nbytes for tree in forest for array in tree) / 4
    )
    np.testing.assert_equal(load_bundle(spark, str(tmp_path)).model.trees, forest)


@pytest.mark.parametrize("steps", range(5))
def test_interrupted_save_preserves_previous_bundle(
    spark, tmp_path, monkeypatch, steps
):
    bundle_dir = str(tmp_path)
    write_file = storage.write_file
    written_paths = []
    new_bundle = Bundle(
        "trees", IDENTITY_SCALER, TreeEnsemble(FOREST, RANDOM_TREES), threshold=0.9
    )
    save_bundle(spark, A_OVER_ONE_BUNDLE, bundle_dir)

    def write_with_injected_failure(session, path, content):
        written_paths.append(path)
        write_file(
            session, path, content[:9] if len(written_paths) == steps + 1 else content
        )
        if len(written_paths) == steps + 1:
            raise OSError("A failure made up for the test")

    monkeypatch.setattr(storage, "write_file", write_with_injected_failure)
    with pytest.raises(OSError, match="made up"):
        save_bundle(spark, new_bundle, bundle_dir)
    scored_df = score(
        make_features_df(spark, (3.0, 0.0)), load_bundle(spark, bundle_dir)
    )
    assert_rows_equal(scored_df.select("prob", "predicted"), [(sigmoid(2), 1)])
    save_bundle(spark, new_bundle, bundle_dir)
    assert load_bundle(spark, bundle_dir).threshold == 0.9


def test_load_allows_missing_scaler_and_report_but_rejects_incomplete_model(
    spark, tmp_path
):
    (tmp_path / "feature_names.txt").write_text("a\n")
    (tmp_path / "model.json").write_text(
        '{"kind":"linear_svm","intercept":1,"coefficients":[2]}'
    )
    loaded = load_bundle(spark, str(tmp_path))
    assert (loaded.scaler, loaded.threshold) == (Scaler(("a",), (0.0,), (1.0,)), 0.5)
    (tmp_path / "model.json").write_text("")
    with pytest.raises(ValueError, match="no complete model"):
        load_bundle(spark, str(tmp_path))


def test_unknown_bundle_error_includes_name(spark, small_tables):
    with pytest.raises(LookupError, match="nonesuch"):
        load_catalog_bundle(spark, small_tables, "nonesuch")
