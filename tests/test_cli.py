"""End-to-end CLI tests on real files whose schema differs from the health questionnaire's."""

import json

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.jobs.load import InvalidLinesError
from riskloom.jobs.serve import serve_lines
from riskloom.sources.bundles import load_bundle, save_bundle
from riskloom.sources.csv_files import read_lines
from tests.samples import make_classification_data

ROW_COUNT = 500
DRAIN_ARGS = "--start earliest --drain"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with synthetic CSV splits and a bundle trained on the offline split."""
    root = tmp_path_factory.mktemp("commands")
    features, labels = make_classification_data(ROW_COUNT, width=3)
    lines = [",".join(map(str, [label, *row])) for label, row in zip(labels, features)]
    (root / "raw.csv").write_text(
        "\n".join(["sick,blood.pressure,Body Mass,label", *lines])
    )
    main(f"split {root}/raw.csv {root}".split())
    main(
        f"train {root}/offline {root}/model --strict --models logistic_regression".split()
    )
    return root


def test_train_writes_feature_order_and_report(folder):
    feature_names = (folder / "model/v1/feature_names.txt").read_text()
    assert feature_names == "blood.pressure\nBody Mass\nlabel\n"
    report = json.loads((folder / "model/v1/report.json").read_text())
    assert sum(report["class_distribution"].values()) == 0.8 * ROW_COUNT
    assert report["test_metrics_threshold_tuned"]["threshold"] == report["threshold"]


def test_published_rows_are_scored_and_consumed(spark, folder):
    main(f"publish {folder}/online text:{folder}/in {folder}/aside --limit 60".split())
    main(
        f"score {folder}/model text:{folder}/in {folder}/out {folder}/scorer {DRAIN_ARGS}".split()
    )
    main(
        f"consume {folder}/out {folder}/consumer --output {folder}/lines {DRAIN_ARGS}".split()
    )
    lines = spark.read.parquet(f"{folder}/lines").collect()
    assert len(lines) == 60 and all(row.line.startswith("prediction=") for row in lines)
    assert len({row.prob for row in lines}) > 30


def test_consume_stores_all_lines_and_prints_preview_by_default(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.json").write_text('{"predicted_diabetes":1}\n' * 100)
    main(f"consume text:{tmp_path}/in {tmp_path}/progress {DRAIN_ARGS}".split())
    assert spark.read.parquet(f"{tmp_path}/progress/lines").count() == 100
    assert capsys.readouterr().out.count("prediction=1") == 20


def test_published_messages_have_ids_and_timestamps_for_downstream_tables(
    spark, folder, tmp_path
):
    main(f"publish {folder}/online {tmp_path}/in {tmp_path}/aside".split())
    main(
        f"watch {folder}/online {tmp_path}/in {tmp_path}/aside {tmp_path}/watcher --drain".split()
    )
    main(
        f"score {folder}/model {tmp_path}/in {tmp_path}/out {tmp_path}/scorer {DRAIN_ARGS}".split()
    )
    main(f"backfill {folder}/model {tmp_path}/in {tmp_path}/table".split())
    main(
        f"score-once {folder}/model {tmp_path}/in {tmp_path}/table {tmp_path}/c {DRAIN_ARGS}".split()
    )
    main(f"archive {tmp_path}/out {tmp_path}/archive".split())
    monitor_cmd = f"monitor hourly {tmp_path}/out {tmp_path}/hours {tmp_path}/monitor"
    main(f"{monitor_cmd} {DRAIN_ARGS} --state-partitions 8".split())

    published_count = 2 * 0.2 * ROW_COUNT
    assert spark.read.parquet(f"{tmp_path}/table/rows").count() == published_count
    assert (
        spark.read.parquet(f"{tmp_path}/archive/predictions/rows").count()
        == published_count
    )
    hourly_df = spark.read.parquet(f"{tmp_path}/hours/rows").where(
        "hour_start IS NOT NULL"
    )
    assert sum(row.message_count for row in hourly_df.collect()) == published_count


def test_serve_rerun_returns_only_new_rows(spark, folder, tmp_path):
    main(f"serve {folder}/online {folder}/model {tmp_path}".split())
    lines_df = read_lines(spark, f"{folder}/offline")
    bundle = load_bundle(spark, f"{folder}/model")
    assert serve_lines(lines_df, bundle, str(tmp_path)).count() == 0.8 * ROW_COUNT


def test_score_table_resolves_features_by_column_name(spark, folder):
    columns = ["id", "label", "body mass", "blood.pressure"]
    spark.createDataFrame([(1, 0, -3, 3), (2, 0, 3, -3)], columns).write.parquet(
        f"{folder}/table"
    )
    main(f"score-table {folder}/model {folder}/table id {folder}/scored".split())
    scored_df = spark.read.parquet(f"{folder}/scored").select("id", "predicted")
    assert dict(scored_df.collect()) == {1: 1, 2: 0}


def test_all_runs_full_pipeline_and_explain_finds_top_forest_feature(
    spark, folder, tmp_path
):
    main(
        f"all {folder}/raw.csv {tmp_path} --online-share 0.3 --models random_forest".split()
    )
    assert spark.read.parquet(f"{tmp_path}/consumed").count() == 0.3 * ROW_COUNT
    columns = ["id", "label", "body mass", "blood.pressure"]
    spark.createDataFrame([(1, 0, 0, 3), (2, 0, 0, -3)], columns).write.parquet(
        f"{tmp_path}/table"
    )
    main(f"explain {tmp_path}/model {tmp_path}/table id {tmp_path}/why".split())
    assert (
        min(spark.read.parquet(f"{tmp_path}/why").collect()).top_feature
        == "blood.pressure"
    )


def test_score_log_reproduces_training_report(spark, folder, tmp_path):
    log_path = f"{tmp_path}/run_scores.parquet"
    train_cmd = f"train {folder}/offline {tmp_path}/model --models logistic_regression --run-id 7"
    main(f"{train_cmd} --score-log {log_path}".split())
    main(f"report {log_path} {tmp_path}/reports".split())
    saved = json.loads((tmp_path / "model/v1/report.json").read_text())
    rebuilt = json.loads(spark.read.text(f"{tmp_path}/reports").first().value)
    saved, rebuilt = pd.json_normalize([{"run_id": 7, **saved}, rebuilt]).to_dict(
        "records"
    )
    assert rebuilt == pytest.approx(saved)

    main(
        f"query evaluation.ranking_quality {tmp_path} --output {tmp_path}/quality".split()
    )
    assert spark.read.parquet(f"{tmp_path}/quality").first().roc_auc > 0.8
    main(f"calibrate {log_path} {tmp_path}/calibrated".split())
    assert (
        spark.read.parquet(f"{tmp_path}/calibrated/scores").count() == 0.16 * ROW_COUNT
    )
    with pytest.raises(FileExistsError, match="Run 7"):
        main(f"{train_cmd} --score-log {log_path}".split())


def test_loaded_table_is_exported_and_prepared(spark, folder, tmp_path):
    (tmp_path / "in.csv").write_text("label,a\n1,2\n0,4\n1,6\n0,8\n0,two\n")
    table_path = f"{tmp_path}/table"
    columns_arg = f"--columns {tmp_path}/in.csv"
    main(f"load {tmp_path}/in.csv {table_path} {tmp_path}/rejects".split())
    main(f"export {table_path} line_id {tmp_path}/out {columns_arg}".split())
    main(
        f"prepare {table_path} line_id {tmp_path}/ready --test-share 0.5 {columns_arg}".split()
    )
    exported_df = spark.read.csv(
        f"{tmp_path}/out", "label double, a double", header=True
    )
    assert sorted(exported_df.collect()) == [(0, 4), (0, 8), (1, 2), (1, 6)]
    assert spark.read.parquet(f"{tmp_path}/rejects").first().line == "0,two"
    assert {
        row.a for row in spark.read.parquet(f"{tmp_path}/ready/train").collect()
    } == {-1, 1}


@pytest.mark.parametrize(("min_gain", "replaced"), [(0.005, True), (1, False)])
def test_retrain_replaces_bundle_only_when_min_gain_is_met(
    spark, folder, tmp_path, min_gain, replaced
):
    always_negative_bundle = load_bundle(spark, f"{folder}/model").with_threshold(2.0)
    save_bundle(spark, always_negative_bundle, f"{tmp_path}/live")
    main(f"publish {folder}/online {tmp_path}/in {tmp_path}/aside".split())
    input_args = f"{tmp_path}/live {folder}/offline {tmp_path}/in"
    main(
        f"retrain {input_args} 2020-01-01 {tmp_path}/next --min-gain {min_gain}".split()
    )
    assert (load_bundle(spark, f"{tmp_path}/next").threshold < 1) == replaced


def test_invalid_file_is_reported_and_fails_strict_training(spark, tmp_path, capsys):
    (tmp_path / "bad.csv").write_text("y,a\n1,2\n0,two\n")
    main(["check", f"{tmp_path}/bad.csv"])
    assert "bad_rows" in capsys.readouterr().out
    with pytest.raises(InvalidLinesError, match="bad.csv"):
        main(["train", f"{tmp_path}/bad.csv", f"{tmp_path}/model", "--strict"])


def test_swapped_headers_fail_strict_load(spark, tmp_path):
    (tmp_path / "1.csv").write_text("y,a,b\n1,2,3\n")
    (tmp_path / "2.csv").write_text("y,b,a\n1,3,2\n")
    with pytest.raises(InvalidLinesError, match=r"2.csv.*'misplaced': \['a', 'b'\]"):
        main(
            f"load {tmp_path}/*.csv {tmp_path}/table {tmp_path}/rejects --strict".split()
        )
