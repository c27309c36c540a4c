"""Streams across stops and restarts. The broken payloads are made up for the tests."""

import json
from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.jobs.prediction_tables import scored_table
from riskloom.jobs.publish import LINE_ENVELOPE, count_published
from riskloom.models.bundle import Bundle
from riskloom.models.linear import SVM_KIND, LinearModel
from riskloom.models.scaler import Scaler
from riskloom.operators.monitoring import daily_metrics
from riskloom.sources.topics import FolderTopic
from riskloom.streaming import monitors
from riskloom.streaming.consumer import Consumer
from riskloom.streaming.control import CONSOLE, LATEST, Run, await_all, await_any
from riskloom.streaming.publisher import start_publisher
from riskloom.streaming.scorer import Scorer
from tests.compare import assert_rows_equal
from tests.samples import A_OVER_ONE_BUNDLE, TINY_LAYOUT, make_message, make_messages_df

EARLY_MESSAGES = [
    make_message(1, '{"a":3,"b":1,"y":1,"c":1,"p":0.75}', day=9),
    make_message(2, '{"a":0,"y":1,"c":0}', day=9, site=None),
]
LATE_MESSAGES = [
    make_message(3, "junk", day=9, site=None),
    make_message(4, '{"a":5,"b":1,"y":0,"old":1,"p":0.25}', day=1),
    EARLY_MESSAGES[0],
]


@pytest.fixture
def source(tmp_path):
    return FolderTopic(str(tmp_path / "input"))


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"), drain=True)


@pytest.fixture
def scorer(tmp_path, source):
    sink = FolderTopic(str(tmp_path / "output"), "message_id long, bundle_name string")
    return Scorer(A_OVER_ONE_BUNDLE, source, sink, layout=TINY_LAYOUT)


def ids(df) -> list[int]:
    return sorted(row.message_id for row in df.collect())


def remove_last_checkpoint_commit(tmp_path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in tmp_path.glob("progress/**/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_scorer_output_is_exactly_once_across_restarts(
    spark, tmp_path, source, scorer, run
):
    for messages in (EARLY_MESSAGES, LATE_MESSAGES):
        source.append(make_messages_df(spark, messages))
        scorer.serve(spark, run)
        remove_last_checkpoint_commit(tmp_path)
    scorer.serve(spark, run)
    assert ids(scorer.sink.read(spark)) == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("backlog", [EARLY_MESSAGES, None])
def test_latest_skips_backlog_only_on_first_start(spark, source, scorer, run, backlog):
    if backlog:
        source.append(make_messages_df(spark, backlog))
    scorer.serve(spark, replace(run, start=LATEST))
    source.append(make_messages_df(spark, LATE_MESSAGES))
    scorer.serve(spark, replace(run, start=LATEST))
    assert ids(scorer.sink.read(spark)) == [1, 3, 4]


@pytest.mark.parametrize("launches", [0, 1, 2, 4])
def test_file_arriving_during_startup_reaches_all_sinks(
    spark, tmp_path, source, scorer, run, monkeypatch, launches
):
    quarantine = FolderTopic(str(tmp_path / "quarantine"))
    scorer = replace(scorer, quarantine=quarantine, display=str(tmp_path / "display"))
    source.append(make_messages_df(spark, EARLY_MESSAGES), batch="old é 100%")
    original_launch = Run.launch
    countdown = count(launches, -1)

    def append_and_launch(*args):
        if next(countdown) == 0:
            source.append(make_messages_df(spark, LATE_MESSAGES[:2]), batch="new")
        return original_launch(*args)

    monkeypatch.setattr(Run, "launch", append_and_launch)
    for _ in range(2):
        scorer.serve(spark, replace(run, start=LATEST))
    assert (
        ids(scorer.sink.read(spark)) == ids(spark.read.parquet(scorer.display)) == [4]
    )
    assert ids(quarantine.read(spark)) == [3]


def test_consumer_starting_at_latest_skips_existing_stream_output(
    spark, tmp_path, source, scorer, run
):
    consumer = Consumer(scorer.sink, str(tmp_path / "lines"), layout=TINY_LAYOUT)
    for messages in (EARLY_MESSAGES, LATE_MESSAGES):
        source.append(make_messages_df(spark, messages))
        scorer.serve(spark, run)
        consumer.consume(spark, replace(run.part("consumer"), start=LATEST))
    assert ids(consumer.handled(spark)) == [1, 3, 4]


def test_skipped_backlog_files_are_never_opened(spark, tmp_path, scorer, run):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "torn.parquet").write_text("not a Parquet file")
    scorer.serve(spark, replace(run, start=LATEST))
    assert scorer.sink.read(spark).isEmpty()


def test_monitor_starting_at_latest_skips_backlog(spark, tmp_path, source, run):
    monitor = monitors.scaler_monitor(str(tmp_path / "figures"), TINY_LAYOUT)
    for messages in (EARLY_MESSAGES, LATE_MESSAGES):
        source.append(make_messages_df(spark, messages))
        await_all([monitor.start(spark, source, replace(run, start=LATEST))])
    assert_rows_equal(
        monitor.table.read(spark), [("a", 2, 4.0, 1.0), ("b", 2, 1.0, 1.0)]
    )


def test_scorer_can_restart_with_different_bundle_features(spark, source, scorer, run):
    new_bundle = Bundle(
        "next", Scaler(("b",), (0.0,), (1.0,)), LinearModel(SVM_KIND, (1.0,), 0.0)
    )
    source.append(make_messages_df(spark, EARLY_MESSAGES[1:]))
    scorer.serve(spark, run)
    source.append(make_messages_df(spark, LATE_MESSAGES[1:2]))
    replace(scorer, bundle=new_bundle).serve(spark, run)
    before, after = scorer.sink.read(spark).orderBy("message_id").collect()
    assert (before.bundle_name, list(json.loads(before.payload))) == (
        "a_over_one",
        list("abpc"),
    )
    assert (after.bundle_name, after.payload) == ("next", b'{"b":1.0,"c":1.0}')


def test_quarantine_and_display_sinks_receive_rows_exactly_once(
    spark, tmp_path, source, scorer, run
):
    quarantine = FolderTopic(
        str(tmp_path / "quarantine"), "message_id long, status string"
    )
    scorer = replace(scorer, quarantine=quarantine, display=str(tmp_path / "display"))
    for messages in (EARLY_MESSAGES, LATE_MESSAGES):
        source.append(make_messages_df(spark, messages))
        scorer.serve(spark, run)
        remove_last_checkpoint_commit(tmp_path)
    scorer.serve(spark, run)
    assert ids(scorer.sink.read(spark)) == [1, 1, 4]
    assert_rows_equal(
        quarantine.read(spark),
        [(2, "incomplete", EARLY_MESSAGES[1][3]), (3, "malformed", b"junk")],
    )
    display_df = spark.read.parquet(scorer.display).select("pred", "label", "prob")
    assert_rows_equal(
        display_df, [(1, "YES", 0.8808), (1, "YES", 0.8808), (1, "YES", 0.982)]
    )


def test_console_limits_output_to_twenty_rows_per_batch(
    spark, source, scorer, run, capsys
):
    source.append(make_messages_df(spark, EARLY_MESSAGES[:1] * 30))
    replace(scorer, display=CONSOLE).serve(spark, run)
    assert capsys.readouterr().out.count("|1   |YES  |0.8808|") == 20
    assert scorer.sink.read(spark).count() == 30


def test_await_any_stops_remaining_queries_when_one_terminates(
    spark, tmp_path, source, scorer, run
):
    queries = replace(scorer, display=str(tmp_path / "display")).start(
        spark, Run(run.checkpoint)
    )
    source.append(make_messages_df(spark, EARLY_MESSAGES), batch="live")
    queries[0].processAllAvailable()
    queries[1].stop()
    await_any(queries)
    assert not queries[0].isActive and ids(scorer.sink.read(spark)) == [1, 2]


def test_query_failure_fails_job(spark, tmp_path, source, scorer, run):
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "torn.parquet").write_text("not a Parquet file")
    with pytest.raises(StreamingQueryException):
        replace(scorer, display=CONSOLE).serve(spark, Run(run.checkpoint))
    assert not spark.streams.active


def test_each_consumer_run_processes_only_new_messages(spark, tmp_path, source, run):
    consumer = Consumer(source, str(tmp_path / "lines"), 1, TINY_LAYOUT)
    source.append(make_messages_df(spark, EARLY_MESSAGES))
    consumer.consume(spark, run)
    source.append(make_messages_df(spark, LATE_MESSAGES))
    for run_no in (2, 3):
        replace(consumer, run_no=run_no).consume(spark, replace(run, start=LATEST))
    expected = [(1, "prediction", 2, 1), (2, "prediction", 2, 2), (2, "raw", 1, 0)]
    assert_rows_equal(consumer.count_by_run(spark), expected)


def test_redelivered_message_is_scored_once(spark, tmp_path, source, run):
    table = scored_table(str(tmp_path / "predictions"))
    for name, messages in (("first", EARLY_MESSAGES * 2), ("second", LATE_MESSAGES)):
        source.append(make_messages_df(spark, messages))
        bundle = replace(A_OVER_ONE_BUNDLE, name=name)
        await_all(
            [monitors.start_idempotent_scoring(spark, bundle, source, table, run)]
        )
    stored_df = table.read(spark).select("message_id", "bundle_name")
    assert_rows_equal(
        stored_df, [(1, "first"), (2, "first"), (3, "second"), (4, "second")]
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda path, layout: monitors.create_metrics_monitor(
            path, A_OVER_ONE_BUNDLE, layout
        ),
        monitors.site_monitor,
        monitors.scaler_monitor,
        monitors.hourly_monitor,
    ],
)
def test_streaming_monitor_matches_batch_aggregation(
    spark, tmp_path, source, run, build
):
    monitor = build(str(tmp_path / "figures"), TINY_LAYOUT)
    for messages in (EARLY_MESSAGES, LATE_MESSAGES, []):
        source.append(make_messages_df(spark, messages))
        await_all([monitor.start(spark, source, run)])
        remove_last_checkpoint_commit(tmp_path)
    expected_df = monitor.aggregate(
        make_messages_df(spark, EARLY_MESSAGES + LATE_MESSAGES)
    )
    assert_rows_equal(monitor.table.read(spark), expected_df.collect())


def test_late_label_is_counted_on_its_event_date(spark):
    daily_df = daily_metrics(
        make_messages_df(spark, EARLY_MESSAGES + LATE_MESSAGES),
        A_OVER_ONE_BUNDLE,
        TINY_LAYOUT,
    )
    expected = [(date(2025, 3, 1), 0, 1, 0, 0), (date(2025, 3, 9), 2, 0, 1, 0)]
    assert_rows_equal(daily_df.select("sent_date", "tp", "fp", "fn", "tn"), expected)


def test_landing_files_are_published_once(spark, tmp_path, run):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    topic, quarantine = (
        FolderTopic(str(tmp_path / name), LINE_ENVELOPE) for name in "ab"
    )
    files = {
        "1.csv": "y,a,b\n1,2,3\n\ny,a,b\n1\n",
        "2.csv": "y,a,b\n1,2,3,4\n",
        "3.csv": "",
    }
    for name, text in files.items():
        (landing_dir / name).write_text(text)
        await_all(
            [
                start_publisher(
                    spark, str(landing_dir), topic, quarantine, run, TINY_LAYOUT
                )
            ]
        )
        remove_last_checkpoint_commit(tmp_path)
    assert_rows_equal(
        count_published(spark, topic, quarantine).drop("file_id"),
        [(3, 2, 0), (0, 0, 1)],
    )
    assert sorted(row.line_no for row in topic.read(spark).collect()) == [2, 4, 5]


@pytest.mark.parametrize("limit", ["maxBytesPerTrigger", "maxFilesPerTrigger"])
def test_backlog_is_processed_in_bounded_micro_batches(
    spark, scorer, source, run, limit
):
    for messages in (EARLY_MESSAGES, LATE_MESSAGES):
        source.append(make_messages_df(spark, messages).coalesce(1))
    (query,) = replace(scorer, source=replace(source, options={limit: "1"})).start(
        spark, run
    )
    await_all([query])
    assert sorted(batch.numInputRows for batch in query.recentProgress) == [2, 3]
    assert ids(scorer.sink.read(spark)) == [1, 1, 2, 3, 4]
