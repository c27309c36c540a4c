"""Tests for folder topics and for Kafka record conversion and options. No broker is started."""

from datetime import datetime
from functools import partialmethod

import pytest

from riskloom.sources.topics import FolderTopic, KafkaTopic, topic_at
from riskloom.streaming.control import EARLIEST, LATEST, Run
from riskloom.streaming.scorer import Scorer
from tests.compare import assert_rows_equal
from tests.samples import A_OVER_ONE_BUNDLE, make_message, make_messages_df

MESSAGES = [
    make_message(1, '{"a":\n1}'),
    make_message(2, None, site=None),
    make_message(3, b"\xff"),
]


def test_folder_topic_preserves_payloads_and_appends_named_batch_idempotently(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    topic.append(make_messages_df(spark, MESSAGES[:1]))
    for _ in range(2):
        topic.append(make_messages_df(spark, MESSAGES[1:]), batch="7")
    assert_rows_equal(topic.read(spark), MESSAGES)


def test_text_topic_stores_one_message_per_line(spark, tmp_path):
    topic = topic_at(f"text:{tmp_path}")
    topic.append(make_messages_df(spark, [make_message(1, '{"a":"é"}')]))
    assert "".join(part.read_text() for part in tmp_path.glob("*.txt")) == '{"a":"é"}\n'
    assert_rows_equal(topic.read(spark), [('{"a":"é"}'.encode(),)])


def test_envelope_round_trips_through_kafka_key(spark):
    topic = KafkaTopic("broker:9092", "input")
    records_df = topic.to_records(make_messages_df(spark, MESSAGES)).selectExpr(
        "binary(key)", "value", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert_rows_equal(topic.from_records(records_df), MESSAGES)


def test_keyless_kafka_records_fall_back_to_partition_offset_and_timestamp(spark):
    records_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('{}') AS value, 3 AS partition,
        2L AS offset, TIMESTAMP '2025-03-01 09:30:00Z' AS timestamp"""
    )
    expected = [(2 * 2**16 + 3, None, datetime(2025, 3, 1, 9, 30), b"{}")]
    assert_rows_equal(
        KafkaTopic("broker:9092", "input").from_records(records_df), expected
    )


class RecordingSparkIO:
    """Fake Spark reader and writer that records the options used for each read or write."""

    def __init__(self, recorded_options: list[dict], result):
        self.used = recorded_options
        self.result = result
        self.settings = {}

    def options(self, **settings):
        self.settings |= settings
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def load(self):
        self.used.append(self.settings)
        return self.result

    format, trigger, save, start = partialmethod(option, "format"), options, load, load


@pytest.fixture
def used(spark, monkeypatch):
    records_df = spark.sql(
        """SELECT binary(NULL) AS key, binary('{}') AS value, 0 AS partition,
        0L AS offset, now() AS timestamp"""
    )
    recorded_options = []
    for target, name in ((spark, "read"), (records_df, "write")):
        for attribute in (name, f"{name}Stream"):
            recorder = property(
                lambda _: RecordingSparkIO(recorded_options, records_df)
            )
            monkeypatch.setattr(type(target), attribute, recorder)
    return recorded_options


def test_kafka_batch_io_sets_topic_and_acks_all(spark, used):
    topic = topic_at("kafka://broker:9092/input?kafka.client.id=me")
    topic.append(topic.read(spark))
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.client.id": "me",
    }
    reader_options, writer_options = used
    assert reader_options == common_options | {"subscribe": "input"}
    assert writer_options == common_options | {"topic": "input", "kafka.acks": "all"}


@pytest.mark.parametrize("start", [EARLIEST, LATEST])
def test_kafka_scorer_queries_share_starting_position(spark, tmp_path, used, start):
    topics = (
        KafkaTopic("broker:9092", name) for name in ("input", "scored", "incomplete")
    )
    scorer = Scorer(A_OVER_ONE_BUNDLE, *topics)
    for _ in range(2):
        scorer.start(spark, Run(str(tmp_path), start))
    reader_options = used[::2]
    writer_options = used[1::2]
    assert (
        reader_options == [reader_options[0]] * 4
        and reader_options[0]["subscribe"] == "input"
    )
    assert ("startingTimestamp" in reader_options[0]) == (start == LATEST)
    assert (reader_options[0].get("startingOffsets") == EARLIEST) == (start == EARLIEST)
    assert [
        (opts["topic"], opts["kafka.acks"], opts["checkpointLocation"])
        for opts in writer_options
    ] == [
        ("scored", "all", f"{tmp_path}/messages"),
        ("incomplete", "all", f"{tmp_path}/quarantine"),
    ] * 2


def test_parses_topic_addresses():
    assert topic_at("in?maxFileAge=9d") == FolderTopic(
        "in", options={"maxFileAge": "9d"}
    )
    topic = topic_at("kafka://one:9092,two:9092/input?maxOffsetsPerTrigger=5")
    assert topic == KafkaTopic(
        "one:9092,two:9092", "input", options={"maxOffsetsPerTrigger": "5"}
    )
    assert topic_at("hdfs:///topics/input") == FolderTopic("hdfs:///topics/input")
    with pytest.raises(ValueError, match="servers/topic"):
        topic_at("kafka://one:9092")
