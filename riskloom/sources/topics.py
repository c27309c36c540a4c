"""Message topics backed by Kafka or by a folder of files.

A messages DataFrame stores the message body in the binary column ``payload``. Its other columns
form the envelope: metadata such as ids and timestamps. Each topic declares the envelope schema
exposed to readers as a DDL string such as ``"message_id long, sent_at timestamp_ntz"``.
"""

import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    from_json,
    lit,
    shiftleft,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskloom import storage
from riskloom.session import has_too_few_partitions
from riskloom.sources.tables import SCHEMAS, read_table, table_path

ENVELOPE_SCHEMA = "message_id long, site_id long, sent_at timestamp_ntz"

# Cap the micro-batch size so that a failure while processing a backlog replays only the last batch.
# maxFileAge is effectively disabled because a late-arriving copy may keep its modification time.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(2**39), "maxFileAge": "36500d"}
KAFKA_STREAM_OPTIONS = {"maxOffsetsPerTrigger": str(10**9)}

# Spark may report the same file URI with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = "^[^/]*/+"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as files in a shared folder, with a single batch or streaming writer.

    The ``parquet`` format preserves the envelope. The ``text`` format stores one message per line,
    without an envelope. ``min_partitions`` repartitions each micro-batch to improve parallelism
    when the input is a few large files. ``options`` are passed to the Spark reader.
    """

    path: str
    envelope: str = ENVELOPE_SCHEMA
    format: str = "parquet"
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def _load(
        self, reader, path: str, excluded_hashes: Sequence[str] | None = None
    ) -> DataFrame:
        schema = ", ".join(filter(None, [self.envelope, "payload binary"]))
        reader = reader.format(self.format).options(
            recursiveFileLookup=True, **self.options
        )
        records = reader.schema(
            "value string" if self.format == "text" else schema
        ).load(path)
        if excluded_hashes:
            # Filters on file metadata prune the file listing after offsets have been recorded.
            hash_expr = f"sha2(regexp_replace(_metadata.file_path, '{_URI_SCHEME_PATTERN}', ''), 256)"
            records = records.filter(
                f"{hash_expr} NOT IN ({', '.join(map(repr, excluded_hashes))})"
            )
        return (
            records.selectExpr("binary(value) AS payload")
            if self.format == "text"
            else records
        )

    def _records(self, messages: DataFrame) -> DataFrame:
        if self.format == "text":
            return messages.selectExpr("CAST(payload AS string) AS value")
        return messages

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._load(spark.read, self.path)

    def end_position(self, spark: SparkSession) -> list[str]:
        """Return the current end position as a list of path hashes, one per file."""
        files = (
            self.read(spark).inputFiles() if storage.exists(spark, self.path) else []
        )
        return [
            sha256(re.sub(_URI_SCHEME_PATTERN, "", file).encode()).hexdigest()
            for file in files
        ]

    def read_stream(
        self, spark: SparkSession, after: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the topic as a stream.

        Files in ``after`` (an ``end_position``) are marked as processed without being opened.
        """
        path = self.path
        if storage.is_file(spark, path):
            # The file stream source only accepts folders and globs, so match the file with a glob.
            path = re.sub(r"([^/]+)$", r"{\1}", path)
        else:
            storage.make_folder(spark, path)
        defaults = dict(FILE_STREAM_OPTIONS)
        if "maxFilesPerTrigger" in self.options:
            del defaults["maxBytesPerTrigger"]
        messages = self._load(spark.readStream.options(**defaults), path, after)
        return (
            messages.repartition(self.min_partitions)
            if self.min_partitions
            else messages
        )

    def append(self, messages: DataFrame, batch: str | None = None) -> None:
        """Append messages. With a ``batch`` name, the write is atomic and idempotent."""
        spark = messages.sparkSession
        records = self._records(messages)
        if batch is None:
            storage.append_writer(records).save(self.path, self.format)
        elif not storage.exists(spark, f"{self.path}/{batch}"):
            records.write.save(f"{self.path}/_{batch}", self.format, mode="overwrite")
            storage.rename(spark, f"{self.path}/_{batch}", f"{self.path}/{batch}")

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the topic with exactly-once semantics."""
        return (
            self._records(messages)
            .writeStream.format(self.format)
            .option("path", self.path)
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector.

    The record value is the payload and the key is the JSON-encoded envelope. For records from other
    producers, ``message_id`` is derived from the offset and partition, and ``sent_at`` from the
    record timestamp.
    """

    servers: str
    name: str
    envelope: str = ENVELOPE_SCHEMA
    options: Mapping[str, str] = field(default_factory=dict)

    def _connect(self, builder, **options: str):
        options = {"kafka.bootstrap.servers": self.servers, **options, **self.options}
        return builder.format("kafka").options(**options)

    def _produce(self, writer):
        return self._connect(writer, topic=self.name, **{"kafka.acks": "all"})

    def from_records(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source records to messages."""
        if not self.envelope:
            return records.selectExpr("value AS payload")
        parsed_key = from_json(col("key").cast("string"), self.envelope)
        defaults = {
            "message_id": shiftleft("offset", 16) + col("partition"),
            "sent_at": convert_timezone(None, lit("UTC"), "timestamp"),
        }
        envelope_cols = [
            coalesce(parsed_key[name], defaults.get(name, lit(None))).alias(name)
            for name in StructType.fromDDL(self.envelope).names
        ]
        return records.select(*envelope_cols, col("value").alias("payload"))

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka sink records."""
        envelope_cols = messages.drop("payload").columns
        key = [to_json(struct(*envelope_cols)).alias("key")] if envelope_cols else []
        return messages.select(*key, col("payload").alias("value"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.from_records(self._connect(spark.read, subscribe=self.name).load())

    def end_position(self, spark: SparkSession) -> int:
        """Return the current time in epoch milliseconds, which Kafka resolves to offsets."""
        return time.time_ns() // 10**6

    def read_stream(self, spark: SparkSession, after: int | None = None) -> DataFrame:
        """Read the topic as a stream.

        ``after`` (an ``end_position``) only applies when there are no checkpointed offsets.
        """
        start_options = {"startingOffsets": "earliest"}
        if after is not None:
            start_options = {
                "startingTimestamp": after,
                "startingOffsetsByTimestampStrategy": "latest",
            }
        reader = self._connect(
            spark.readStream,
            subscribe=self.name,
            **start_options,
            **KAFKA_STREAM_OPTIONS,
        )
        return self.from_records(reader.load())

    def append(self, messages: DataFrame, batch: str | None = None) -> None:
        """Append messages. A replayed ``batch`` is sent again with the same keys."""
        self._produce(self.to_records(messages).write).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends to the topic."""
        return self._produce(self.to_records(messages).writeStream)


Topic = FolderTopic | KafkaTopic


def topic_at(address: str, envelope: str = ENVELOPE_SCHEMA) -> Topic:
    """Create a topic from ``kafka://servers/name``, ``text:folder`` or a Parquet folder path.

    Spark options can be appended as a query string. For example, ``folder?maxFileAge=30d`` makes a
    stream stop tracking, and ignore, files more than 30 days older than its newest file.
    """
    if address.startswith("kafka://"):
        url = urlsplit(address)
        name = url.path.strip("/")
        if not url.netloc or not name:
            raise ValueError(f"Expected kafka://servers/topic, got {address}")
        return KafkaTopic(url.netloc, name, envelope, dict(parse_qsl(url.query)))
    path, _, query = address.partition("?")
    options = dict(parse_qsl(query))
    if path.startswith("text:"):
        return FolderTopic(path.removeprefix("text:"), "", "text", options=options)
    return FolderTopic(path, envelope, options=options)


def open_table_as_topic(spark: SparkSession, folder: str, name: str) -> FolderTopic:
    """Open the ``health_messages`` or ``prediction_messages`` table as a source topic."""
    needs_repartition = has_too_few_partitions(read_table(spark, folder, name))
    return FolderTopic(
        table_path(folder, name),
        envelope=SCHEMAS[name].removesuffix(", payload binary"),
        min_partitions=(
            spark.sparkContext.defaultParallelism if needs_repartition else None
        ),
    )
