"""Helpers to start streaming queries from checkpoints and await their termination."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom import storage
from riskloom.sources.topics import KafkaTopic, Topic

EARLIEST, LATEST = "earliest", "latest"

CONSOLE = "console"
CONSOLE_ROWS = 20

_POLL_SECONDS = 0.1

# Builds the writer for one job output from the input message stream.
Output = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class Run:
    """Checkpoint location, initial start position and trigger settings for a stream.

    With ``drain``, the stream processes the data available at startup and then stops. Otherwise it
    triggers at most once every ``interval_seconds``; longer intervals produce fewer, larger files.
    """

    checkpoint: str
    start: str = EARLIEST
    drain: bool = False
    interval_seconds: int = 0

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A stream starts at {EARLIEST} or {LATEST}, not {self.start}"
            )

    def part(self, name: str) -> "Run":
        """Return a copy with a separate checkpoint subfolder for one of the job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def launch(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with this run's checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=f"{self.interval_seconds} seconds").start()


def _resolve_start_position(
    spark: SparkSession, source: Topic, run: Run
) -> list[str] | int | None:
    """Return the job's initial start position, persisting it on the first run.

    The position is an ``end_position`` of the source, or None to read from the beginning.
    """
    path = f"{run.checkpoint}/first_start.json"
    if not storage.exists(spark, path):
        position = source.end_position(spark) if run.start == LATEST else None
        storage.write_file_atomically(spark, path, json.dumps(position))
    return json.loads(storage.read_text(spark, path))


def start_queries(
    spark: SparkSession, source: Topic, run: Run, outputs: Mapping[Run, Output]
) -> list[StreamingQuery]:
    """Start one query on ``source`` per output. If any fails to start, stop the others.

    A single start position is persisted before any query starts, so all outputs receive the same
    messages. An existing checkpoint takes precedence over ``run.start``.
    """
    position = _resolve_start_position(spark, source, run)
    queries = []

    def start_output(query_run: Run, build_writer: Output) -> StreamingQuery:
        if isinstance(source, KafkaTopic):
            return query_run.launch(build_writer(source.read_stream(spark, position)))
        # Once a query has skipped the backlog, its checkpoint tracks those files as processed.
        marker_path = f"{query_run.checkpoint}/start_position"
        if position and not storage.exists(spark, marker_path):
            first_run = replace(query_run, drain=True)
            await_all(
                [first_run.launch(build_writer(source.read_stream(spark, position)))]
            )
            storage.write_file(spark, marker_path, LATEST)
        return query_run.launch(build_writer(source.read_stream(spark)))

    try:
        for query_run, build_writer in outputs.items():
            queries.append(start_output(query_run, build_writer))
    except BaseException:
        _stop_queries(queries)
        raise
    return queries


def start_query(
    spark: SparkSession, source: Topic, run: Run, output: Output
) -> StreamingQuery:
    """Start the query for a single-output job. See ``start_queries``."""
    return start_queries(spark, source, run, {run: output})[0]


def console_writer(df: DataFrame) -> DataStreamWriter:
    """Return a writer that prints the first rows of each micro-batch without truncation.

    Avoids Spark's built-in console sink, which collects the whole batch to the driver first.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch_df.show(CONSOLE_ROWS, truncate=False)

    return df.writeStream.foreachBatch(show_batch)


def _stop_queries(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def _await_queries(
    queries: Sequence[StreamingQuery], is_done: Callable[[list[bool]], bool]
) -> None:
    try:
        while not is_done([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        _stop_queries(queries)


def await_any(queries: Sequence[StreamingQuery]) -> None:
    """Wait for any query to terminate, then stop the others. Query failures are propagated."""
    _await_queries(queries, any)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all draining queries to terminate. If one fails, stop the others and raise."""
    _await_queries(queries, all)


def await_job(queries: Sequence[StreamingQuery], run: Run) -> None:
    """Wait for all queries to terminate if ``run.drain`` is set, otherwise for any one of them."""
    (await_all if run.drain else await_any)(queries)
