"""Publish CSV rows as JSON messages."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    expr,
    is_variant_null,
    lit,
    localtimestamp,
    map_values,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.json_fields import parse_json_map
from riskloom.layout import HEALTH, Layout
from riskloom.operators.messages import payload_text
from riskloom.operators.ranking import get_first_n_by_key
from riskloom.operators.records import (
    get_lines_with_extra_cells,
    get_publishable_lines,
    with_payload,
)
from riskloom.session import run_concurrently, repartition_if_small
from riskloom.sources.csv_files import read_lines
from riskloom.sources.topics import Topic
from riskloom.storage import checkpoint

# Envelope columns that identify each message's source file and line.
LINE_ENVELOPE = "line_id long, file_id long, line_no long"

_STRETCH_FACTOR = 8


def _add_message_metadata(messages: DataFrame, batch: str | None) -> DataFrame:
    """Add ``sent_at`` and a ``message_id`` that repeats only when the same batch is replayed."""
    message_id = xxhash64(lit(batch or uuid.uuid4().hex)).bitwiseXOR(col("line_id"))
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    return messages.withColumns({"message_id": message_id, "sent_at": now})


def _prefilter_to_limit(lines: DataFrame, limit: int, layout: Layout) -> DataFrame:
    """Return a leading ``line_id`` range with at least ``limit`` publishable lines, or all lines.

    The range predicate is pushed down to the scan, so a trial run parses only those lines.
    """
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    range_size = _STRETCH_FACTOR * limit
    while min_id is not None and min_id + range_size < max_id:
        range_df = lines.filter(col("line_id") <= min_id + range_size)
        if get_publishable_lines(range_df, layout).count() >= limit:
            return range_df
        range_size *= _STRETCH_FACTOR
    return lines


def publish_lines(
    lines: DataFrame,
    topic: Topic,
    dead_letter_topic: Topic,
    limit: int = 0,
    layout: Layout = HEALTH,
    batch: str | None = None,
) -> None:
    """Publish one message per data line, including the label, with lenient type conversion.

    Lines with too many cells go to ``dead_letter_topic`` unchanged. A positive ``limit`` publishes
    only the first ``limit`` lines in file order, numbered in ``record_no``. Processing stops once
    the limit is reached, so later lines are not dead-lettered either.
    """
    if limit < 0:
        raise ValueError(f"The limit cannot be negative: {limit}")
    lines = lines.select("line_id", "file_id", "line_no", "line")
    if limit:
        lines = _prefilter_to_limit(lines, limit, layout)
        limited_df = get_first_n_by_key(
            get_publishable_lines(lines, layout), "line_id", limit, "record_no"
        )
        records = checkpoint(limited_df)
        if (
            last_record := records.filter(col("record_no") == limit)
            .select("line_id")
            .first()
        ):
            lines = lines.filter(col("line_id") <= last_record.line_id)
    else:
        records = get_publishable_lines(repartition_if_small(lines), layout)
    messages = _add_message_metadata(with_payload(records, layout), batch)
    dead_letter_df = get_lines_with_extra_cells(lines, layout).withColumn(
        "payload", col("line").cast("binary")
    )
    run_concurrently(
        lines.sparkSession,
        [
            partial(topic.append, messages.drop("line"), batch),
            partial(dead_letter_topic.append, dead_letter_df.drop("line"), batch),
        ],
    )


def publish_csv(
    spark: SparkSession,
    source_path: str,
    topic: Topic,
    dead_letter_topic: Topic,
    limit: int = 0,
    layout: Layout = HEALTH,
) -> None:
    """Run ``publish_lines`` on the CSV at ``source_path``, which must exist."""
    publish_lines(
        read_lines(spark, source_path), topic, dead_letter_topic, limit, layout
    )


def count_published(
    spark: SparkSession, topic: Topic, dead_letter_topic: Topic
) -> DataFrame:
    """Count published messages, their explicit JSON nulls and dead-lettered lines per file."""
    text = payload_text()
    null_count = size(F.filter(map_values(parse_json_map(text)), is_variant_null))
    messages = topic.read(spark).select(
        "file_id", when(text.contains("null"), null_count).otherwise(0).alias("nulls")
    )
    return (
        messages.unionByName(
            dead_letter_topic.read(spark).select("file_id"), allowMissingColumns=True
        )
        .groupBy("file_id")
        .agg(
            count("nulls").alias("message_count"),
            zeroifnull(F.sum("nulls")).alias("null_values"),
            expr("count_if(nulls IS NULL) AS set_aside_count"),
        )
    )
