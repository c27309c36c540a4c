"""Streaming queries that incrementally maintain a stored table.

The aggregations have no watermark, because messages can arrive days late and must still be counted.
Their state is one small row per day, hour, site or feature, and does not grow with message volume.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.jobs.prediction_tables import score_input_messages
from riskloom.layout import HEALTH, Layout
from riskloom.models.bundle import Bundle
from riskloom.operators import monitoring
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.topics import Topic
from riskloom.streaming.control import Run, start_query


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over a topic and the table that stores its latest results."""

    aggregate: Callable[[DataFrame], DataFrame]
    table: KeyedTable

    def start(self, spark: SparkSession, source: Topic, run: Run) -> StreamingQuery:
        """Start a query that upserts the rows updated by each micro-batch.

        The rows are running totals, so replaying a batch is idempotent.
        """

        def build_writer(messages: DataFrame) -> DataStreamWriter:
            writer = self.aggregate(messages).writeStream.outputMode("update")
            return writer.foreachBatch(lambda batch_df, _: self.table.upsert(batch_df))

        return start_query(spark, source, run, build_writer)


def create_metrics_monitor(
    path: str, bundle: Bundle, layout: Layout = HEALTH
) -> Monitor:
    """Create a monitor for a bundle's daily confusion matrix and metrics on labeled messages."""
    schema = """sent_date date, tp long, fp long, fn long, tn long,
        weighted_f1 double, pos_f1 double, precision_pos double, recall_pos double"""
    aggregate = partial(monitoring.daily_metrics, bundle=bundle, layout=layout)
    return Monitor(aggregate, KeyedTable(path, schema, "sent_date"))


def site_monitor(path: str, layout: Layout = HEALTH) -> Monitor:
    """Create a monitor that counts complete, incomplete and malformed input messages per site."""
    schema = """site_id long, message_count long, complete_count long, incomplete_count long,
        malformed_count long, filled_values long, last_bad_at timestamp_ntz"""
    aggregate = partial(monitoring.site_quality, layout=layout)
    return Monitor(aggregate, KeyedTable(path, schema, "site_id"))


def scaler_monitor(path: str, layout: Layout = HEALTH) -> Monitor:
    """Create a monitor for each feature's running mean and scale over all input messages."""
    schema = "feature string, value_count long, mean double, scale double"
    aggregate = partial(monitoring.message_statistics, layout=layout)
    return Monitor(aggregate, KeyedTable(path, schema, "feature"))


def hourly_monitor(path: str, layout: Layout = HEALTH) -> Monitor:
    """Create a monitor for hourly prediction volume, positive rate and mean probability."""
    schema = """hour_start timestamp_ntz, message_count long, prediction_count long,
        positive_count long, positive_share double, mean_prob double"""
    aggregate = partial(monitoring.hourly_predictions, layout=layout)
    return Monitor(aggregate, KeyedTable(path, schema, "hour_start"))


def start_idempotent_scoring(
    spark: SparkSession, bundle: Bundle, source: Topic, table: KeyedTable, run: Run
) -> StreamingQuery:
    """Score an at-least-once topic into a ``scored_table``, deduplicating by ``message_id``.

    Ids are checked against the target table, so there is no unbounded state on the executors and
    no watermark after which duplicates get through. Only the dates in each batch are looked up.
    """

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        writer = score_input_messages(messages, bundle).writeStream
        return writer.foreachBatch(lambda batch_df, _: table.insert_new(batch_df))

    return start_query(spark, source, run, build_writer)
