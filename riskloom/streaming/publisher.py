"""Streaming publisher for CSV files that arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import storage
from riskloom.jobs.publish import publish_lines
from riskloom.layout import HEALTH, Layout
from riskloom.sources.csv_files import (
    is_line_table,
    with_file_metadata,
    assign_line_numbers,
)
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.topics import FILE_STREAM_OPTIONS, Topic
from riskloom.streaming.control import Run


def start_publisher(
    spark: SparkSession,
    landing_path: str,
    topic: Topic,
    quarantine: Topic,
    run: Run,
    layout: Layout = HEALTH,
) -> StreamingQuery:
    """Start a query that publishes each row in ``landing_path`` once, using ``publish_lines``.

    Files must be fully written when they appear. The checkpoint tracks processed files, and outputs
    are named by batch, so replaying a batch after a failure is idempotent for folder topics.
    """
    storage.make_folder(spark, landing_path)
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    has_line_numbers = is_line_table(landing_path)
    if has_line_numbers:
        source_df = reader.schema(SCHEMAS["survey_lines"]).parquet(landing_path)
    else:
        source_df = with_file_metadata(reader.text(landing_path))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        lines = batch_df if has_line_numbers else assign_line_numbers(batch_df)
        publish_lines(
            lines, topic, quarantine, layout=layout, batch=f"{query_id}-{batch_id}"
        )

    return run.launch(source_df.writeStream.foreachBatch(publish_batch))
