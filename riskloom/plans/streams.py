"""Streaming jobs that run over the logged topics to completion and return their output."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.execution import evaluate_once
from riskloom.functions.json_fields import as_number, parse_json_fields
from riskloom.functions.vectors import vector_to_select_exprs
from riskloom.jobs.serve import csv_to_predictions, serve_lines
from riskloom.layout import HEALTH
from riskloom.operators.messages import payload_text, with_numbers
from riskloom.operators.predictions import display_columns
from riskloom.plans.inputs import PREDICTION_EXPRS
from riskloom.sources.bundles import load_catalog_bundle
from riskloom.sources.tables import read_table, table_path
from riskloom.sources.topics import FolderTopic, open_table_as_topic
from riskloom.storage import new_work_path
from riskloom.streaming import monitors
from riskloom.streaming.consumer import Consumer
from riskloom.streaming.control import CONSOLE, Run, await_all
from riskloom.streaming.scorer import Scorer


def _create_drain_run(spark: SparkSession) -> Run:
    return Run(new_work_path(spark, "progress"), drain=True)


def _run_scorer(
    spark: SparkSession, sf_dir: str, bundle_name: str, **outputs
) -> DataFrame:
    """Run a scorer until the input topic is drained and return its prediction messages."""
    bundle = load_catalog_bundle(spark, sf_dir, bundle_name)
    source = open_table_as_topic(spark, sf_dir, "health_messages")
    sink = FolderTopic(new_work_path(spark, "predictions"))
    Scorer(bundle, source, sink, **outputs).serve(spark, _create_drain_run(spark))
    return sink.read(spark)


def with_scores(predictions: DataFrame) -> DataFrame:
    """Add the ``prob`` and ``predicted`` columns, parsed from a scorer's output messages."""
    parsed_df = with_numbers(predictions, [HEALTH.probability_key, HEALTH.class_key])
    return parsed_df.selectExpr(
        "*", "numbers[0] AS prob", "int(numbers[1]) AS predicted"
    )


def score_message_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each input message with ``forest_live`` and parse the output messages into columns."""
    keys = [*HEALTH.features, HEALTH.probability_key, HEALTH.class_key]
    predictions = with_numbers(_run_scorer(spark, sf_dir, "forest_live"), keys)
    return predictions.selectExpr(
        "message_id", *vector_to_select_exprs("numbers", keys)
    )


def score_stream_two_sinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a scorer with a display sink and union its messages with the rounded display rows."""
    display_path = new_work_path(spark, "display")
    messages_df = with_scores(
        _run_scorer(spark, sf_dir, "logistic_base", display=display_path)
    ).selectExpr(
        "'messages' AS sink",
        "message_id",
        "predicted AS pred",
        "string(NULL) AS label",
        "prob",
    )
    display_df = spark.read.schema(
        "message_id long, pred int, label string, prob double"
    ).parquet(display_path)
    return messages_df.union(display_df.selectExpr("'display'", "*"))


def console_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print 20 rows of each scored micro-batch and return all rows in the same display format."""
    predictions = with_scores(
        _run_scorer(spark, sf_dir, "logistic_base", display=CONSOLE)
    )
    return predictions.select("message_id", *display_columns(HEALTH))


def stream_label_only_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classes predicted by ``svm_margin``, whose messages have no probability key."""
    fields = parse_json_fields(
        payload_text(), [HEALTH.class_key, HEALTH.probability_key]
    )
    predictions = _run_scorer(spark, sf_dir, "svm_margin").withColumn(
        "fields", evaluate_once(fields)
    )
    return predictions.select(
        "message_id",
        as_number(predictions.fields[HEALTH.class_key]).alias(HEALTH.class_key),
        predictions.fields[HEALTH.probability_key].isNotNull().alias("has_prob_key"),
    )


def stream_quarantine_invalid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine incomplete messages instead of imputing; return scored and quarantined rows."""
    envelope_schema = "message_id long, status string, missing_count int"
    quarantine = FolderTopic(new_work_path(spark, "quarantine"), envelope_schema)
    scored_df = with_scores(
        _run_scorer(spark, sf_dir, "logistic_base", quarantine=quarantine)
    ).selectExpr(
        "message_id", "'scored' AS status", "0 AS missing_count", *PREDICTION_EXPRS
    )
    return scored_df.unionByName(
        quarantine.read(spark).drop("payload"), allowMissingColumns=True
    )


def consume_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the prediction topic and return each message's kind and formatted line."""
    source = open_table_as_topic(spark, sf_dir, "prediction_messages")
    consumer = Consumer(source, new_work_path(spark, "consumed"))
    consumer.consume(spark, _create_drain_run(spark))
    return consumer.handled(spark).select("message_id", "kind", "line")


def serve_survey_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the CSV lines, score them with ``boosted_next`` and return the consumed results."""
    lines = read_table(spark, sf_dir, "survey_lines")
    bundle = load_catalog_bundle(spark, sf_dir, "boosted_next")
    consumed_df = serve_lines(lines, bundle, new_work_path(spark, "serving"))
    return consumed_df.selectExpr("line_id", *PREDICTION_EXPRS, "line")


def survey_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select a model on the offline 80% of the CSV lines and use it to serve the online 20%."""
    source_path = table_path(sf_dir, "survey_lines")
    work_dir = new_work_path(spark, "end-to-end")
    consumed_df = csv_to_predictions(spark, source_path, work_dir)
    return consumed_df.selectExpr(
        "line_id", "label_text", "model_name", "threshold", *PREDICTION_EXPRS
    )


def _run_monitor(
    spark: SparkSession, sf_dir: str, log: str, monitor: monitors.Monitor
) -> DataFrame:
    await_all(
        [
            monitor.start(
                spark, open_table_as_topic(spark, sf_dir, log), _create_drain_run(spark)
            )
        ]
    )
    return monitor.table.read(spark)


def stream_live_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily confusion counts and metrics for ``logistic_base`` from labelled messages."""
    bundle = load_catalog_bundle(spark, sf_dir, "logistic_base")
    monitor = monitors.create_metrics_monitor(new_work_path(spark, "metrics"), bundle)
    return _run_monitor(spark, sf_dir, "health_messages", monitor)


def stream_site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed and incomplete messages per site, with the timestamp of the latest one."""
    monitor = monitors.site_monitor(new_work_path(spark, "sites"))
    return _run_monitor(spark, sf_dir, "health_messages", monitor)


def stream_scaler_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update scaler statistics incrementally, without rereading earlier messages."""
    monitor = monitors.scaler_monitor(new_work_path(spark, "statistics"))
    return _run_monitor(spark, sf_dir, "health_messages", monitor)


def stream_hourly_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly volume, positive rate and mean probability for the prediction topic."""
    monitor = monitors.hourly_monitor(new_work_path(spark, "hours"))
    return _run_monitor(spark, sf_dir, "prediction_messages", monitor)
