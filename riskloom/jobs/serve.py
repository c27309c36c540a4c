"""End-to-end pipeline: publish CSV rows, score them as a stream and consume the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.csv_cells import first_cell
from riskloom.jobs.publish import LINE_ENVELOPE, publish_lines
from riskloom.jobs.split import ONLINE_SHARE, SplitFolders, split_csv
from riskloom.jobs.train import train_from_lines
from riskloom.layout import HEALTH, Layout
from riskloom.learners.selection import TrainingSettings
from riskloom.models.bundle import Bundle
from riskloom.sources.bundles import load_bundle
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.consumer import Consumer
from riskloom.streaming.control import Run
from riskloom.streaming.scorer import Scorer


def serve_lines(
    lines_df: DataFrame, bundle: Bundle, work_dir: str, layout: Layout = HEALTH
) -> DataFrame:
    """Run the online phase with topics and checkpoints in ``work_dir``; return the consumed rows.

    A later run in the same directory resumes the topics, and returns only its own rows.
    """
    spark = lines_df.sparkSession
    records_topic, dead_letter_topic, predictions_topic = (
        FolderTopic(f"{work_dir}/{name}", LINE_ENVELOPE)
        for name in ("records", "set_aside", "predictions")
    )
    run = Run(f"{work_dir}/checkpoints", drain=True)
    consumer = Consumer(
        predictions_topic, f"{work_dir}/consumed", layout=layout
    ).next_run(spark)

    publish_lines(lines_df, records_topic, dead_letter_topic, layout=layout)
    Scorer(bundle, records_topic, predictions_topic, layout=layout).serve(
        spark, run.part("scorer")
    )
    consumer.consume(spark, run.part("consumer"))
    return consumer.handled(spark).filter(col("run_no") == consumer.run_no)


def csv_to_predictions(
    spark: SparkSession,
    source_path: str,
    work_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    layout: Layout = HEALTH,
    online_fraction: float = ONLINE_SHARE,
) -> DataFrame:
    """Split raw CSV, train on the offline split, and serve the online split with the saved bundle.

    All output is written under ``work_dir``. Returns the consumed predictions, each with its line's
    ``label_text`` and with the report's ``model_name`` and ``threshold``.
    """
    split_dirs = SplitFolders.under(work_dir)
    split_df = split_csv(
        spark, source_path, split_dirs, online_fraction, settings.seed, layout
    )
    offline_df = split_df.filter("side = 'offline'").drop("side")
    online_df = split_df.filter("side = 'online'")
    train_from_lines(offline_df, f"{work_dir}/model", settings, layout=layout)

    bundle = load_bundle(spark, f"{work_dir}/model")
    labels_df = online_df.select(
        "line_id",
        first_cell(col("line")).alias("label_text"),
        lit(bundle.report()["model_name"]).alias("model_name"),
        lit(bundle.threshold).alias("threshold"),
    )
    return serve_lines(online_df, bundle, work_dir, layout).join(labels_df, "line_id")
