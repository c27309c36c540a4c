"""Train a model on labelled CSV, and save its bundle and report."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.load import quarantine_lines
from riskloom.layout import HEALTH, Layout
from riskloom.learners.selection import TrainingSettings, train_and_select
from riskloom.operators.records import parse_valid_records
from riskloom.session import repartition_if_small
from riskloom.sources.bundles import save_bundle
from riskloom.sources.csv_files import read_lines


def train_from_lines(
    lines_df: DataFrame,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    strict: bool = False,
    layout: Layout = HEALTH,
) -> None:
    """Run model selection on the valid lines, and save the bundle and report in ``model_dir``.

    Invalid lines are quarantined in ``rejected_lines`` under it; with ``strict`` they fail the run.
    """
    quarantine_lines(lines_df, f"{model_dir}/rejected_lines", strict, layout)
    valid_df = parse_valid_records(repartition_if_small(lines_df), layout)
    bundle = train_and_select(valid_df, "line_id", layout.features, settings)
    save_bundle(lines_df.sparkSession, bundle, model_dir)


def train_from_csv(
    spark: SparkSession,
    source_path: str,
    model_dir: str,
    settings: TrainingSettings = TrainingSettings(),
    strict: bool = False,
    layout: Layout = HEALTH,
) -> None:
    """Run ``train_from_lines`` on the labelled CSV at ``source_path``."""
    train_from_lines(
        read_lines(spark, source_path), model_dir, settings, strict, layout
    )
