"""Write training reports and calibration tables from logged scores."""

from pyspark.sql import DataFrame

from riskloom.operators.calibration import apply_calibration, fit_calibration
from riskloom.operators.reports import MODEL_KEYS, build_training_reports
from riskloom.sources.tables import write_table
from riskloom.storage import overwrite_writer


def write_reports(scores_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with one line of nested JSON per run, and return the stored reports."""
    reports_df = build_training_reports(scores_df)
    overwrite_writer(reports_df, path).json(path)
    return scores_df.sparkSession.read.json(path, reports_df.schema)


def write_calibrated(scores_df: DataFrame, output_dir: str) -> DataFrame:
    """Fit each model's calibration on its validation scores, and apply it to its test scores.

    Overwrites the ``maps`` and ``scores`` tables in ``output_dir``, and returns the latter.
    """
    maps_df = write_table(
        fit_calibration(scores_df.filter("stage = 'validation'"), MODEL_KEYS),
        f"{output_dir}/maps",
    )
    test_df = scores_df.filter("stage = 'test'").drop("stage", "fold")
    return write_table(
        apply_calibration(test_df, maps_df, MODEL_KEYS), f"{output_dir}/scores"
    )
