"""Schemas and I/O for a deployment's Parquet tables, each at ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.layout import HEALTH
from riskloom.storage import overwrite_writer

_ANSWER_COLUMNS_DDL = ", ".join(f"{name.lower()} double" for name in HEALTH.columns)

SCHEMAS = {
    # The labelled CSV files, one row per text line.
    "survey_lines": "line_id long, file_id long, line_no long, line string",
    # Typed, labelled survey responses.
    "survey_responses": f"response_id long, site_id long, {_ANSWER_COLUMNS_DDL}",
    # Logs of the scorer's input and output topics. Rows that share a message_id are duplicates.
    "health_messages": "message_id long, site_id long, sent_at timestamp_ntz, payload binary",
    "prediction_messages": "message_id long, sent_at timestamp_ntz, payload binary",
    # Scores logged by training runs in the cv, validation and test stages.
    "run_scores": """run_id long, model_name string, stage string, fold int, response_id long,
        label int, prob double""",
    # Saved model bundles, and the trees of the tree ensembles among them.
    "model_bundles": """bundle_name string, model_kind string, feature_names string,
        scaler_mean array<double>, scaler_scale array<double>, coefficients array<double>,
        intercept double, info string""",
    "model_trees": """bundle_name string, tree_no int, left_child array<int>,
        right_child array<int>, split_feature array<int>, split_value array<double>,
        leaf_value array<double>""",
}


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
