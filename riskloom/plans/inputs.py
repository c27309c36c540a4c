"""Input readers and output column expressions shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.layout import HEALTH
from riskloom.operators.responses import select_valid_rows
from riskloom.session import repartition_if_small
from riskloom.sources.tables import read_table

RESPONSE_KEY = "response_id"

# Alias the probability and predicted class to the field names used in prediction messages.
PREDICTION_EXPRS = (
    f"prob AS {HEALTH.probability_key}",
    f"double(predicted) AS {HEALTH.class_key}",
)


def read_valid_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read responses that are valid for training as ``response_id``, ``label`` and ``features``."""
    return select_valid_rows(
        read_table(spark, sf_dir, "survey_responses"), RESPONSE_KEY, HEALTH
    )


def health_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the scoring input log, repartitioning if needed so parsing uses all cores."""
    return repartition_if_small(read_table(spark, sf_dir, "health_messages"))


def prediction_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the prediction topic log, repartitioning if needed so parsing uses all cores."""
    return repartition_if_small(read_table(spark, sf_dir, "prediction_messages"))
