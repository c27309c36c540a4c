"""Queries that read, validate, split, export and publish the labelled CSV files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.load import export_labelled, load_labelled, quarantine_lines
from riskloom.jobs.publish import publish_csv
from riskloom.jobs.split import SplitFolders, count_split, split_csv
from riskloom.layout import HEALTH
from riskloom.operators import records
from riskloom.operators.messages import with_typed_values
from riskloom.plans.inputs import read_valid_responses
from riskloom.session import repartition_if_small
from riskloom.sources.csv_files import read_lines, read_numeric_csv
from riskloom.sources.tables import table_path
from riskloom.sources.topics import FolderTopic
from riskloom.storage import new_work_path


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_lines(spark, table_path(sf_dir, "survey_lines"))


def csv_scan_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each data line into string cells, regardless of its column count."""
    parsed_df = records.with_cells(records.filter_data_lines(_lines(spark, sf_dir)))
    return parsed_df.selectExpr("line_id", "size(cells) AS cell_count", "cells")


def csv_load_labeled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load valid lines into a typed training table and quarantine invalid lines."""
    output_dir = new_work_path(spark, "load")
    return load_labelled(
        _lines(spark, sf_dir), f"{output_dir}/table", f"{output_dir}/rejects"
    )


def csv_reject_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine lines that fail strict validation, with their location, reason and invalid column."""
    return quarantine_lines(_lines(spark, sf_dir), new_work_path(spark, "rejects"))


def csv_file_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the strict validation status and first invalid line number for each file."""
    return records.validate_files(repartition_if_small(_lines(spark, sf_dir)), HEALTH)


def csv_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each file's missing, extra and misplaced columns, which would break a positional load."""
    return records.find_header_mismatches(_lines(spark, sf_dir), HEALTH)


def csv_cell_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each column's cells by published type. Non-numeric values are treated as 0 in scoring."""
    return records.count_cell_types(repartition_if_small(_lines(spark, sf_dir)), HEALTH)


def csv_export_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export valid responses to CSV twice to exercise overwriting, then read the result back."""
    output_dir = new_work_path(spark, "export")
    responses_df = read_valid_responses(spark, sf_dir)
    export_labelled(responses_df, output_dir)
    export_labelled(responses_df, output_dir)
    return read_numeric_csv(spark, output_dir, HEALTH.columns)


def split_survey_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the CSV data 80/20 into offline and online sets and count rows by split and raw label."""
    split_dirs = SplitFolders.under(new_work_path(spark, "split"))
    split_csv(spark, table_path(sf_dir, "survey_lines"), split_dirs)
    return count_split(spark, split_dirs)


def _publish_and_read_back(spark: SparkSession, sf_dir: str, limit: int) -> DataFrame:
    output_dir = new_work_path(spark, "publish")
    topic = FolderTopic(f"{output_dir}/records", "line_id long, record_no int")
    source_path = table_path(sf_dir, "survey_lines")
    dlq_topic = FolderTopic(f"{output_dir}/set_aside")
    publish_csv(spark, source_path, topic, dlq_topic, limit)
    return with_typed_values(topic.read(spark), HEALTH.columns)


def publish_survey_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish CSV records as JSON and return each message's numeric and string values."""
    return _publish_and_read_back(spark, sf_dir, 0).select(
        "line_id", "key_count", "numbers", "texts"
    )


def publish_first_records(
    spark: SparkSession, sf_dir: str, limit: int = 200
) -> DataFrame:
    """Publish the first ``limit`` records in file order as a trial run and return the messages."""
    return _publish_and_read_back(spark, sf_dir, limit).select(
        "line_id", "record_no", "numbers", "texts"
    )
