"""Read CSV files as tables of numbered lines and write tables as CSV. Each record is one line.

A line table has the columns ``line_id`` (increasing by file, then by line), ``file_id``,
``line_no`` (starting at 1 for the header) and ``line``.
"""

import csv
import io
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    transform,
    xxhash64,
)

from riskloom.functions.csv_cells import split_cells, trimmed
from riskloom.functions.vectors import quote_identifier
from riskloom.layout import HEALTH, Layout
from riskloom.operators.lookups import join_lookup
from riskloom.sources.tables import SCHEMAS
from riskloom.storage import checkpoint, overwrite_writer

# No line contains a newline, so using it for every special character writes lines verbatim.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\n\n",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
    )


def assign_line_numbers(df: DataFrame) -> DataFrame:
    """Convert the output of ``with_file_metadata`` to a line table that also has ``file_path``.

    Large files are split across tasks. Line counts per block give an offset that is added to each
    line's position, without shuffling the lines. A checkpoint pins the block boundaries, since a
    second scan would split files differently after executors are added or removed.
    """
    lines = checkpoint(
        df.withColumn("position", monotonically_increasing_id())
    ).withColumns(
        {
            "file_id": xxhash64("file_path"),
            "block": xxhash64("file_path", "block_start"),
        }
    )
    # These windows are small: one row per block, a list Spark already builds to plan the scan.
    block_offsets = (
        lines.groupBy("file_path", "block_start", "block")
        .agg(count("*").alias("size"), F.max("position").alias("last"))
        .selectExpr(
            "block",
            "sum(size) OVER (ORDER BY file_path, block_start) - last AS line_id",
            "sum(size) OVER (PARTITION BY file_path ORDER BY block_start) - last AS line_no",
        )
    )
    return join_lookup(lines, block_offsets, ["block"]).selectExpr(
        "line_id + position AS line_id",
        "file_id",
        "line_no + position AS line_no",
        "line",
        "file_path",
    )


def is_line_table(path: str) -> bool:
    """Return whether ``path`` is a stored line table (ends in ``.parquet``) rather than CSV."""
    return path.rstrip("/").endswith(".parquet")


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    try:
        if is_line_table(path):
            return spark.read.schema(SCHEMAS["survey_lines"]).parquet(path)
        return with_file_metadata(spark.read.text(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No CSV input at {path}") from error
        raise


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, directory or glob pattern as a line table, or load a stored line table."""
    lines = _scan_lines(spark, path)
    return lines if is_line_table(path) else assign_line_numbers(lines)


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    """Return the trimmed fields of the first header. For CSV input, later files are not opened."""
    lines = _scan_lines(spark, path)
    if is_line_table(path):
        header_candidates = [lines.filter("line_no = 1").orderBy("line_id")]
    else:
        file_paths = (urlsplit(uri).path for uri in sorted(lines.inputFiles()))
        first_blocks = lines.filter("block_start = 0")
        header_candidates = (
            first_blocks.filter(col("file_path").endswith(file_path))
            for file_path in file_paths
        )
    for candidate_df in header_candidates:
        if header := candidate_df.select(
            transform(split_cells(col("line")), trimmed)
        ).first():
            return header[0]
    return []


def infer_layout(spark: SparkSession, path: str, template: Layout = HEALTH) -> Layout:
    """Infer the layout from the first file's header: the label column, then the features."""
    column_names = _read_first_header(spark, path)
    if len(column_names) < 2:
        raise ValueError("The CSV header must name a label and at least one feature")
    if len({name.lower() for name in column_names} - {""}) < len(column_names):
        raise ValueError(f"The CSV header has blank or repeated names: {column_names}")
    return replace(template, label=column_names[0], features=tuple(column_names[1:]))


def write_lines(lines: DataFrame, path: str, header: Sequence[str]) -> None:
    """Overwrite a CSV directory with the ``line`` column verbatim, with a header in each file."""
    header_buffer = io.StringIO()
    csv.writer(header_buffer, lineterminator="").writerow(header)
    writer = overwrite_writer(
        lines.select(col("line").alias(header_buffer.getvalue())), path
    )
    writer.options(header=True, **_VERBATIM_CSV_OPTIONS).csv(path)


def write_numeric_csv(df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Overwrite a CSV directory with a numeric DataFrame, with a header in each file."""
    overwrite_writer(df.toDF(*header), path).csv(path, header=True, escape='"')


def read_numeric_csv(
    spark: SparkSession, path: str, header: Sequence[str]
) -> DataFrame:
    """Read clean CSV as doubles with lowercase names. Fail on a wrong header or malformed value."""
    schema = ", ".join(f"{quote_identifier(name.lower())} double" for name in header)
    return spark.read.csv(
        path, schema, header=True, escape='"', mode="FAILFAST", enforceSchema=False
    )
