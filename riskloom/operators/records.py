"""Parse line tables into records: strictly for training, leniently for publishing.

Cells map to a layout's columns by position. Strict validation requires exactly one cell per
column, all finite numbers, and a label that truncates to 0 or 1.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    lit,
    size,
    struct,
    substring_index,
    when,
    zip_with,
)

from riskloom.functions.csv_cells import parse_numbers, split_cells, trimmed
from riskloom.functions.execution import split_codegen_methods, evaluate_once
from riskloom.functions.json_fields import to_json_string
from riskloom.functions.numeric import finite_or_null, is_finite
from riskloom.functions.vectors import all_finite, elements
from riskloom.layout import Layout

CELL_TYPES = ("number", "non_finite", "empty", "text", "missing")

_PLAIN_NUMBER = r"[0-9]{1,99}+(?:\.[0-9]*+)?+"


def _is_data_line() -> Column:
    return expr("line_no > 1 AND line != ''")


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header."""
    return lines_df.filter(_is_data_line())


def with_cells(lines_df: DataFrame) -> DataFrame:
    """Split each line into a variable-length string array, ``cells``."""
    return lines_df.withColumn("cells", evaluate_once(split_cells(col("line"))))


def _with_numbers(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn(
        "numbers", evaluate_once(parse_numbers(col("line"), col("cells")))
    )


def _validate_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Add ``numbers`` and the ``reason`` a line fails strict validation (null if it is valid)."""
    num_columns = len(layout.columns)
    reason = (
        when(size("numbers") != num_columns, "width")
        .when(
            ~all_finite(elements("numbers", num_columns)).eqNullSafe(True), "not_number"
        )
        .when(expr("numbers[0] <= -1 OR numbers[0] >= 2"), "label")
    )
    return _with_numbers(with_cells(lines_df)).withColumn(
        "reason", evaluate_once(split_codegen_methods(reason))
    )


def parse_valid_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return ``line_id``, ``label`` and ``features`` for data lines that pass strict validation."""
    return (
        _validate_lines(filter_data_lines(lines_df), layout)
        .filter("reason IS NULL")
        .selectExpr(
            "line_id",
            "int(numbers[0] >= 1) AS label",
            f"slice(numbers, 2, {len(layout.features)}) AS features",
        )
    )


def get_invalid_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return invalid data lines with their first ``reason`` and first invalid ``column_name``."""
    column_names = lit(list(layout.columns))
    invalid_columns = F.filter(
        column_names, lambda _, index: finite_or_null(get("numbers", index)).isNull()
    )
    column_name = when(col("reason") == "not_number", get(invalid_columns, 0)).when(
        col("reason") == "label", layout.label
    )
    # Fast path: most lines are clearly valid, and one regex match is much cheaper than parsing.
    valid_line_pattern = (
        rf"\A[01](?:\.0)?+(?:,{_PLAIN_NUMBER}){{{len(layout.features)}}}+\z"
    )
    return (
        _validate_lines(
            filter_data_lines(lines_df).filter(~col("line").rlike(valid_line_pattern)),
            layout,
        )
        .filter("reason IS NOT NULL")
        .select(
            *lines_df.drop("line").columns,
            "reason",
            column_name.alias("column_name"),
            "line",
        )
    )


def find_header_mismatches(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Compare each file's header with the layout and list missing, extra and misplaced columns.

    Names must match exactly, and duplicates count as ``extra``. Only header lines are parsed.
    """
    header_line = when(col("line_no") == 1, struct("line_id", "line"))
    headers_df = lines_df.groupBy("file_id").agg(
        F.min(header_line)["line"].alias("line")
    )
    cells = when(col("line") != "", split_cells(col("line"))).otherwise(array())
    column_names = lit(list(layout.columns))

    def first_index_of(name: Column) -> Column:
        return array_position("cells", name) - 1

    def is_extra(cell: Column, index: Column) -> Column:
        return ~array_contains(column_names, cell) | (first_index_of(cell) != index)

    mismatches_df = headers_df.withColumn("cells", evaluate_once(cells)).select(
        "file_id",
        array_except(column_names, "cells").alias("missing"),
        F.filter("cells", is_extra).alias("extra"),
        F.filter(
            column_names, lambda name, index: ~first_index_of(name).isin(-1, index)
        ).alias("misplaced"),
    )
    return mismatches_df.selectExpr(
        "*", "size(concat(missing, extra, misplaced)) = 0 AS header_ok"
    )


def validate_files(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Report whether each file passes strict validation, and its first invalid line number."""
    is_invalid = _is_data_line() & col("reason").isNotNull()
    verdict_sql = """CASE
        WHEN header_cells < 2 THEN 'narrow_header'
        WHEN data_lines = 0 THEN 'no_rows'
        WHEN invalid_lines > 0 THEN 'bad_rows'
        ELSE 'ok' END"""
    return (
        _validate_lines(lines_df, layout)
        .groupBy("file_id")
        .agg(
            expr("max(if(line_no = 1 AND line != '', size(cells), 0)) AS header_cells"),
            count_if(_is_data_line()).alias("data_lines"),
            count_if(is_invalid).alias("invalid_lines"),
            F.min(when(is_invalid, col("line_no"))).alias("first_bad_line_no"),
        )
        .withColumn("verdict", expr(verdict_sql))
    )


def count_cell_types(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Count the data cells of each type in ``CELL_TYPES`` for every layout column."""
    num_columns = len(layout.columns)
    cell = get("cells", "place")
    number = get("numbers", "place")
    type_index = (
        when(is_finite(number), CELL_TYPES.index("number"))
        .when(number.isNotNull(), CELL_TYPES.index("non_finite"))
        .when(cell.isNull(), CELL_TYPES.index("missing"))
        .when(trimmed(cell) == "", CELL_TYPES.index("empty"))
        .otherwise(CELL_TYPES.index("text"))
    )
    column_indices_df = lines_df.sparkSession.range(0, num_columns, 1, 1).selectExpr(
        "int(id) AS place"
    )
    count_exprs = {
        f"{name}_cells": f"count_if(type_no = {index})"
        for index, name in enumerate(CELL_TYPES)
    }
    return (
        _with_numbers(with_cells(filter_data_lines(lines_df)))
        .withColumn("place", expr(f"explode(sequence(0, {num_columns - 1}))"))
        .select("place", type_index.alias("type_no"))
        .unionByName(column_indices_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            *(expr(count_expr).alias(name) for name, count_expr in count_exprs.items())
        )
        .select(
            get(lit(list(layout.columns)), "place").alias("column_name"), *count_exprs
        )
    )


def get_publishable_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return data lines with no more cells than the layout has columns, adding their ``cells``."""
    return with_cells(filter_data_lines(lines_df)).filter(
        size("cells") <= len(layout.columns)
    )


def get_lines_with_extra_cells(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return data lines with more cells than the layout has columns."""
    line = col("line")
    num_columns = len(layout.columns)
    has_extra_commas = substring_index(line, ",", num_columns) != line
    return filter_data_lines(lines_df).filter(
        has_extra_commas & (size(split_cells(line)) > num_columns)
    )


def with_payload(publishable_df: DataFrame, layout: Layout) -> DataFrame:
    """Serialize each line to a flat JSON ``payload`` with a key for every layout column.

    A trimmed cell becomes a number if it parses as one and a string otherwise; a missing cell
    becomes null. The JSON is built manually because ``to_json`` would quote NaN and Infinity.
    """
    values = zip_with(
        "numbers",
        "cells",
        lambda number, cell: coalesce(
            number.cast("string"), to_json_string(trimmed(cell))
        ),
    )
    keys = lit([json.dumps(name, ensure_ascii=False) + ":" for name in layout.columns])
    members = zip_with(
        keys, values, lambda key, value: concat(key, coalesce(value, lit("null")))
    )
    payload = concat(lit("{"), concat_ws(",", members), lit("}")).cast("binary")
    return (
        _with_numbers(publishable_df)
        .withColumn("payload", payload)
        .drop("cells", "numbers")
    )
