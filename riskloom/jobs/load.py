"""Load labelled CSV into typed tables and export tables back to CSV."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.vectors import vector_to_select_exprs
from riskloom.layout import HEALTH, Layout
from riskloom.operators.records import (
    find_header_mismatches,
    get_invalid_lines,
    parse_valid_records,
)
from riskloom.session import repartition_if_small
from riskloom.sources.csv_files import write_numeric_csv
from riskloom.sources.tables import write_table


class InvalidLinesError(ValueError):
    """Raised when a strict load encounters invalid lines."""


def _validate_headers(lines: DataFrame, layout: Layout) -> None:
    mismatches_df = (
        find_header_mismatches(lines, layout).filter("NOT header_ok").drop("header_ok")
    )
    if (first_mismatch := mismatches_df.orderBy("file_id").first()) is None:
        return
    file_name = f"file {first_mismatch.file_id}"
    if "file_path" in lines.columns:
        file_name = (
            lines.filter(col("file_id") == first_mismatch.file_id).first().file_path
        )
    raise InvalidLinesError(
        f"The header of {file_name} is not the expected one: {first_mismatch.asDict()}"
    )


def quarantine_lines(
    lines: DataFrame, path: str, strict: bool = False, layout: Layout = HEALTH
) -> DataFrame:
    """Write invalid lines to a quarantine table and return it.

    In ``strict`` mode, raise on any invalid line. Headers must also match the layout exactly,
    since cells are mapped to columns by position.
    """
    invalid_df = write_table(
        get_invalid_lines(repartition_if_small(lines), layout), path
    )
    if strict:
        _validate_headers(lines, layout)
    first_invalid = (
        invalid_df.orderBy("line_id").drop("line").first() if strict else None
    )
    if first_invalid is not None:
        raise InvalidLinesError(
            f"Invalid lines are listed in {path}; the first: {first_invalid.asDict()}"
        )
    return invalid_df


def load_labelled(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
    layout: Layout = HEALTH,
) -> DataFrame:
    """Write valid lines to a typed table and return it, quarantining invalid lines.

    If strict validation fails, any existing table is left unchanged.
    """
    quarantine_lines(lines, quarantine_path, strict, layout)
    columns = [
        "line_id",
        "bigint(label) AS label",
        *vector_to_select_exprs("features", layout.features),
    ]
    return write_table(
        parse_valid_records(repartition_if_small(lines), layout).selectExpr(*columns),
        table_path,
    )


def export_labelled(df: DataFrame, path: str, layout: Layout = HEALTH) -> None:
    """Export ``label`` and ``features`` in the training CSV format, overwriting ``path``."""
    columns = ["double(label)", *vector_to_select_exprs("features", layout.features)]
    write_numeric_csv(df.selectExpr(*columns), path, layout.columns)
