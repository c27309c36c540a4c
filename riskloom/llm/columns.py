"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    unhex,
)

from riskloom.functions.execution import evaluate_once


def sanitize_text(text_col: str) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def hash_join_key(value: Column) -> Column:
    """Hash a string of any length to a 16-byte join key. Null maps to a distinct, empty key."""
    return coalesce(unhex(sha2(value.cast("string"), 256).substr(1, 32)), lit(b""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    columns = {
        field: col(struct_col)[field] for field in df.schema[struct_col].dataType.names
    }
    return df.withColumns(columns).drop(struct_col)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add each field of a struct to ``df`` as a column, evaluating the struct once per row."""
    temp_col = unique_column_name(df, "fields")
    return _flatten_struct(df.withColumn(temp_col, evaluate_once(fields)), temp_col)


def unpack_columns(df: DataFrame, packed_col: str, fields: Column) -> DataFrame:
    """Select the fields of the structs ``packed_col`` and ``fields`` as top-level columns.

    Operators pack their input columns into a struct to avoid collisions with temporary columns.
    """
    temp_col = unique_column_name(df.select(f"{packed_col}.*"), "fields")
    return _flatten_struct(
        df.select(f"{packed_col}.*", fields.alias(temp_col)), temp_col
    )
