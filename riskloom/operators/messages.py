"""Decoding the scorer's input messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    json_object_keys,
    map_keys,
    size,
    transform,
    when,
)

from riskloom.functions.execution import evaluate_once
from riskloom.functions.json_fields import (
    as_number,
    as_string,
    field_values,
    is_numeric_json,
    parse_json_fields,
    parse_json_map,
    parse_numeric_fields,
)
from riskloom.functions.vectors import elements, missing_count, zero_fill


def payload_text() -> Column:
    """Cast the payload to a string for the JSON parser, which replaces invalid bytes on read."""
    return col("payload").cast("string")


def sent_date() -> Column:
    """Return the date part of ``sent_at``."""
    return col("sent_at").cast("date").alias("sent_date")


def sent_before(day: date) -> Column:
    """Check that ``sent_at`` is before the start of ``day``, allowing predicate pushdown."""
    return expr(f"sent_at < TIMESTAMP_NTZ '{day.isoformat()}'")


def _parse_payloads(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``numbers``, and variant ``fields`` for the few payloads that miss the numeric fast path."""
    text = payload_text()
    numbers = when(col("is_plain"), field_values("plain", keys)).when(
        col("fields").isNotNull(), transform(field_values("fields", keys), as_number)
    )
    return (
        messages.withColumn("plain", parse_numeric_fields(text, keys))
        .withColumn("is_plain", is_numeric_json(text, col("plain")))
        .withColumn("fields", when(~col("is_plain"), parse_json_fields(text, keys)))
        .withColumn("numbers", evaluate_once(numbers))
        .drop("plain", "is_plain")
    )


def with_numbers(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``numbers``, an array with each key's numeric value or null.

    The array itself is null if the payload is not a JSON object.
    """
    return _parse_payloads(messages, keys).drop("fields")


def with_features(
    messages: DataFrame, feature_names: Sequence[str], label_key: str | None = None
) -> DataFrame:
    """Extract model inputs from each message, tolerating malformed payloads.

    ``features`` holds each feature's finite numeric value, or 0 if it has none. ``missing_count``
    counts the zero-filled values, and ``status`` is ``complete``, ``incomplete`` or ``malformed``.
    If ``label_key`` is given, ``label`` holds its value when that is 0 or 1, and null otherwise.
    """
    values = elements("numbers", len(feature_names))
    columns = {"features": zero_fill(values), "missing_count": missing_count(values)}
    keys = list(feature_names)
    if label_key is not None:
        columns["label"] = expr(
            f"CASE numbers[{len(keys)}] WHEN 0 THEN 0 WHEN 1 THEN 1 END"
        )
        keys.append(label_key)
    status_sql = """CASE
        WHEN numbers IS NULL THEN 'malformed'
        WHEN missing_count > 0 THEN 'incomplete'
        ELSE 'complete' END"""
    return (
        with_numbers(messages, keys)
        .withColumns(columns)
        .withColumn("status", expr(status_sql))
    )


def with_typed_values(messages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a published record's ``key_count`` and each key's value in ``numbers`` or ``texts``."""
    text = payload_text()
    # json_object_keys is faster but cannot parse NaN or Infinity, so fall back to a full parse.
    payload_keys = coalesce(json_object_keys(text), map_keys(parse_json_map(text)))
    string_values = transform(field_values("fields", keys), as_string)
    columns = {"key_count": size(payload_keys), "texts": string_values}
    return _parse_payloads(messages, keys).withColumns(columns).drop("fields")
