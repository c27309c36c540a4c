"""Serializing and parsing prediction messages. Parsing tolerates malformed payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    make_valid_utf8,
    to_json,
    when,
)

from riskloom.functions.execution import evaluate_once
from riskloom.functions.json_fields import has_value, parse_json_fields
from riskloom.functions.numeric import is_finite
from riskloom.functions.vectors import elements, quote_identifier
from riskloom.layout import Layout
from riskloom.operators.messages import payload_text, with_numbers


def build_prediction_payload(feature_names: Sequence[str], layout: Layout) -> Column:
    """Serialize a scored row's unscaled features, probability (if any) and class to JSON."""
    values = [*elements("features", len(feature_names)), "prob", "double(predicted)"]
    keys = [*feature_names, layout.probability_key, layout.class_key]
    fields_sql = ", ".join(
        f"{value} AS {quote_identifier(key)}" for value, key in zip(values, keys)
    )
    return to_json(expr(f"struct({fields_sql})"), {"ignoreNullFields": "true"}).cast(
        "binary"
    )


def _class_name(predicted: Column, layout: Layout) -> Column:
    return when(predicted == 1, layout.positive_name).otherwise(layout.negative_name)


def display_columns(layout: Layout) -> list[Column]:
    """Return display columns for a scored row: class, class name and probability to four decimals."""
    return [
        col("predicted").alias("pred"),
        _class_name(col("predicted"), layout).alias("label"),
        F.round("prob", 4).alias("prob"),
    ]


def with_prediction(messages: DataFrame, layout: Layout) -> DataFrame:
    """Add each message's ``kind`` and, for predictions, ``prob`` and the class ``predicted``.

    The class is read from the layout's class key, falling back to the legacy key only if that key
    is absent, and is truncated toward zero. ``kind`` is ``no_prediction`` for a JSON object without
    a class, ``prediction`` for a finite class with a finite or missing probability, and ``raw``
    otherwise.
    """
    keys = [layout.class_key, layout.legacy_class_key, layout.probability_key]
    is_object = col("numbers").isNotNull()
    class_number, legacy_number, prob = (col("numbers")[i] for i in range(len(keys)))
    class_field, legacy_field, prob_field = map(col("fields").getField, keys)
    # Absent, null and mistyped fields only need to be distinguished when a number is missing.
    needs_full_parse = is_object & (class_number.isNull() | prob.isNull())

    has_class = class_number.isNotNull() | has_value(
        coalesce(class_field, legacy_field)
    )
    has_prob = prob.isNotNull() | has_value(prob_field)
    resolved_class = coalesce(class_number, when(class_field.isNull(), legacy_number))
    kind = (
        when(is_object & ~has_class, "no_prediction")
        .when(is_finite(resolved_class) & (is_finite(prob) | ~has_prob), "prediction")
        .otherwise("raw")
    )
    is_prediction = col("kind") == "prediction"
    return (
        with_numbers(messages, keys)
        .withColumn(
            "fields",
            evaluate_once(
                when(needs_full_parse, parse_json_fields(payload_text(), keys))
            ),
        )
        .withColumn("kind", kind)
        .withColumn("prob", when(is_prediction, prob))
        .withColumn(
            "predicted", when(is_prediction, resolved_class - resolved_class % 1)
        )
        .drop("numbers", "fields")
    )


def format_prediction_line(layout: Layout) -> Column:
    """Format a ``with_prediction`` row as one line, using the payload text for non-predictions."""
    predicted = col("predicted")
    prob = col("prob")
    line = concat_ws(
        " | ",
        format_string(
            "prediction=%.0f (%s)", predicted, _class_name(predicted, layout)
        ),
        when(prob.isNotNull(), format_string("prob=%.4f", prob)),
    )
    return when(col("kind") == "prediction", line).otherwise(
        make_valid_utf8(payload_text())
    )
