"""Assemble ``features`` vectors from tables with one column per answer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.vectors import (
    all_finite,
    quote_identifier,
    build_vector,
    zero_fill,
)
from riskloom.layout import Layout


def _as_doubles(feature_names: Sequence[str]) -> list[str]:
    return [f"double({quote_identifier(name.lower())})" for name in feature_names]


def select_valid_rows(responses_df: DataFrame, key: str, layout: Layout) -> DataFrame:
    """Select the key, ``label`` and ``features`` of rows labelled 0 or 1 with all features finite."""
    label = col(quote_identifier(layout.label.lower()))
    feature_exprs = _as_doubles(layout.features)
    return responses_df.filter(label.isin(0, 1) & all_finite(feature_exprs)).select(
        key,
        (label == 1).cast("int").alias("label"),
        build_vector(feature_exprs).alias("features"),
    )


def with_filled_features(
    responses_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add ``features`` with null, NaN and infinity replaced by 0, as at serving time."""
    return responses_df.withColumn("features", zero_fill(_as_doubles(feature_names)))
