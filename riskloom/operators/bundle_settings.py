"""Serving settings read from saved bundles: feature order, scaler and threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    split,
    transform,
)

from riskloom.functions.csv_cells import parse_number, trimmed
from riskloom.functions.execution import let
from riskloom.functions.json_fields import as_number, as_string, parse_json_fields
from riskloom.functions.metrics import DEFAULT_THRESHOLD
from riskloom.functions.numeric import finite_or_null


def _parse_numeric_field(field: Column) -> Column:
    return finite_or_null(coalesce(as_number(field), parse_number(as_string(field))))


def resolve_defaults(bundles: DataFrame) -> DataFrame:
    """Add ``features`` and ``threshold`` to saved bundles, and fill null scaler arrays with defaults.

    Features are the trimmed, non-blank lines of ``feature_names``. The threshold is the finite
    number under the top-level ``threshold`` key of ``info``. It falls back to 0.5, so that a
    malformed report never prevents a model from being served.
    """
    feature_names = array_remove(
        transform(split("feature_names", r"[\r\n]"), trimmed), ""
    )
    saved_threshold = let(
        parse_json_fields(col("info"), ["threshold"])["threshold"], _parse_numeric_field
    )
    return bundles.withColumn("features", feature_names).withColumns(
        {
            "scaler_mean": expr(
                "coalesce(scaler_mean, array_repeat(0D, size(features)))"
            ),
            "scaler_scale": expr(
                "coalesce(scaler_scale, array_repeat(1D, size(features)))"
            ),
            "threshold": coalesce(saved_threshold, lit(DEFAULT_THRESHOLD)),
        }
    )


def get_feature_settings(bundles: DataFrame) -> DataFrame:
    """Return one row per bundle and feature, with the effective mean, scale and threshold."""
    return (
        resolve_defaults(bundles)
        .select("*", posexplode("features").alias("feature_no", "feature"))
        .selectExpr(
            "bundle_name",
            "feature_no",
            "feature",
            "scaler_mean[feature_no] AS mean",
            "coalesce(nullifzero(scaler_scale[feature_no]), 1D) AS scale",
            "threshold",
        )
    )
