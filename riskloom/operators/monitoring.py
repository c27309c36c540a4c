"""Monitoring aggregates for serving traffic. Duplicate and late messages are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    zeroifnull,
)

from riskloom.functions.metrics import confusion_counts, classification_metrics
from riskloom.functions.numeric import finite_or_null, is_finite
from riskloom.layout import Layout
from riskloom.models.bundle import Bundle
from riskloom.operators.messages import sent_date, with_features, with_numbers
from riskloom.operators.predictions import with_prediction
from riskloom.operators.ranking import get_top_n_per_group
from riskloom.operators.scaling import compute_feature_statistics
from riskloom.operators.scoring import score

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of percentile_approx is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def daily_metrics(messages: DataFrame, bundle: Bundle, layout: Layout) -> DataFrame:
    """Compute the bundle's daily confusion counts and metrics on labelled messages."""
    labelled_df = with_features(messages, bundle.features, layout.label).filter(
        "label IS NOT NULL"
    )
    return (
        score(labelled_df, bundle)
        .groupBy(sent_date())
        .agg(*confusion_counts(col("label"), col("predicted") == 1))
        .select("*", *classification_metrics())
    )


def site_quality(messages: DataFrame, layout: Layout) -> DataFrame:
    """Count each site's messages by status. Incomplete and malformed ones are scored zero-filled."""
    statuses = ("complete", "incomplete", "malformed")
    return (
        with_features(messages, layout.features)
        .groupBy("site_id")
        .agg(
            count("*").alias("message_count"),
            *(
                expr(f"count_if(status = '{status}') AS {status}_count")
                for status in statuses
            ),
            F.sum("missing_count").alias("filled_values"),
            expr("max(sent_at) FILTER (WHERE status != 'complete') AS last_bad_at"),
        )
    )


def message_statistics(messages: DataFrame, layout: Layout) -> DataFrame:
    """Compute scaler statistics from the values present in messages, without imputation."""
    statistics = compute_feature_statistics(
        with_numbers(messages, layout.features), "numbers", layout.features
    )
    return statistics.selectExpr("feature", "row_count AS value_count", "mean", "scale")


def hourly_predictions(predictions: DataFrame, layout: Layout) -> DataFrame:
    """Compute hourly volume, positive rate and mean probability for the prediction topic."""
    # Unlike date_trunc, this does not depend on the session time zone.
    hour_start_sql = (
        "CAST(date(sent_at) AS timestamp_ntz) + make_dt_interval(0, hour(sent_at))"
    )
    return (
        with_prediction(predictions, layout)
        .groupBy(expr(hour_start_sql).alias("hour_start"))
        .agg(
            count("*").alias("message_count"),
            count("predicted").alias("prediction_count"),
            expr("count_if(predicted = 1) AS positive_count"),
            expr(
                "try_divide(count_if(predicted = 1), count(predicted)) AS positive_share"
            ),
            avg("prob").alias("mean_prob"),
        )
    )


def compute_daily_drift(
    messages: DataFrame, train_df: DataFrame, layout: Layout
) -> DataFrame:
    """Compute the daily drift of each feature's zero-filled mean, in training standard deviations."""
    value = finite_or_null(get("numbers", "feature_no"))
    baseline = compute_feature_statistics(train_df, "features", layout.features).drop(
        "feature"
    )
    return (
        with_numbers(messages, layout.features)
        .select(sent_date(), "numbers")
        .withColumn(
            "feature_no", expr(f"explode(sequence(0, {len(layout.features) - 1}))")
        )
        .groupBy("sent_date", "feature_no")
        .agg(
            count("*").alias("message_count"),
            count_if(value.isNull()).alias("missing_count"),
            avg(zeroifnull(value)).alias("served_mean"),
        )
        # The baseline has one row per feature, so it is safe to broadcast.
        .join(broadcast(baseline), "feature_no", "left")
        .select(
            "sent_date",
            get(lit(list(layout.features)), "feature_no").alias("feature"),
            "message_count",
            "missing_count",
            "served_mean",
            expr("try_divide(served_mean - mean, scale) AS mean_shift"),
        )
    )


def compute_daily_quantiles(
    predictions: DataFrame, layout: Layout, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate daily quantiles of the served probabilities with a mergeable sketch."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        with_numbers(predictions, [layout.probability_key])
        .select(sent_date(), col("numbers")[0].alias("prob"))
        .filter(is_finite(col("prob")))
        .groupBy("sent_date")
        .agg(
            count("*").alias("score_count"),
            percentile_approx("prob", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
        )
        .select("*", posexplode("quantiles").alias("place", "prob"))
        .withColumn("pct", get(lit(list(percentiles)), "place"))
        .select("sent_date", "pct", "score_count", "prob")
    )


def get_top_risk_messages(
    messages: DataFrame, bundle: Bundle, n: int = 10
) -> DataFrame:
    """Return each site's top ``n`` distinct messages by probability, breaking ties by lowest ID."""
    scored_df = score(with_features(messages, bundle.features), bundle)
    candidates = scored_df.select("site_id", "message_id", "prob", "predicted")
    return get_top_n_per_group(
        candidates, ["site_id"], [desc("prob"), "message_id"], n, "risk_rank"
    )
