"""Apply a model bundle to a batch or streaming DataFrame with a ``features`` vector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl

from riskloom.functions.metrics import meets_threshold
from riskloom.models.bundle import Bundle


def score(
    df: DataFrame,
    bundle: Bundle,
    feature_names: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Add the model's ``output``, the probability ``prob`` and the 0/1 class ``predicted``.

    Features must be unscaled and finite; pass ``feature_names`` if they differ from the bundle's.
    A model without probabilities yields a null ``prob`` and predicts from the sign of its margin.
    ``prefix`` is prepended to the new column names, so several bundles can score the same rows.
    """
    output = col(f"{prefix}output")
    prob = col(f"{prefix}prob")
    if bundle.model.has_probability:
        probability = bundle.model.link(output)
        is_positive = meets_threshold(prob, bundle.threshold)
    else:
        probability = lit(None).cast("double")
        is_positive = nanvl(output, lit(0.0)) > 0
    scaled_df = df.withColumn(
        "_scaled", bundle.scaler.transform("features", feature_names)
    )
    return (
        bundle.model.with_output(scaled_df, "_scaled", f"{prefix}output")
        .withColumn(f"{prefix}prob", probability)
        .withColumn(f"{prefix}predicted", is_positive.cast("int"))
        .drop("_scaled")
    )
