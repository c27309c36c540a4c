"""Lookup joins that handle skewed and high-cardinality join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from riskloom.storage import checkpoint

MAX_BROADCAST_ROWS = 500_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_limit: int = MAX_BROADCAST_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a narrow lookup table with one row per key, avoiding skew from hot keys.

    A lookup of at most ``broadcast_limit`` rows is broadcast in full. Otherwise, only its rows for
    the most frequent keys in ``df`` (at most ``broadcast_limit``) are broadcast. The remaining
    keys are rare enough for a sort-merge join.
    """
    join_keys = list(join_keys)
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= broadcast_limit:
        return df.join(broadcast(lookup_df), join_keys, how)

    key_counts = checkpoint(df.groupBy(*join_keys).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = broadcast(
        key_counts.filter(col("count") > total_rows / broadcast_limit).select(
            *join_keys
        )
    )
    hot_lookup_df = broadcast(lookup_df.join(hot_keys, join_keys, "left_semi"))
    hot_df = df.join(hot_keys, join_keys, "left_semi").join(
        hot_lookup_df, join_keys, how
    )
    cold_df = df.join(hot_keys, join_keys, "left_anti").join(
        lookup_df.hint("merge"), join_keys, how
    )
    return hot_df.unionByName(cold_df)
