"""Running totals within groups of any size.

A plain window sends each group to one task. Here each group is split into ordered buckets: each
bucket is summed by its own task, and a window over the bucket totals supplies its starting offset.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    first,
    lit,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from riskloom.storage import checkpoint

MAX_BUCKETS = 20_000
MAX_TOP_K = 1_000


def _get_bucket_count(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        4 * max(shuffle_partitions, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )


def compute_quantile_edges(df: DataFrame, value_col: str) -> list[float]:
    """Return edges that split a double column into roughly equal-sized buckets, barring ties."""
    num_buckets = _get_bucket_count(df)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return df.approxQuantile(value_col, probabilities, 0.25 / num_buckets)


def with_value_buckets(
    df: DataFrame, value_col: str, edges: Sequence[float]
) -> DataFrame:
    """Add a ``bucket`` index ordered by a double column. NaN goes in a separate, final bucket."""
    splits = sorted({-math.inf, 0.0, *edges, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="bucket", handleInvalid="keep"
    )
    return bucketizer.transform(df).withColumn("bucket", col("bucket").cast("int"))


def with_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``bucket`` index by range partitioning on ``order_by``.

    Range bounds are sampled, so the result is checkpointed to keep them stable when it is reused.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("bucket", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's sum over preceding (``<name>_before``) and all (``<name>_total``) group rows.

    ``df`` must have a ``bucket`` column that is non-decreasing along ``order_by``; it is dropped.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_buckets = (
        Window.partitionBy(*group_cols).orderBy("bucket").rowsBetween(*preceding_frame)
    )
    all_buckets = preceding_buckets.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_bucket = (
        Window.partitionBy("bucket", *group_cols)
        .orderBy("_is_row", *order_by)
        .rowsBetween(*preceding_frame)
    )

    measures_df = df.withColumns(
        {f"{name}_before": measure for name, measure in measures.items()}
    )
    sums = {name: F.sum(f"{name}_before") for name in measures}
    # Start each bucket with an offset row holding the preceding buckets' totals to avoid a join.
    offsets_df = (
        measures_df.groupBy(*group_cols, "bucket")
        .agg(*(total.alias(f"{name}_before") for name, total in sums.items()))
        .withColumns(
            {
                f"{name}_before": total.over(preceding_buckets)
                for name, total in sums.items()
            }
            | {f"{name}_total": total.over(all_buckets) for name, total in sums.items()}
        )
    )
    return (
        measures_df.withColumn("_is_row", lit(True))
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                f"{name}_before": zeroifnull(total.over(within_bucket))
                for name, total in sums.items()
            }
            | {
                f"{name}_total": first(f"{name}_total").over(within_bucket)
                for name in measures
            }
        )
        .filter("_is_row")
        .drop("bucket", "_is_row")
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` distinct rows of each group, ranked from 1 in ``rank_col``.

    ``order_by`` must break ties between distinct rows. Only each input partition's top rows are
    shuffled, so neither a large group nor a heavily duplicated row overloads a single task.
    """
    partition_window = Window.partitionBy(*group_cols, "_partition").orderBy(*order_by)
    group_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (
        df.withColumn("_partition", spark_partition_id())
        .withColumn(rank_col, dense_rank().over(partition_window))
        .filter(col(rank_col) <= n)
        .drop("_partition", rank_col)
        .distinct()
        .withColumn(rank_col, row_number().over(group_window))
        .filter(col(rank_col) <= n)
    )


def get_first_n_by_key(df: DataFrame, key: str, n: int, rank_col: str) -> DataFrame:
    """Return the ``n`` rows with the lowest ``key``, ranked from 1 in ``rank_col``.

    A small ``n`` uses a single-pass top-k. If ``n`` is too large for one task, rows are ranked in
    buckets instead.
    """
    if n <= MAX_TOP_K:
        top_df = df.orderBy(key).limit(n)
        return top_df.withColumn(rank_col, row_number().over(Window.orderBy(key)))
    ranked_df = with_running_totals(
        with_range_buckets(df, [key]), [], [key], {"rows": lit(1)}
    )
    return ranked_df.filter(col("rows_before") < n).select(
        *df.columns, expr("int(rows_before + 1)").alias(rank_col)
    )
