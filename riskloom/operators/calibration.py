"""Isotonic calibration: turning each model's scores into probabilities that match observed rates.

A calibration map is a piecewise linear function with one row per segment: scores from ``low`` up
to ``high`` are interpolated between ``low_value`` and ``high_value``. A valid score is a ``prob``
in [0, 1].
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from riskloom.operators.lookups import MAX_BROADCAST_ROWS
from riskloom.operators.ranking import compute_quantile_edges, with_value_buckets

_BUCKETS_PER_MERGE = 128
_GRID_CELLS = 256


def _is_valid_score() -> Column:
    return col("prob").between(0, 1)


def _pool_adjacent_violators(table: pa.Table) -> pa.Table:
    """Merge adjacent pools of scores until their positive rates are strictly increasing (PAVA)."""
    table = table.sort_by("low")
    pools = []
    columns = (table[name].to_pylist() for name in ("rows", "positives"))
    for last, (row_count, positives) in enumerate(zip(*columns)):
        first = last
        while pools and pools[-1][3] * row_count >= positives * pools[-1][2]:
            first, _, prev_row_count, prev_positives = pools.pop()
            row_count = row_count + prev_row_count
            positives = positives + prev_positives
        pools.append((first, last, row_count, positives))
    first, last, row_count, positives = map(list, zip(*pools))
    merged = {
        "high": table["high"].take(last),
        "rows": row_count,
        "positives": positives,
    }
    return pa.table(
        {name: table[name].take(first) for name in table.column_names} | merged
    )


def fit_calibration(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a least-squares isotonic regression of the 0/1 ``label`` on ``prob`` for each group.

    Any merge required within a score bucket is also required globally, so buckets are pooled in
    parallel and only the few resulting pools are combined. The map is constant outside the range
    of observed scores.
    """
    valid_df = scores.filter(_is_valid_score() & col("label").isin(0, 1))
    edges = compute_quantile_edges(valid_df, "prob")
    score_counts = valid_df.groupBy(*group_cols, F.abs("prob").alias("low")).agg(
        count("*").alias("rows"), F.sum("label").alias("positives")
    )
    pools = with_value_buckets(score_counts, "low", edges).withColumn(
        "high", col("low")
    )
    num_buckets = len(edges) + 2
    while num_buckets:
        pools = pools.groupBy(*group_cols, "bucket").applyInArrow(
            _pool_adjacent_violators, pools.schema
        )
        pools = pools.withColumn("bucket", expr(f"bucket div {_BUCKETS_PER_MERGE}"))
        num_buckets //= _BUCKETS_PER_MERGE
    pools = pools.groupBy(*group_cols).applyInArrow(
        _pool_adjacent_violators, pools.schema
    )

    window = Window.partitionBy(*group_cols).orderBy("low")
    positive_rate = col("positives") / col("rows")
    adjacent_pools = pools.select(
        *group_cols,
        "high",
        positive_rate.alias("value"),
        when(row_number().over(window) > 1, col("low")).otherwise(0.0).alias("low"),
        lead("low").over(window).alias("next_low"),
        lead(positive_rate).over(window).alias("next_value"),
    )
    segments_sql = """stack(2,
        low, if(next_low IS NULL, double('inf'), high), value, value,
        high, next_low, value, next_value) AS (low, high, low_value, high_value)"""
    return adjacent_pools.selectExpr(*group_cols, segments_sql).filter("low < high")


def apply_calibration(
    scores: DataFrame, maps_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_prob``, which is null if ``prob`` is invalid or its group has no map.

    The range join is binned: each score is compared only with the segments in its grid cell, which
    also spreads a large group across tasks. ``maps_df`` is counted to decide whether to broadcast
    it, so pass a materialized table.
    """

    def to_grid_cell(score_col: str) -> Column:
        return floor(least(col(score_col), lit(1.0)) * _GRID_CELLS)

    segments = maps_df.withColumn(
        "cell", explode(sequence(to_grid_cell("low"), to_grid_cell("high")))
    )
    can_broadcast = segments.count() <= MAX_BROADCAST_ROWS
    join_conditions = [
        *(col(f"score.{name}") == col(f"map.{name}") for name in group_cols),
        when(_is_valid_score(), to_grid_cell("prob")) == col("map.cell"),
        expr("map.low <= prob AND prob < map.high"),
    ]
    interpolation_sql = "low_value + (high_value - low_value) * ((prob - map.low) / (map.high - map.low))"
    return (
        scores.alias("score")
        .join(
            segments.alias("map").hint("broadcast" if can_broadcast else "merge"),
            join_conditions,
            "left",
        )
        .selectExpr("score.*", f"{interpolation_sql} AS calibrated_prob")
    )
