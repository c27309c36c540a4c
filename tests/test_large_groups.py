"""Tests for the operators that spread large, skewed groups across multiple tasks."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.operators import ranking
from riskloom.operators.lookups import join_lookup
from tests.compare import assert_rows_equal
from tests.samples import physical_plan


def test_running_totals_match_sequential_sums_per_group(spark):
    rng = random.Random(1)
    group_sizes = {"hot": 2000, "cold": 3, None: 40}
    values_by_group = {
        name: sorted(rng.sample(range(10**6), size))
        for name, size in group_sizes.items()
    }
    rows = [
        (name, value) for name, values in values_by_group.items() for value in values
    ]
    bucketed_df = ranking.with_range_buckets(
        spark.createDataFrame(rows, "g string, v long"), ["v"]
    )
    expected = [
        (name, value, sum(values), prefix_sum)
        for name, values in values_by_group.items()
        for value, prefix_sum in zip(values, accumulate(values, initial=0))
    ]
    totals_df = ranking.with_running_totals(
        bucketed_df, ["g"], ["v"], {"sum": col("v")}
    )
    assert_rows_equal(totals_df.select("g", "v", "sum_total", "sum_before"), expected)


def test_buckets_stay_balanced_for_narrow_value_range(spark):
    df = spark.range(50_000).selectExpr("0.3D + id * 1e-13 AS value")
    bucketed_df = ranking.with_value_buckets(
        df, "value", ranking.compute_quantile_edges(df, "value")
    )
    assert (
        bucketed_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        < 50_000 / 16
    )


def test_top_n_per_group_deduplicates_and_prunes_before_shuffle(spark):
    df = spark.range(0, 3000, 1, 6).selectExpr(
        "nullif(id % 2, 0) AS g", "least(id, 2000) AS v"
    )
    top_df = ranking.get_top_n_per_group(df, ["g"], [desc("v")], 2, "rank")
    assert_rows_equal(
        top_df, [(None, 2000, 1), (None, 1998, 2), (1, 2000, 1), (1, 1999, 2)]
    )
    assert "dense_rank(v#" in physical_plan(top_df) and ", 2, Partial" in physical_plan(
        top_df
    )


@pytest.mark.parametrize("count", [3, ranking.MAX_TOP_K + 500, 10**6])
def test_first_n_by_key_with_top_k_and_bucketed_strategies(spark, count):
    df = spark.range(4000).selectExpr("8000 - 2 * id AS id")
    expected = [(2 * rank, rank) for rank in range(1, min(count, 4000) + 1)]
    assert_rows_equal(ranking.get_first_n_by_key(df, "id", count, "rank"), expected)


@pytest.mark.parametrize(("limit", "shuffles"), [(1000, False), (10, True)])
def test_lookup_join_returns_same_rows_above_and_below_broadcast_limit(
    spark, limit, shuffles
):
    df = spark.range(900).selectExpr("id", "greatest(id - 300, 0) AS key")
    lookup_df = spark.range(599).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(df, lookup_df, ["key"], limit)
    assert_rows_equal(
        joined_df, [(max(n - 300, 0), n, -max(n - 300, 0)) for n in range(899)]
    )
    assert ("SortMergeJoin" in physical_plan(joined_df)) == shuffles
    left_joined_df = join_lookup(
        df, lookup_df.filter("key != 0"), ["key"], limit, how="left"
    )
    assert (
        left_joined_df.count() == 900
        and left_joined_df.filter("value IS NULL").count() == 302
    )
