"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from riskloom.llm import queries
from riskloom.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_df, uses_python_workers

DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_quantile(probability, rate):
    cdf, count = math.exp(-rate), 0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def make_skewed_df(spark, partitions=3):
    sources = ["web"] * 18_000 + ["books"] * 1_900 + ["code"] * 100
    return make_df(
        spark,
        [(n, "text", name) for n, name in enumerate(sources)],
        DOCS_SCHEMA,
        partitions,
    )


def test_poisson_quantile_is_exact_for_small_and_large_rates(spark):
    rates = (0.0, 1e-6, 0.3, 1.0, 7.5, 90.0, 5_000.0)
    probabilities = (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7)
    cases = [(probability, rate) for probability in probabilities for rate in rates]
    df = make_df(spark, cases, "share double, rate double")
    actual = df.withColumn("count", poisson_quantile(col("share"), col("rate")))
    assert_rows_equal(actual, [(*case, reference_quantile(*case)) for case in cases])


def test_mix_matches_target_weights_throughout_shuffle_order(spark):
    docs = make_skewed_df(spark)
    mixed = mix_sources(
        docs,
        compute_sampling_rates(docs, {"web": 5, "books": 3, "code": 2, "absent": 9}),
    )
    rows = mixed.collect()
    assert len(rows) == pytest.approx(20_000, rel=0.03)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    for chunk in (rows[:5_000], rows[-5_000:]):
        proportions = {
            name: n / len(chunk)
            for name, n in Counter(row.source for row in chunk).items()
        }
        assert proportions == pytest.approx(
            {"web": 0.5, "books": 0.3, "code": 0.2}, abs=0.03
        )
    unsampled_fraction = (
        1 - len({row.doc_id for row in rows if row.source == "web"}) / 18_000
    )
    assert unsampled_fraction == pytest.approx(math.exp(-10_000 / 18_000), abs=0.02)
    assert not uses_python_workers(mixed)


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_order(partitions, seed):
        docs = make_skewed_df(spark, partitions)
        mixed = mix_sources(docs, compute_sampling_rates(docs, epochs=0.1), seed)
        return [(row.doc_id, row["copy"]) for row in mixed.collect()]

    assert collect_order(1, 0) == collect_order(7, 0) != collect_order(7, 1)


def test_sampling_rates_for_null_empty_and_unlisted_sources(spark):
    rows = [(0, "x" * 90, "a"), (1, "x" * 10, None), (2, None, "b"), (3, "", "b")]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    sqrt_weighted_rates = [
        ("a", 90, 0.75, 75 / 90),
        (None, 10, 0.25, 2.5),
        ("b", 0, 0.0, 0.0),
    ]
    assert_rows_equal(compute_sampling_rates(docs), sqrt_weighted_rates)
    assert_rows_equal(
        compute_sampling_rates(docs, {"a": 1, "b": 1}).select("rate"),
        [(100 / 90,), (0.0,), (0.0,)],
    )
    assert mix_sources(docs, compute_sampling_rates(docs, {})).isEmpty()


def test_edge_case_rows_are_replicated_intact(spark):
    rows = [
        (None, "x" * 300_000, None),
        (1, None, None),
        (2, "twice", None),
        (2, "twice", None),
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA).withColumns(
        {"ticket": lit("mine"), "copy": lit("old")}
    )
    mixed = mix_sources(docs, compute_sampling_rates(docs, epochs=20)).collect()
    assert {tuple(row[:4]) for row in mixed} == {(*row, "mine") for row in rows}
    assert set(Counter(row["copy"] for row in mixed if row.doc_id == 2).values()) == {2}


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, [], DOCS_SCHEMA)
    assert mix_sources(docs, compute_sampling_rates(docs)).collect() == []


def test_source_mix_query_leaves_documents_unchanged(spark, tables):
    docs = queries.read_corpus_table(spark, tables, "documents")
    mixed = queries.source_mix(spark, tables)
    assert mixed.select(docs.columns).subtract(docs).isEmpty()
    assert mixed.count() == pytest.approx(docs.count(), rel=0.15)
