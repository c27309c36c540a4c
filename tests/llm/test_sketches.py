"""Tests for scaled MinHash (FracMinHash) sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import array, col, explode, lit

from riskloom.llm import sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df,
    make_prose,
    uses_python_workers,
)


def shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compute_similarities(spark, pairs, fraction=sketches.SAMPLE_FRACTION):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    df = make_df(spark, rows, "doc_id long, a string, b string")
    for column in "ab":
        df = sketches.with_sketches(df, column, column, fraction)
    a, b = col("a"), col("b")
    similarities = array(
        sketches.estimate_containment(a, b, fraction),
        sketches.estimate_jaccard_similarity(a, b, fraction),
    )
    return collect_by_doc_id(
        df.select("doc_id", similarities.alias("likeness")), "likeness"
    )


@pytest.mark.parametrize(
    "fraction, error", [(1.0, 1e-12), (sketches.SAMPLE_FRACTION, 0.06)]
)
def test_estimates_approximate_exact_containment_and_jaccard(spark, fraction, error):
    short = make_prose(1, 3_000)
    long = make_prose(2, 200_000)
    pairs = [
        (short, f"{long} {short}"),
        (short, f"{short[:9_000]} {make_prose(3, 900)}"),
        (short, long),
    ]
    for (a, b), actual in zip(pairs, compute_similarities(spark, pairs, fraction)):
        a, b = shingles(a), shingles(b)
        assert actual == pytest.approx(
            [len(a & b) / len(a), len(a & b) / len(a | b)], abs=error
        )


def test_empty_sketches_match_only_other_empty_sketches(spark):
    pairs = [
        (None, " "),
        ("", make_prose(1)),
        (make_prose(1), None),
        (make_prose(1), make_prose(1).upper()),
    ]
    assert compute_similarities(spark, pairs) == [
        [1.0, 1.0],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 1.0],
    ]


def test_short_texts_match_only_their_duplicates(spark):
    texts = [f"note number {number}" for number in range(40)]
    assert compute_similarities(spark, zip(texts, texts[1:])) == [[0.0, 0.0]] * 39
    assert compute_similarities(spark, zip(texts, texts)) == [[1.0, 1.0]] * 40


def test_short_texts_are_compared_over_hash_range_covered_by_both_sketches(spark):
    assert compute_similarities(spark, [("a b c d e f g h", "a b c d e f g x")]) == [
        [3 / 4, 3 / 5]
    ]
    excerpt_pairs = [
        (make_prose(seed, 50), f"{make_prose(0, 3_000)} {make_prose(seed, 50)}")
        for seed in range(1, 20)
    ]
    assert [
        containment for containment, _ in compute_similarities(spark, excerpt_pairs)
    ] == [1.0] * 19


def test_sketch_keeps_every_hash_below_threshold(spark):
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, make_prose(1, 5_000), make_prose(1, 5_000)]
    )
    docs = docs.withColumn("sketch", lit("old"))
    full_sketches = collect_by_doc_id(
        sketches.with_sketches(docs, fraction=1), "sketch"
    )
    scaled_df = sketches.with_sketches(docs).withColumn(
        "hex", sketches.sketch_to_hex(col("sketch"))
    )
    expected = [
        hashes[: max(sum(value < 2**60 for value in hashes), 8)]
        for hashes in full_sketches
    ]
    assert (
        collect_by_doc_id(scaled_df, "sketch") == expected
        and expected[-1] == expected[-2]
    )
    assert collect_by_doc_id(scaled_df, "hex") == [
        "".join(f"{value:016x}" for value in sketch) for sketch in expected
    ]
    assert [len(hashes) for hashes in full_sketches[:5]] == [0, 0, 0, 0, 1]
    assert not uses_python_workers(scaled_df)


def test_merged_sketches_equal_full_text_sketch(spark):
    words = make_prose(1, 2_000).split()
    texts = [" ".join(chunk) for chunk in (words[:1_004], words[1_000:], words)]
    docs = sketches.with_sketches(make_documents_df(spark, texts))
    first, second, expected = collect_by_doc_id(docs, "sketch")
    assert (
        docs.select(sketches.merge_sketches(lit(first), lit(second))).first()[0]
        == expected
    )
    chunks_df = docs.filter("doc_id < 2").withColumn("book", lit(None))
    assert (
        sorted(
            row.hash
            for row in sketches.merge_sketches_by_key(chunks_df, ["book"]).collect()
        )
        == expected
    )


def test_merge_keeps_hashes_above_threshold_only_to_reach_minimum_size(spark):
    low = list(range(10))
    high = list(range(2**61, 2**61 + 10))
    pairs = [
        (0, high[5:], high[:6]),
        (1, high[:3], low),
        (2, low[:6], high[:8]),
        (3, [], high[:1]),
    ]
    expected = [high[:8], low, low[:6] + high[:2], high[:1]]
    df = make_df(spark, pairs, "doc_id long, a array<long>, b array<long>")
    merged_df = df.withColumn("sketch", sketches.merge_sketches(col("a"), col("b")))
    assert collect_by_doc_id(merged_df, "sketch") == expected
    exploded_df = df.select("doc_id", explode(array("a", "b")).alias("sketch"))
    grouped = sorted(sketches.merge_sketches_by_key(exploded_df, ["doc_id"]).collect())
    assert grouped == [
        (doc_id, value) for doc_id, hashes in enumerate(expected) for value in hashes
    ]


def test_empty_input_returns_no_sketches(spark):
    assert sketches.with_sketches(make_documents_df(spark, [])).collect() == []
