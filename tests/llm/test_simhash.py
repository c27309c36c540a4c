"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from riskloom.llm.vantage_trees import find_neighbor_edges
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_df,
    physical_plan,
    make_prose,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(values, radius):
    values = np.array(values, np.uint64)
    return np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius).tolist()


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A b C d",
        "a b c d É",
        "x " * 70_000,
        make_prose(1, 70_000),
    ]
    actual = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn("print", simhash(col("text"))),
        "print",
    )
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize(
    "radius, sizes",
    [
        (4, {}),
        (4, {"max_shard_size": 150}),
        (4, {"max_shard_size": 150, "max_tree_size": 100}),
        (0, {"max_tree_size": 100}),
        (7, {}),
    ],
)
def test_vantage_tree_components_match_brute_force(spark, radius, sizes):
    rng = random.Random(0)
    values = {0, 2**64 - 1, 2**63}
    for _ in range(400):
        values.add(value := rng.getrandbits(64))
        for _ in range(5):
            flipped_bits = rng.sample(
                range(64), rng.choice([1, radius, radius, radius + 1])
            )
            values.add(value := value ^ sum(1 << bit for bit in flipped_bits))
    values = list(values | {value ^ rng.getrandbits(18) for _ in range(600)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()

    edges = find_neighbor_edges(
        make_df(spark, zip(signed), "fingerprint long"), radius, **sizes
    ).collect()
    reference_edges = [
        (signed[i], signed[j]) for i, j in find_pairs_within_radius(values, radius)
    ]
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, reference_edges)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(300, 600))]
    edges += [(2_000, n) for n in range(1_000, 2_000)] + [
        (-1, -1),
        (-2, -3),
        (-3, -2),
        (-2, -3),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, [*edges, (None, 5)], "a long, b long"))
    assert_rows_equal(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = make_prose(1, 3_000)
    other_text = make_prose(2)
    rows = [
        (5, text),
        (3, text.upper()),
        (4, f"{text} more"),
        (None, text),
        (3, other_text),
        (3, other_text),
    ]
    rows += [(8, None), (9, " "), (None, make_prose(3))]
    docs = make_df(spark, rows, "doc_id long, text string").withColumns(
        {name: lit(name) for name in ("key", "place", "fingerprint")}
    )
    expected = [(3, text.upper()), (3, other_text), (8, None), (None, make_prose(3))]
    result = drop_near_duplicates(docs)
    assert physical_plan(result).count("Exchange hashpartitioning") == 3
    assert_rows_equal(
        result, [(*row, "key", "place", "fingerprint") for row in expected]
    )
    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(doc_id, 3) for doc_id, _ in rows[:6]] + [(8, 8), (9, 8), (None, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_simhash_groups_query_matches_brute_force(spark, tables):
    docs = queries.read_corpus_table(spark, tables, "documents").collect()
    ids = [doc.doc_id for doc in docs]
    fingerprints = [reference_fingerprint(doc.text) for doc in docs]
    roots = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in find_pairs_within_radius(fingerprints, 4)]
    )
    assert_rows_equal(
        queries.simhash_groups(spark, tables),
        [
            (doc_id, f"{fingerprint:016x}", roots[doc_id])
            for doc_id, fingerprint in zip(ids, fingerprints)
        ],
    )
