"""Tests for URL rules and host reputation scoring. All hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm import queries
from riskloom.llm.host_reputation import (
    _estimate_prior_strength,
    _beta_upper_bound,
    classify_urls,
)
from riskloom.llm.page_outcomes import page_outcomes
from riskloom.llm.urls import (
    COMPOUND_SUFFIXES,
    extract_domain_and_suffix,
    normalize_host,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_df, make_df, uses_python_workers

OUTCOMES_SCHEMA = "url string, good double"

URL_CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/1", "", "", None, "allow"),
    (
        "http://A.Example.COM/en/1?q=/x#y",
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?next=/en/", "example.com", "", None, "allow"),
    ("ftp://net/es/a://b", "net", "/es/a://b", "net/es/", "block"),
    ("http://É.net/fr/\n#", "É.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    ("http://a.org/" + "x" * 200_000, "a.org", "/" + "x" * 200_000, None, "allow"),
]


def test_longest_rule_takes_precedence_and_missing_labels_do_not_block(spark):
    rows = [(row[0], "mine", "old") for row in URL_CASES] * 2
    pages = make_df(spark, rows, "url string, site string, verdict string")
    classified_df = classify_urls(
        pages, make_df(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict", "site"),
        [(*row, "mine") for row in URL_CASES] * 2,
    )
    assert not uses_python_workers(classified_df)


def test_reputation_propagates_from_suffix_to_domain_to_host(spark):
    def make_outcomes(host, num_good, num_bad):
        return [(f"http://{host}/p", 1.0)] * num_good + [
            (f"http://{host}/p", 0.0)
        ] * num_bad

    outcomes = [
        (None, 1.0),
        ("http://odd.fine0.org/", None),
        ("http://odd.fine0.org/", np.nan),
    ]
    for i in range(6):
        for host in "abcd":
            outcomes += make_outcomes(f"{host}.fine{i}.org", 18, 2)
            outcomes += make_outcomes(f"{host}.cheap{i}.biz", 2, 18)
        outcomes += make_outcomes(f"h{i}.farm.org", 1, 19)
    outcomes += make_outcomes("unlucky.fine0.org", 0, 1) + make_outcomes(
        "hacked.fine1.org", 0, 300
    )
    expected = {
        "http://unlucky.fine0.org/": "allow",
        "http://hacked.fine1.org/": "block",
        "http://me@HACKED.fine1.org.:80/": "block",
        "http://new.fine1.org/": "allow",
        "http://new.farm.org/": "block",
        "http://new.unseen.org/": "allow",
        "http://new.unseen.biz/": "block",
        "http://odd.fine0.org/": "allow",
    }
    pages = make_df(spark, zip(expected), "url string")
    classified_df = classify_urls(pages, make_df(spark, outcomes, OUTCOMES_SCHEMA))
    assert dict(classified_df.select("url", "verdict").collect()) == expected


def test_prior_strength_is_recovered_from_beta_binomial_counts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4_000)
    good_counts = rng.binomial(sizes, rng.beta(14, 6, len(sizes)))
    rows = zip(
        np.arange(len(sizes)) % 40, sizes.astype(float), good_counts.astype(float)
    )
    counts_df = make_df(spark, rows, "domain long, n double, good double")
    assert _estimate_prior_strength(counts_df, ["domain"]) == pytest.approx(
        20, rel=0.15
    )


def test_upper_bound_approximates_beta_quantile(spark):
    params_df = make_df(
        spark, [(2.0, 8.0), (5.0, 5.0), (30.0, 60.0), (90.0, 3.0)], "a double, b double"
    )
    bound_col = _beta_upper_bound(col("a"), col("b"), 0.95)
    for a, b, upper_bound in params_df.select("a", "b", bound_col).collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert (samples < upper_bound).mean() == pytest.approx(0.95, abs=0.005)


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        ("a.shop.com:8080", "shop.com", "com"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
    ]
    hosts = make_df(spark, expected, "host string")
    parts = extract_domain_and_suffix(normalize_host(col("host")), COMPOUND_SUFFIXES)
    assert_rows_equal(hosts.select("host", *parts), expected)


def test_pages_inherit_labels_from_matching_documents(spark):
    docs = make_documents_df(
        spark, ["Hi\nFish & chips", *["Buy now or never"] * 2, "Rude", None]
    )
    label_rows = [(0, 1, 0), (1, 0, 0), (2, 1, None), (3, 1, 1), (4, 1, 0)]
    labels = make_df(spark, label_rows, "doc_id long, quality int, toxic int")
    html_bodies = [
        "<b>Hi</b><p>Fish &amp; chips",
        "<p>Buy now or never</p>",
        "<p>Rude",
        "<p>New",
        None,
    ]
    pages = make_df(spark, zip("abcde", html_bodies), "url string, html string")
    assert_rows_equal(
        page_outcomes(pages, docs, labels), [("a", 1.0), ("b", 0.5), ("c", 0.0)]
    )


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            make_df(spark, [], "url string"), make_df(spark, [], OUTCOMES_SCHEMA)
        ).collect()
        == []
    )


def test_url_verdicts_query_classifies_every_page(spark, small_tables):
    rows = queries.url_verdicts(spark, small_tables).collect()
    pages = queries.read_corpus_table(spark, small_tables, "pages").collect()
    assert sorted(row.page_id for row in rows) == sorted(page.page_id for page in pages)
    assert all(0 < row.reputation < row.upper_bound <= 1 for row in rows)
