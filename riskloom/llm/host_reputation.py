"""URL filtering by host reputation, learned from labelled pages.

This is a hierarchical beta-binomial model: a host's share of good pages has a beta prior centred
on its registered domain's share, a domain's on its suffix's, and a suffix's on the whole crawl's.
The prior strength at each level is estimated from the variance between sibling groups.
Only DataFrame functions are used, and only a few sums per level are collected to the driver.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from riskloom.llm.columns import hash_join_key, unpack_columns
from riskloom.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_domain_and_suffix,
    normalize_host,
    extract_host,
    match_longest_rule,
    extract_path,
)
from riskloom.operators.lookups import join_lookup
from riskloom.storage import checkpoint

# Each level is keyed by its own column and all the columns after it.
_HIERARCHY_LEVELS = ("host", "domain", "suffix", "crawl")

# Prior strength in pages: the fallback when no siblings can be compared, and bounds on estimates.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 1.0
MAX_STRENGTH = 200.0


def _estimate_prior_strength(groups: DataFrame, parent_cols: Sequence[str]) -> float:
    """Estimate alpha + beta from the overdispersion of sibling groups by the method of moments.

    Uses Kleinman's (1973) weights, which saturate so that one very large host cannot dominate.
    """
    n = col("n")
    group_share = col("good") / col("n")
    weight = n / (n + DEFAULT_STRENGTH)
    total_weight = F.sum(weight)
    mean_share = F.sum(weight * group_share) / total_weight
    sum_sq = F.sum(weight * group_share**2) - total_weight * mean_share**2
    binomial_sum_sq = (
        mean_share
        * (1 - mean_share)
        * (F.sum(weight / n) - F.sum(weight**2 / n) / total_weight)
    )
    max_sum_sq = (
        mean_share * (1 - mean_share) * (total_weight - F.sum(weight**2) / total_weight)
    )
    siblings = groups.filter(n > 0).groupBy(*parent_cols)
    dispersion = siblings.agg(
        (sum_sq - binomial_sum_sq).alias("excess"),
        (max_sum_sq - binomial_sum_sq).alias("room"),
    )
    excess, max_excess = dispersion.agg(F.sum("excess"), F.sum("room")).first()
    if max_excess is None or max_excess < 1e-9:
        return DEFAULT_STRENGTH
    return (
        min(max(max_excess / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _with_priors(groups: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add the beta prior (``prior_good``, ``prior_n``) of each group at the first level."""
    parent_cols = levels[1:]
    if not parent_cols:
        return groups.withColumns({"prior_good": lit(1.0), "prior_n": lit(2.0)})
    groups = checkpoint(groups)
    strength = _estimate_prior_strength(groups, parent_cols)
    # Cap the effective sample size that each group contributes to its parent at strength + 1.
    weight = (strength + 1) / (strength + col("n"))
    weighted_sums = (F.sum(weight * col(name)).alias(name) for name in ("n", "good"))
    parent_key = hash_join_key(concat_ws(" ", *parent_cols)).alias("family")
    parents = _with_priors(
        groups.groupBy(*parent_cols).agg(*weighted_sums), parent_cols
    ).select(
        parent_key,
        expr("good + prior_good AS family_good"),
        expr("n + prior_n AS family_n"),
    )
    # Exclude a group's own pages from its prior to avoid double counting.
    prior_mean = (col("family_good") - weight * col("good")) / (
        col("family_n") - weight * col("n")
    )
    return join_lookup(groups.select("*", parent_key), parents, ["family"]).select(
        *groups.columns,
        (strength * prior_mean).alias("prior_good"),
        lit(strength).alias("prior_n"),
    )


def _beta_upper_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Compute an upper beta quantile using Paulson's cube-root approximation (1942).

    If a shape parameter is too small for the approximation, the bound errs on the high side.
    """
    z = NormalDist().inv_cdf(confidence)
    alpha = greatest(alpha, lit(0.5))
    c, d = 1 / (9 * alpha), 1 / (9 * beta)
    divisor = (1 - d) ** 2 - z * z * d
    root = ((1 - c) * (1 - d) + z * sqrt(d * (1 - c) ** 2 + c * divisor)) / divisor
    return when(
        (beta > 0.5) & (divisor > 0), 1 - beta / (alpha * root**3 + beta)
    ).otherwise(1.0)


def compute_host_reputations(
    labels: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return (host, domain, suffix, n_labelled, reputation, upper_bound) per host in ``labels``.

    ``labels`` has a ``url`` and a ``good`` score from 0 to 1. Null or out-of-range scores count as
    unlabelled, and a host with no labels falls back to its prior. Duplicate rows are each counted.
    ``reputation`` is the posterior mean of the host's share of good pages, and that share is below
    ``upper_bound`` with probability ``confidence``.
    """
    label = col("good").cast("double")
    label = when(label.between(0, 1), label)
    domain, suffix = extract_domain_and_suffix(col("host"), compound_suffixes)
    host_counts = (
        labels.groupBy(normalize_host(extract_host(col("url"))).alias("host"))
        .agg(
            count(label).cast("double").alias("n"),
            zeroifnull(F.sum(label)).alias("good"),
        )
        .withColumns({"domain": domain, "suffix": suffix, "crawl": lit("")})
    )
    alpha = col("good") + col("prior_good")
    n = col("n") + col("prior_n")
    return _with_priors(host_counts, _HIERARCHY_LEVELS).select(
        *_HIERARCHY_LEVELS[:-1],
        col("n").cast("long").alias("n_labelled"),
        (alpha / n).alias("reputation"),
        _beta_upper_bound(alpha, n - alpha, confidence).alias("upper_bound"),
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``upper_bound``.

    The longest matching rule sets the verdict. If none matches, a page is blocked only when the
    upper bound of its host's reputation is below ``min_good_share``, so missing labels alone never
    block a page. A null URL, or one without "://", has an empty host and path, and the empty host
    is scored like any other. Duplicate rows are preserved. See ``compute_host_reputations`` for
    the schema of ``labels``.
    """
    unlabelled = pages.select(col(url_col).cast("string"), lit(None).cast("double"))
    labelled = labels.select(col("url").cast("string"), col("good").cast("double"))
    reputations = compute_host_reputations(
        labelled.union(unlabelled), confidence, compound_suffixes
    ).select(hash_join_key(col("host")).alias("site"), "reputation", "upper_bound")
    parsed = pages.select(
        struct("*").alias("page"),
        extract_host(col(url_col)).alias("host"),
        extract_path(col(url_col)).alias("path"),
    ).withColumns(
        {
            "site": hash_join_key(normalize_host(col("host"))),
            "fit": match_longest_rule(col("host"), col("path"), rules),
        }
    )
    reputation_verdict = when(col("upper_bound") < min_good_share, "block").otherwise(
        "allow"
    )
    verdict = coalesce("fit.verdict", reputation_verdict).alias("verdict")
    output_fields = struct(
        "host", "path", "fit.rule", verdict, "reputation", "upper_bound"
    )
    return unpack_columns(
        join_lookup(parsed, reputations, ["site"]), "page", output_fields
    )
