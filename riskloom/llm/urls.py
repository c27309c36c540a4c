"""URL parsing and allow/block rule matching."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Common multi-label public suffixes. Use the full Public Suffix List for exact domains.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains under a path prefix."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first "://" and "/", "?" or "#", or "" if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to "?" or "#", or "" if the URL has no "://"."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot, so that one site is not treated as several."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def extract_domain_and_suffix(
    hostname: Column, compound_suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Return the registered domain and public suffix of a hostname. IP addresses have no suffix."""
    domain = substring_index(hostname, ".", -2)
    suffix = substring_index(hostname, ".", -1)
    for num_labels in sorted(
        {1 + compound_suffix.count(".") for compound_suffix in compound_suffixes}
    ):
        candidate_suffix = substring_index(hostname, ".", -num_labels)
        is_known_suffix = candidate_suffix.isin(list(compound_suffixes))
        domain = when(
            is_known_suffix, substring_index(hostname, ".", -num_labels - 1)
        ).otherwise(domain)
        suffix = when(is_known_suffix, candidate_suffix).otherwise(suffix)
    is_ip_address = hostname.rlike(r"\A(\[|[0-9.]*\z)")
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return (rule, verdict) for the longest matching rule, or null. Block rules win ties."""
    candidates = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}")
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        candidates.append(
            when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))
        )
    return coalesce(*candidates)
