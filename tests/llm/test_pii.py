"""Tests for anchor-based PII detection against reference regexes. All PII here is synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from riskloom.llm import pii, queries
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_prose,
)

AUTOMATON = pii.build_anchor_automaton()


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


_FUZZ_FRAGMENTS = [
    *"@.+- ()a_é٣\n🙂0179",
    "255",
    "256",
    "000",
    "x.y",
    "1.2.",
    "+1 ",
    "4" + "1" * 15,
    "tel",
]


@settings(max_examples=2_000, deadline=None)
@given(
    st.lists(st.sampled_from(_FUZZ_FRAGMENTS), min_size=10, max_size=60).map("".join)
    | st.text()
)
def test_base_spans_match_reference_regexes(text):
    spans = pii.find_spans(text, AUTOMATON)
    assert [
        span for span in spans if span.kind in pii.BASE_PII_TYPES
    ] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("🙂 jo.e+x@mail.example.com, or", "🙂 [EMAIL], or"),
        ("at 192.0.2.255. Not 192.0.2.256", "at [IP]. Not 192.0.2.256"),
        ("4111-1111-1111-1111 but 4111111111111112", "[CARD] but 4111111111111112"),
        ("+1 (202) 555-0143 (home)", "[PHONE] (home)"),
        ("+1 (202) 555-0143 4111111111111111", "[ADJOINED_PHONE] [ADJOINED_CARD]"),
        ("+1 (202) 555-0143 192.0.2.17", "[ADJOINED_PHONE] [IP]"),
        ("4111 1111 1111 1111 1227 123", "[ADJOINED_CARD] 1227 123"),
        ("jo [at] example [dot] org.", "[SPELLED_EMAIL]."),
        ("ftp://jo:pw@host/a", "ftp://[URL_ACCOUNT]@host/a"),
        ("Tel.: (030) 555-0143.", "Tel.: [LOCAL_PHONE]."),
        (
            "Account no. 12-345678, SSN 000-12-3456",
            "Account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        ("IBAN: GB82 WEST 1234 5698 7654 32 BIC", "IBAN: [IBAN] BIC"),
        ("IPv6 address is 2001:db8::7334.", "IPv6 address is [IPV6]."),
        ("at 12b Old Mill Road, upstairs", "at [STREET], upstairs"),
    ],
)
def test_each_pii_type_is_redacted_with_exact_boundaries(text, redacted):
    assert pii.redact(text, pii.find_spans(text, AUTOMATON)) == redacted


def test_near_matches_produce_no_false_positives():
    text = (
        "Hotel 1234567, version 1.2.3, @home, a@b, http://host/a@b, account 12, tell 12345678,"
        " 3 Big Roadsters, IBAN GB82 WEST 1234 5698 7654 33, ip add, 1+1, 2024-05-06"
    )
    assert pii.find_spans(text, AUTOMATON) == []


@pytest.mark.parametrize(
    "bit", ["1", "9.", "1 ", "a@", "a", "+1", "://", "a(at)", "tel ", "a.@"]
)
def test_long_runs_of_anchors_take_linear_time(bit):
    text = bit * 100_000 + " jo@example.org"
    assert pii.redact(text, pii.find_spans(text, AUTOMATON)).endswith("EMAIL]")


def test_preserves_edge_case_rows_and_fully_scans_long_texts(spark):
    long_text = make_prose(1, 100_000)
    texts = [*EDGE_CASE_TEXTS, *[f"{long_text} jo@example.org"] * 2]
    result = pii.detect_pii(
        make_documents_df(spark, texts).withColumn("spans", lit("old"))
    )
    assert collect_by_doc_id(result, "redacted") == [
        *EDGE_CASE_TEXTS,
        *[f"{long_text} [EMAIL]"] * 2,
    ]
    assert [len(spans) for spans in collect_by_doc_id(result, "spans")] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [1, 1]
    assert pii.detect_pii(make_documents_df(spark, [])).collect() == []


def test_personal_data_query_counts_and_hashes_base_spans(spark, tables):
    expected = []
    for doc in queries.read_corpus_table(spark, tables, "documents").collect():
        spans = reference_spans(doc.text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_rows_equal(queries.personal_data(spark, tables).drop("spans"), expected)
