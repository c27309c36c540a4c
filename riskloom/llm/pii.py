"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at signs, plus signs, digits, URL schemes
and context keywords. A parser then checks the text around each anchor (see ``pii_parsers``).
"""

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from riskloom.functions.execution import let
from riskloom.llm import pii_parsers as parsers
from riskloom.llm.columns import sanitize_text, with_struct_fields
from riskloom.llm.workers import batch_udf

# PII types detected by format alone, mapped to their anchors and parser.
_FORMAT_DETECTORS = {
    "email": ("@", parsers.email),
    "ip": ("0123456789", parsers.ip_address),
    "card": ("0123456789", parsers.card),
    "phone": ("+", parsers.phone),
}
# Fallbacks for card and phone numbers that fail validation only because of adjacent digits.
_ADJOINED_DETECTORS = {
    "card": ("adjoined_card", parsers.cards_within),
    "phone": ("adjoined_phone", parsers.phones_within),
}
# PII types that require a context keyword, matched in lower, title and upper case.
_CONTEXT_DETECTORS = {
    "spelled_email": (("[at]", "(at)"), parsers.spelled_email),
    "url_account": (("://",), parsers.url_account),
    "local_phone": (
        ("fax", "mobile", "phone", "tel", "telephone"),
        parsers.local_phone,
    ),
    "account": (
        ("account", "acct", "passport", "social security", "ssn"),
        parsers.account_number,
    ),
    "iban": (("account", "iban"), parsers.iban),
    "ipv6": (("://[", "ip", "ipv6"), parsers.ipv6_address),
    "street": (
        (" avenue", " boulevard", " lane", " road", " street"),
        parsers.street_address,
    ),
}

BASE_PII_TYPES = tuple(_FORMAT_DETECTORS)
PII_TYPES = (
    *BASE_PII_TYPES,
    *(pii_type for pii_type, _ in _ADJOINED_DETECTORS.values()),
    *_CONTEXT_DETECTORS,
)

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_RESULT_TYPE = pa.struct([("spans", pa.list_(_SPAN_TYPE)), ("redacted", pa.string())])


class PiiSpan(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its candidate PII types."""
    types_by_anchor = {}
    for pii_type, (anchors, _) in (_FORMAT_DETECTORS | _CONTEXT_DETECTORS).items():
        for anchor in anchors:
            for variant in {
                anchor,
                anchor.title(),
                anchor.upper(),
                anchor.replace("ipv", "IPv"),
            }:
                types_by_anchor.setdefault(variant, []).append(pii_type)
    automaton = ahocorasick.Automaton()
    for anchor, pii_types in types_by_anchor.items():
        automaton.add_word(anchor, (anchor, pii_types))
    automaton.make_automaton()
    return automaton


def _expand_anchors(text: str, automaton: ahocorasick.Automaton) -> Iterator[PiiSpan]:
    parsed_offsets = dict.fromkeys(_FORMAT_DETECTORS, 0)
    for last_index, (anchor, pii_types) in automaton.iter(text):
        start = last_index + 1 - len(anchor)
        if anchor[0].isalpha() and text[start - 1 : start].isalpha():
            continue
        for pii_type in pii_types:
            if pii_type in _CONTEXT_DETECTORS:
                candidate = _CONTEXT_DETECTORS[pii_type][1](text, start, last_index + 1)
            elif start < parsed_offsets[pii_type]:
                continue
            elif candidate := _FORMAT_DETECTORS[pii_type][1](
                text, start, parsed_offsets[pii_type]
            ):
                parsed_offsets[pii_type] = candidate.end

            if candidate and candidate.valid:
                yield PiiSpan(pii_type, candidate.start, candidate.end)
            elif candidate and pii_type in _ADJOINED_DETECTORS:
                fallback_type, fallback_parser = _ADJOINED_DETECTORS[pii_type]
                yield from (
                    PiiSpan(fallback_type, a, b)
                    for a, b, _ in fallback_parser(text, candidate)
                )


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[PiiSpan]:
    """Return the PII spans in a text, sorted by start offset and then by ``PII_TYPES`` order."""
    spans = set(_expand_anchors(text, automaton))
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def redact(text: str, spans: list[PiiSpan]) -> str:
    """Replace each span with a type placeholder such as "[EMAIL]", merging overlapping spans."""
    parts, offset = [], 0
    for pii_type, start, end in spans:
        if start >= offset:
            parts += text[offset:start], f"[{pii_type.upper()}]"
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def detect_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Scan the full text and add its PII ``spans`` (kind, start, end) and the ``redacted`` text.

    For each type in ``BASE_PII_TYPES``, spans are the leftmost non-overlapping matches; spans of
    different types may overlap. Text without PII, including null or empty text, is unchanged.
    Duplicate rows are scanned independently. Needs no shuffle and is linear in text length.
    """

    @batch_udf(
        "spans array<struct<kind: string, start: long, end: long>>, redacted string"
    )
    def detect_batch(texts: pa.Array) -> pa.Array:
        automaton, results = build_anchor_automaton(), []
        for value in texts:
            content = value.as_py()
            spans = find_spans(content, automaton)
            results.append((spans, redact(content, spans) if spans else None))
        return pa.array(results, _RESULT_TYPE)

    def fill_unredacted_text(result: Column) -> Column:
        return result.withField("redacted", coalesce(result["redacted"], col(text)))

    return with_struct_fields(
        docs, let(detect_batch(sanitize_text(text)), fill_unredacted_text)
    )
