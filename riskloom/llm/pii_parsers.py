"""Parsers that expand an anchor into a PII candidate and validate it.

Each parser takes the text and the anchor's offset. It returns a candidate, or None if the text
around the anchor does not match the expected format.
"""

import ipaddress
import re
import string
from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# Token patterns, each matched starting at a given offset.
_DIGITS = re.compile("[0-9]*")
_DOMAIN_LABEL = re.compile("[A-Za-z0-9-]*")
_PHONE_CHARS = re.compile("[ ().0-9-]*")
_IPV6 = re.compile("[0-9A-Fa-f:]{0,40}")
_USER_INFO = re.compile(r"[^\s/?#@]*")
_IBAN = re.compile("(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})?")
_KEYWORD_SUFFIX = re.compile(r"(?i: (?:number|no|address|is)\b){0,2}[ .:#=]{0,4}")

# Separators between the parts of an identifier.
_DOT = re.compile(r"\.?")
_SPELLED_DOT = re.compile(r"(?i:\.| ?[\[(]dot[\])] ?)?")
_GROUP_SEPARATOR = re.compile("[ -]?")

# A house number and up to three capitalized words preceding a suffix such as "Street".
_STREET_ADDRESS_PREFIX = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{0,24}){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_CHARS = 90
# Common card number formats. Issuer prefixes start with a digit from 2 to 6.
_CARD_GROUPS = re.compile(
    "(?<![0-9])(?=([2-6][0-9]{13,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9]))"
)


class PiiCandidate(NamedTuple):
    """A text span that matches an identifier's format, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


def _match_end(run: re.Pattern, text: str, start: int) -> int:
    return run.match(text, start).end()


def _parts(
    text: str, start: int, pattern: re.Pattern, separator: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) of consecutive non-empty parts from ``start``, split by ``separator``."""
    while (end := _match_end(pattern, text, start)) > start:
        yield start, end
        start = _match_end(separator, text, end)


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def is_card_number(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and passes the Luhn check."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0


def _parse_email_address(
    text: str, start: int, end: int, floor: int, separator: re.Pattern
) -> PiiCandidate | None:
    span_start = start
    while span_start > floor and text[span_start - 1] in _LOCAL_PART_CHARS:
        span_start -= 1
    labels = list(_parts(text, end, _DOMAIN_LABEL, separator))
    return (
        PiiCandidate(span_start, labels[-1][1])
        if span_start < start and len(labels) > 1
        else None
    )


def email(text: str, at_sign: int, floor: int) -> PiiCandidate | None:
    """Parse an email address that starts at or after ``floor`` and has two or more domain labels."""
    return _parse_email_address(text, at_sign, at_sign + 1, floor, _DOT)


def ip_address(text: str, first_digit: int, floor: int) -> PiiCandidate:
    """Parse an IPv4 address. If there are fewer than four octets, consume only the first."""
    parts = list(islice(_parts(text, first_digit, _DIGITS, _DOT), 4))
    if len(parts) < 4:
        return PiiCandidate(*parts[0], valid=False)
    octets = (text[start:end].lstrip("0").zfill(3) for start, end in parts)
    return PiiCandidate(
        first_digit, parts[-1][1], all(len(n) == 3 and n <= "255" for n in octets)
    )


def card(text: str, first_digit: int, floor: int) -> PiiCandidate:
    """Parse a card number, consuming all digits separated by at most one space or hyphen."""
    end = max(end for _, end in _parts(text, first_digit, _DIGITS, _GROUP_SEPARATOR))
    return PiiCandidate(
        first_digit, end, is_card_number(_extract_digits(text[first_digit:end]))
    )


def _extract_phone_text(text: str, start: int) -> str:
    return text[start : _match_end(_PHONE_CHARS, text, start)].rstrip(" ().-")


def phone(text: str, plus_sign: int, floor: int) -> PiiCandidate | None:
    """Parse a plus sign and 10 to 15 digits, allowing spaces, parentheses, dots and hyphens."""
    number = _extract_phone_text(text, plus_sign + 1)
    if len(number) < 3 or not number[0].isdigit():
        return None
    return PiiCandidate(
        plus_sign, plus_sign + 1 + len(number), 10 <= len(_extract_digits(number)) <= 15
    )


def cards_within(text: str, run: PiiCandidate) -> Iterator[PiiCandidate]:
    """Yield card numbers within a longer digit sequence: one whole group, or four groups of four."""
    for match in _CARD_GROUPS.finditer(text, run.start, run.end):
        if is_card_number(_extract_digits(match[1])):
            yield PiiCandidate(*match.span(1))


def phones_within(text: str, run: PiiCandidate) -> Iterator[PiiCandidate]:
    """Yield the longest space-delimited prefix of ``run`` that is a valid phone number."""
    parts = text[run.start : run.end].split(" ")
    ends = accumulate(len(part) + 1 for part in parts)
    digit_counts = accumulate(len(_extract_digits(part)) for part in parts)
    if valid_ends := [
        end for end, count in zip(ends, digit_counts) if 10 <= count <= 15
    ]:
        number = text[run.start : run.start + valid_ends[-1]].rstrip(" ().-")
        yield PiiCandidate(run.start, run.start + len(number))


def spelled_email(text: str, start: int, end: int) -> PiiCandidate | None:
    """Parse an obfuscated email address such as "name [at] host [dot] org"."""
    start = start - (text[start - 1 : start] == " ")
    end = end + (text[end : end + 1] == " ")
    return _parse_email_address(text, start, end, 0, _SPELLED_DOT)


def url_account(text: str, start: int, end: int) -> PiiCandidate:
    """Parse the credentials between a URL's scheme and its host."""
    span_end = _match_end(_USER_INFO, text, end)
    return PiiCandidate(
        end, span_end, span_end > end and text[span_end : span_end + 1] == "@"
    )


def local_phone(text: str, start: int, end: int) -> PiiCandidate:
    """Parse a phone number of 7 to 15 digits, without a country code, after a context keyword."""
    span_start = _match_end(_KEYWORD_SUFFIX, text, end)
    number = _extract_phone_text(text, span_start)
    return PiiCandidate(
        span_start, span_start + len(number), 7 <= len(_extract_digits(number)) <= 15
    )


def account_number(text: str, start: int, end: int) -> PiiCandidate:
    """Parse an account number of 6 to 20 digits, optionally grouped, after a context keyword."""
    span_start = _match_end(_KEYWORD_SUFFIX, text, end)
    span_end = max(
        (stop for _, stop in _parts(text, span_start, _DIGITS, _GROUP_SEPARATOR)),
        default=span_start,
    )
    return PiiCandidate(
        span_start, span_end, 6 <= len(_extract_digits(text[span_start:span_end])) <= 20
    )


def iban(text: str, start: int, end: int) -> PiiCandidate | None:
    """Parse the longest IBAN with a valid mod-97 checksum after a context keyword."""
    span_start = _match_end(_KEYWORD_SUFFIX, text, end)
    for span_end in range(_match_end(_IBAN, text, span_start), span_start + 14, -1):
        chars = text[span_start:span_end].replace(" ", "")
        number = "".join(str(int(char, 36)) for char in chars[4:] + chars[:4])
        if (
            text[span_end - 1] != " "
            and not text[span_end : span_end + 1].isalnum()
            and int(number) % 97 == 1
        ):
            return PiiCandidate(span_start, span_end)
    return None


def ipv6_address(text: str, start: int, end: int) -> PiiCandidate | None:
    """Parse an IPv6 address after a context keyword."""
    span_start = _match_end(_KEYWORD_SUFFIX, text, end)
    span_end = _match_end(_IPV6, text, span_start)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return None
    return PiiCandidate(span_start, span_end)


def street_address(text: str, start: int, end: int) -> PiiCandidate | None:
    """Parse the house number and street name preceding a suffix such as "Street"."""
    match = _STREET_ADDRESS_PREFIX.search(
        text, max(start - _MAX_ADDRESS_PREFIX_CHARS, 0), start
    )
    return match and PiiCandidate(match.start(), end, not text[end : end + 1].isalnum())
