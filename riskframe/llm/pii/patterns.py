"""Regex patterns for PII, and validation of the spans predicted by the tagger.

All searches run in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
# ``find_candidate_ranges`` yields nothing for texts that don't match. Arrow can run this pattern on whole columns.
PREFILTER_PATTERN = r"[0-9+][ ().0-9+-]{6}|:[0-9A-Fa-f]{0,4}:|@|[\[(][Aa][Tt][\])]"

TextRanges = Iterable[tuple[int, int]]

_MIN_PHONE_DIGITS = 10
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every match of the three numeric patterns falls within one such candidate, so the text is scanned only once.
_NUMERIC_CANDIDATE = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_EXTENDED_HOST = r"[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)+"
_EXTENDED_PATTERNS = {
    "email": re.compile(
        rf"[\w.%+-]+(?:@| ?[\[(]at[\])] ?){_EXTENDED_HOST}", re.IGNORECASE
    ),
    "card": re.compile(r"[0-9](?:[ .-]?[0-9]){13,18}"),
    "phone": re.compile(r"(?:\+[0-9]|\(?[0-9]{2,5}[ ).-])[ ().0-9-]+[0-9]"),
}
# Each alternative begins with a literal character, which lets the regex engine skip ahead to the next occurrence.
_EXTENDED_DOMAIN = re.compile(
    rf"(?:@|\[at[\])] ?|\(at[\])] ?){_EXTENDED_HOST}", re.IGNORECASE
)
# Matches an IPv6 address from its first colon onward. The zone ID after a percent sign can be arbitrary text.
_IPV6_TAIL = re.compile(r":[0-9A-Fa-f]{0,4}:[0-9A-Fa-f:.]*(?:%.*)?", re.DOTALL)


class Span(NamedTuple):
    """A PII span: its kind, and its start and exclusive end offsets in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding those that fail validation.

    An IP address has four octets of at most 255, a card number 14 to 19 digits that pass the Luhn check,
    and a phone number a plus sign and 10 to 15 digits. Substrings of an invalid match aren't retried.
    """
    spans = list(_find_emails(text))
    for candidate in _NUMERIC_CANDIDATE.finditer(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, *candidate.span())
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _VALIDATORS[kind](match[0])
            ]
    return sorted(spans, key=reading_order)


def is_valid_span(text: str, span: Span) -> bool:
    """Return whether a tagged span is a complete, well-formed value of its kind, in a standard or extended format."""
    value = text[span.start : span.end]
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    if any(char.isascii() and char.isalnum() for char in adjacent_chars):
        return False
    if span.kind == "ip":
        return _is_ip_address(value)
    return bool(_EXTENDED_PATTERNS[span.kind].fullmatch(value)) and (
        span.kind == "email" or _VALIDATORS[span.kind](value)
    )


def find_candidate_ranges(text: str) -> TextRanges:
    """Yield (start, end) ranges that cover every span found by ``find_pattern_spans`` or accepted by ``is_valid_span``."""
    for number in _NUMERIC_CANDIDATE.finditer(text):
        if len(_extract_digits(number[0])) >= _MIN_PHONE_DIGITS or _NUMERIC_PATTERNS[
            "ip"
        ].search(number[0]):
            # A phone number may start with an opening parenthesis.
            yield max(number.start() - 1, 0), number.end()
    for tail in _IPV6_TAIL.finditer(text):
        yield max(tail.start() - len("ffff"), 0), tail.end()
    search_start = 0
    for domain in _EXTENDED_DOMAIN.finditer(text):
        # The local part of an address can't contain a space, but may be followed by one.
        yield search_start + text[search_start : domain.start()].rstrip(" ").rfind(
            " "
        ) + 1, domain.end()
        search_start = domain.end()


def reading_order(span: Span) -> tuple[int, int, int]:
    """Return a sort key that orders spans by start, then by kind in ``PII_KINDS`` order, then by end."""
    return span.start, PII_KINDS.index(span.kind), span.end


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain first and scan backwards for the local part, as a left-to-right search would be quadratic."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return len(value) >= len("0.0.0.0")


_VALIDATORS = {
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": lambda value: 14 <= len(digits := _extract_digits(value)) <= 19
    and luhn_sum(digits) % 10 == 0,
    "phone": lambda value: _MIN_PHONE_DIGITS <= len(_extract_digits(value)) <= 15,
}
