"""Regex patterns and validators for email addresses, IP addresses, card numbers and international phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled half-open range [start, end) of a text, in code points."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def is_card_number(text: str) -> bool:
    return 13 <= len(_extract_digits(text)) <= 19 and passes_luhn(_extract_digits(text))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(match: re.Match) -> bool:
    return bool(match[1]) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


# Maps each PII kind to (regex, validator). For email and IP, the suffix is optional in the regex but required by the
# validator. This consumes a non-matching prefix once instead of rescanning it from each character in quadratic time.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ipv4_address),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])+"),
        lambda match: is_card_number(match[0]),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the regex matches that pass validation, ordered by kind and then by start.

    Matches are leftmost and non-overlapping within a kind, but spans of different kinds may overlap.
    """
    has_at = "@" in text
    has_digit = any(digit in text for digit in "0123456789")
    return [
        Span(kind, *match.span())
        for kind, (pattern, validator) in PATTERNS.items()
        if (has_at if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if validator(match)
    ]
