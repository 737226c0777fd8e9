"""Regex-based detection and validation of email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span from code point ``start`` to ``end`` (exclusive). ``learned`` marks spans predicted by the tagger."""

    kind: str
    start: int
    end: int
    learned: bool = False


def encode_symbols(text: str) -> bytes:
    """Encode text as one byte per code point. ASCII is unchanged, and other characters map to a byte above 127."""
    return text.encode().translate(None, _CONTINUATION_BYTES)


def find_pattern_spans(symbols: bytes) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind. Matches that fail validation are not retried."""
    has_digit = any(digit in symbols for digit in _DIGITS)
    for kind, (pattern, is_valid) in _PATTERNS.items():
        if b"@" in symbols if kind == "email" else has_digit:
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(symbols)
                if is_valid(match[0])
            )


def _digits(match: bytes) -> list[int]:
    return [symbol - _DIGITS[0] for symbol in match if symbol in _DIGITS]


def _is_host_address(match: bytes) -> bool:
    octets = (octet.lstrip(b"0") for octet in match.split(b"."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: bytes) -> bool:
    digits = _digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 9 <= len(_digits(match)) <= 15


_DIGITS = b"0123456789"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# If a match fails at the start of a run, none can start inside it. (*SKIP) skips the run to keep the search linear.
_PATTERNS = {
    "email": (
        regex.compile(rb"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(rb"[0-9]++(*SKIP)(?:\.[0-9]+){3}"), _is_host_address),
    "card": (regex.compile(rb"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = tuple(_PATTERNS)
KINDS = (*PATTERN_KINDS, "secret", "id_number")
