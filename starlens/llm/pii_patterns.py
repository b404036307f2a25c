"""Regex-based PII detection and validation for emails, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The first two patterns avoid rescanning long non-matching runs from every offset: email candidates
# without a domain are matched and then filtered out, and an IP must begin at the start of a digit run.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile(r"[0-9]")


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for the leftmost matches that pass validation, grouped by kind."""
    detectors = (
        [("email", _EMAIL_PATTERN, lambda found: "@" in found)] if "@" in text else []
    )
    if _DIGIT_PATTERN.search(text):
        detectors += [
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ]
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in _DIGIT_PATTERN.findall(found)]
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT_PATTERN.findall(found)) <= 15
