"""Extract candidate PII spans from a text in linear time.

Emails, IPs, cards and phone numbers have rules whose matches always count as PII. All other
matches are only candidates.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import Any

CANDIDATE_TYPE = (
    "struct<kind: string, start: int, end: int, by_rule: boolean,"
    " value: string, before: string, after: string, checksum: boolean>"
)
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birthdate", "address", "name")
CONTEXT_CHARACTERS = 32

MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
OBFUSCATED_EMAIL = re.compile(
    r"\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,4}"
)
# Patterns begin with a plain character class, which the regex engine can skip to quickly. The
# lookbehind after the first digit prevents a match from starting in the middle of a number.
RULE_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9].)[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
CANDIDATE_NUMBER_PATTERNS = {
    "card": re.compile(r"[0-9](?<![0-9].)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(
        r"[+(0-9](?<![0-9].)(?:[0-9]{1,3}[ .-]\(?)?"
        r"[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])"
    ),
    "ssn": re.compile(r"[0-9](?<![0-9].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9])"),
    "iban": re.compile(r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"),
    "birthdate": re.compile(
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])"
    ),
    "address": re.compile(
        r"[0-9](?<![0-9].)[0-9]{0,4} (?:[A-Z][a-z]{1,20} ){1,3}"
        r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way|Court|Place)\b"
    ),
}
# Matches every pair of adjacent, distinct capitalised words, including overlapping pairs.
NAME = re.compile(r"([A-Z](?<!\w.)[a-zà-ÿ]{1,20})(?= (?!\1\b)([A-Z][a-zà-ÿ]{1,20})\b)")
NUMBER_SEPARATOR = re.compile(r"[^0-9]+")
DIGIT = re.compile(r"[0-9]")


def candidates_in(text: str) -> list[dict[str, Any]]:
    """Return the rule-based matches and candidate spans, with their surrounding context.

    Candidates fully covered by rule-based matches or spans with a valid checksum are skipped.
    """
    covered_mask = bytearray(len(text))
    longest_first = sorted(
        _find_ambiguous_spans(text), key=lambda span: span[1] - span[2]
    )
    candidates = []
    for by_rule, spans in (
        (True, _find_rule_based_spans(text)),
        (False, longest_first),
    ):
        for kind, start, end in spans:
            if not by_rule and all(covered_mask[start:end]):
                continue
            checksum_valid = _passes_checksum(kind, text[start:end])
            if by_rule or checksum_valid:
                covered_mask[start:end] = b"\1" * (end - start)
            candidates.append(
                {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "by_rule": by_rule,
                    "value": text[start:end],
                    "before": text[max(0, start - CONTEXT_CHARACTERS) : start],
                    "after": text[end : end + CONTEXT_CHARACTERS],
                    "checksum": checksum_valid,
                }
            )
    return candidates


def _find_rule_based_spans(text: str) -> Iterator[tuple[str, int, int]]:
    # Scanning backwards from each domain gives the same matches as a regex for the full address.
    scan_start = 0
    for domain in MAIL_DOMAIN.finditer(text):
        preceding_text = text[scan_start : domain.start()]
        start = scan_start + len(preceding_text.rstrip(MAILBOX_CHARACTERS))
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield "email", start, domain.end()
    if first_digit := DIGIT.search(text):
        for kind, pattern in RULE_NUMBER_PATTERNS.items():
            for match in pattern.finditer(text, first_digit.start() - 1):
                if _meets_rule(kind, match[0]):
                    yield kind, *match.span()


def _meets_rule(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in value.split("."))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    n_digits = len(NUMBER_SEPARATOR.sub("", value))
    if kind == "card":
        return 14 <= n_digits <= 19 and bool(_passes_checksum(kind, value))
    return 10 <= n_digits <= 15


def _find_ambiguous_spans(text: str) -> Iterator[tuple[str, int, int]]:
    if "[at]" in text or "(at)" in text:
        yield from (
            ("email", *match.span()) for match in OBFUSCATED_EMAIL.finditer(text)
        )
    if first_digit := DIGIT.search(text):
        for kind, pattern in CANDIDATE_NUMBER_PATTERNS.items():
            matches = pattern.finditer(text, first_digit.start() - 2)
            yield from ((kind, *match.span()) for match in matches)
    yield from (("name", match.start(), match.end(2)) for match in NAME.finditer(text))


def _passes_checksum(kind: str, value: str) -> bool | None:
    """Validate a card's Luhn checksum or an IBAN's mod-97 checksum. Return None for other kinds."""
    if kind == "card":
        digits = [int(digit) for digit in reversed(NUMBER_SEPARATOR.sub("", value))]
        doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        return (sum(digits[::2]) + sum(doubled)) % 10 == 0
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    return None
