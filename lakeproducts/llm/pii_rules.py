"""Linear-time, rule-based PII detection using regular expressions and check digits."""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")

# Prefilter: every IP address, card number or phone number lies within one match of this pattern.
_NUMERIC_PATTERN = re.compile(r"[+0-9][ ().0-9-]{6,}+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def rule_spans(text: str, check_digit: bool = True) -> list[Span]:
    """Return each match's (kind, start, stop) in code points, sorted by start, then `KINDS` order.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried. If `check_digit` is false, the Luhn check on card
    numbers is skipped.
    """
    spans = list(_find_email_spans(text))
    for numeric_run in _NUMERIC_PATTERN.finditer(text):
        for match in _IP_PATTERN.finditer(text, *numeric_run.span()):
            if all(_is_octet(part) for part in match[0].split(".")):
                spans.append(("ip", *match.span()))
        for match in _CARD_PATTERN.finditer(text, *numeric_run.span()):
            digits = _extract_digits(match[0])
            if 14 <= len(digits) <= 19 and (not check_digit or _passes_luhn(digits)):
                spans.append(("card", *match.span()))
        for match in _PHONE_PATTERN.finditer(text, *numeric_run.span()):
            if 10 <= len(_extract_digits(match[0])) <= 15:
                spans.append(("phone", *match.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from `@`, as a forward search is quadratic on long words."""
    last_match_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_index = domain.start()
        min_start = max(last_match_end, text.rfind("@", 0, at_index) + 1)
        start = min_start + len(text[min_start:at_index].rstrip(_MAILBOX_CHARACTERS))
        if start < at_index:
            last_match_end = domain.end()
            yield "email", start, last_match_end


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
