"""Detect and redact PII: plain or obfuscated email addresses, IPs, card and phone numbers.

The detectors run on the raw text, which produces the *base* spans, and again after normalising
homoglyphs, spelled-out digits, "at" and "dot". Matches found only in the second pass are mapped
back to offsets in the original text so that they can be redacted exactly.

Each input row produces one output row, including duplicate rows and null ids. Null or empty text
has no spans. Texts are scanned in linear time without truncation, and no shuffle is needed. Empty
input produces empty output. An output column overwrites a ``keep`` column with the same name.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame

from cartquote.llm.deobfuscation import DeobfuscatedText
from cartquote.llm.frames import map_texts
from cartquote.llm.spans import SPANS_TYPE, Span, mask_spans, combine_spans

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")

# A number without a country code is treated as a phone number only if it was obfuscated.
_NATIONAL_PHONE = re.compile(r"(?<![\w+.])\(?[0-9](?:(?:[ -]|\) ?)?[0-9])++")


def _is_ipv4_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    ("phone", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    # Scan the local part backwards from the "@" to avoid retrying at every letter of a long word.
    lower_bound = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield Span("email", start, lower_bound := domain.end())
    if first_digit := _DIGIT.search(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            matches = pattern.finditer(text, max(first_digit.start() - 1, 0))
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )


def _is_repeated_or_sequential(number: str) -> bool:
    """Check for false positives from repeated words ("un un un") or counting up or down."""
    is_sequential = number in string.digits or number[::-1] in string.digits
    return is_sequential or len(set(_DIGIT.findall(number))) == 1


def _find_obfuscated_identifiers(text: str) -> Iterator[Span]:
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text == text:
        return
    matches = _NATIONAL_PHONE.finditer(deobfuscated.text)
    phone_spans = [
        Span("phone", *match.span()) for match in matches if _is_phone_number(match[0])
    ]
    for span in combine_spans(_find_identifiers(deobfuscated.text), phone_spans, KINDS):
        start, end = deobfuscated.source_span(span.start, span.end)
        span_text = deobfuscated.text[span.start : span.end]
        is_false_positive = span.kind in (
            "card",
            "phone",
        ) and _is_repeated_or_sequential(span_text)
        if text[start:end] != span_text and not is_false_positive:
            yield Span(span.kind, start, end, is_base=False)


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in a text, sorted by start offset and then in ``KINDS`` order."""
    return combine_spans(
        _find_identifiers(text), _find_obfuscated_identifiers(text), KINDS
    )


def find_personal_data(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns and PII ``spans`` (kind, start, end, is_base) per ``text``."""

    def detect_batch(texts: pa.Array) -> list:
        return [[find_pii_spans(text) for text in texts.to_pylist()]]

    return map_texts(docs, detect_batch, f"spans {SPANS_TYPE}", keep)


def redact_personal_data(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    also: Callable[[pa.Array], list[list[Span]]] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns and ``redacted``: ``text`` with each span replaced by a label.

    ``also`` is an optional detector that returns extra spans to mask for each text in a batch.
    ``redacted`` is null if the text has no spans.
    """

    def redact(text: str, extra_spans: Sequence[Span]) -> str | None:
        spans = sorted(
            [*find_pii_spans(text), *extra_spans], key=lambda span: span.start
        )
        return mask_spans(text, spans) if spans else None

    def redact_batch(texts: pa.Array) -> list:
        return [
            list(map(redact, texts.to_pylist(), also(texts) if also else repeat(())))
        ]

    return map_texts(docs, redact_batch, "redacted string", keep)
