"""Utilities for combining, masking and summarizing labelled text spans."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``is_base`` marks a match from a fixed pattern."""

    kind: str
    start: int
    end: int
    is_base: bool = True


def combine_spans(
    base: Iterable[Span], additional: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return the base spans plus any additional spans not contained in a base span.

    The result is sorted by start, kind and end.
    """

    def sort_key(span: Span) -> tuple[int, int, int]:
        return span.start, kinds.index(span.kind), span.end

    spans = sorted(base, key=sort_key)
    starts = [span.start for span in spans]
    max_ends = [0]
    for span in spans:
        max_ends.append(max(max_ends[-1], span.end))
    new_spans = {
        span
        for span in additional
        if span.end > max_ends[bisect_right(starts, span.start)]
    }
    return sorted([*spans, *new_spans], key=sort_key)


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with labels such as ``[EMAIL]``. Overlaps merge under the first label."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def summarize_spans(doc_spans: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's base span counts by kind, base span hash and serialized ``spans``."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return doc_spans.selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, s -> s.is_base AND s.kind = '{kind}')) AS long) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({serialize_spans('filter(spans, s -> s.is_base)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
