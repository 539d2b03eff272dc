"""Detect passwords, keys and tokens in text and source files.

A conditional random field (CRF) assigns a BIO tag to each alphanumeric token, using the token's
shape, the surrounding words and delimiters, and the file type as features. Three fixed regexes
produce the *base* spans, which are always included; the tagger adds secrets that they miss.

Each input row produces one output row, including duplicates and rows with null ids. Null or empty
text has no spans, and a null file name has no extension. Long texts are not truncated, and scanning
needs no shuffle. Empty input produces empty output. An output column replaces a ``keep`` column of
the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from cartquote.llm import crf
from cartquote.llm.arrays import (
    combine_hashes,
    hash_slices,
    find_segment_indices,
    texts_to_bytes,
    find_word_bounds,
)
from cartquote.llm.frames import map_blocks, map_texts, sanitize_text
from cartquote.llm.secret_examples import Example, generate_synthetic_example
from cartquote.llm.spans import SPANS_TYPE, Span, combine_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "secret")

MAX_EXAMPLES = 3_000
EXAMPLE_CHARS = 160

# One entry per base kind: (regex, capture group of the secret value, minimum value length).
_PATTERNS = (
    (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("AKIA[A-Z0-9]+", 0, 16),
    ("[0-9a-f]{32,}", 0, 32),
)

_FEATURE_BITS = 17
_LONGEST_SEQUENCE = 80

# A group of symbols counts as dense when it exceeds this fraction of a file's bytes.
_DENSITY_THRESHOLD = 1 / 60

_LOWER, _UPPER, _DIGIT, _FOREIGN, _NOT_HEX = (1 << bit for bit in range(5))
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[128:] = _FOREIGN | _LOWER
_BYTE_CLASSES[ord("0") : ord("9") + 1] = _DIGIT
for _case, _first in ((_LOWER, ord("a")), (_UPPER, ord("A"))):
    _BYTE_CLASSES[_first : _first + 26] = [_case] * 6 + [_case | _NOT_HEX] * 20
_IS_CONNECTOR_BYTE = np.isin(np.arange(256), list(b"+/-_.!#%&*@$"))
_LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 6, 8, 10, 13, 16, 20, 26, 32], np.arange(33), "right"
)
_CLASS_TRANSITION_BUCKETS = np.searchsorted(
    [1, 2, 3, 5, 8, 12, 18], np.arange(19), "right"
)


def train_on_spans(
    labelled: DataFrame,
    file_name_col: str | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> crf.LinearChainCRF:
    """Train a tagger on up to ``max_examples`` short labelled texts, sampled by hash.

    ``spans`` is an array of ``start`` and ``end`` offsets; null means ``text`` has no secrets.
    Raises ``ValueError`` if the examples contain no tokens.
    """
    rows = labelled.select(
        sanitize_text("text").alias("text"), _names(file_name_col), "spans"
    )
    sample = rows.orderBy(xxhash64(*rows.columns)).limit(max_examples).collect()
    return _fit_tagger(
        [Example(*row[:2], [(s.start, s.end) for s in row[2] or ()]) for row in sample]
    )


def train_on_synthetic(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    example_chars: int = EXAMPLE_CHARS,
) -> crf.LinearChainCRF:
    """Train a tagger on ``max_examples`` passages with injected secrets and hard negatives.

    No labels are needed. Passages of ``example_chars`` characters are sampled from ``docs`` by hash
    so that the tagger learns what normal text in the corpus looks like. The file type is inferred
    from the full document. The number of examples is the same even with few or no passages.
    """
    start_expr = f"1 + pmod(draw, greatest(length(text) - {example_chars}, 1))"
    passage_expr = f"substring(text, {start_expr}, {example_chars})"
    # Prefilter by hash so that tasks emit only about 2 * max_examples rows, whatever the task count.
    max_hash = -(2**63) + (2**64 - 1) * 2 * max_examples // max(
        docs.count(), 2 * max_examples
    )
    candidates = (
        docs.select(sanitize_text("text").alias("text"))
        .withColumn("draw", xxhash64("text"))
        .where(col("draw") <= max_hash)
        .withColumn("passage", expr(passage_expr))
    )
    sample = map_texts(
        candidates,
        lambda texts: [_infer_file_kinds(texts)],
        "kind int",
        ["draw", "passage"],
    )
    file_kinds = {
        row.passage: row.kind
        for row in sample.orderBy("draw").limit(max_examples).collect()
    }
    regex_spans = base_spans(pa.array(list(file_kinds), pa.string()))
    clean_passages = [text for text, spans in zip(file_kinds, regex_spans) if not spans]
    rng = Random(0)
    passages = islice(cycle(clean_passages or [""]), max_examples)
    return _fit_tagger(
        [
            generate_synthetic_example(text, rng, file_kinds.get(text))
            for text in passages
        ]
    )


def find_secrets(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    file_name_col: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``spans`` (kind, start, end, is_base) of each ``text``.

    ``file_name_col`` is an optional column of file paths. An ``assign`` span starts at its
    keyword.
    """

    def scan_batch(texts: pa.Array, names: pa.Array) -> list:
        spans_per_text = zip(base_spans(texts), predict_spans(texts, names, tagger))
        return [
            [
                combine_spans(base, predicted, KINDS)
                for base, predicted in spans_per_text
            ]
        ]

    input_cols = [sanitize_text("text"), _names(file_name_col)]
    return map_blocks(docs, scan_batch, f"spans {SPANS_TYPE}", keep, input_cols)


def predict_spans(
    texts: pa.Array, names: pa.Array, tagger: crf.LinearChainCRF
) -> list[list[Span]]:
    """Return the spans predicted by the tagger for each text, without applying the regexes."""
    tokens = _Tokens(texts, names)
    scores = crf.emissions(tagger.weights, tokens.features())
    return tokens.spans_of(crf.decode(scores, tagger.transitions, tokens.offsets))


def _names(file_name_col: str | None) -> Column:
    return (sanitize_text(file_name_col) if file_name_col else lit("")).alias(
        "file_name"
    )


def base_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the spans matched by the fixed regexes in each text."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, value_group, min_length) in zip(BASE_KINDS, _PATTERNS):
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[i].as_py(), re.ASCII)
            spans[i] += [
                Span(kind, *m.span())
                for m in matches
                if len(m[value_group]) >= min_length
            ]
    return spans


def _fit_tagger(examples: Sequence[Example]) -> crf.LinearChainCRF:
    tokens = _Tokens(
        pa.array([example.text for example in examples], pa.string()),
        pa.array([example.file_name for example in examples], pa.string()),
    )
    for i, example in enumerate(examples):
        if example.file_kind is not None:
            tokens.file_kinds[i] = example.file_kind
    tags = tokens.tags_of(examples)
    if not len(tags):
        raise ValueError("the examples hold no words")
    # Split long examples at OUTSIDE tags, since all sequences are padded to the same length.
    positions = np.arange(len(tags)) - tokens.offsets[tokens.text_nos]
    split_points = np.flatnonzero(
        (positions % _LONGEST_SEQUENCE == 0) & (tags == crf.OUTSIDE)
    )
    offsets = np.union1d(tokens.offsets, split_points)
    return crf.fit_crf(list(tokens.features()), tags, offsets, 1 << _FEATURE_BITS)


def _infer_file_kinds(texts: pa.Array) -> np.ndarray:
    """Return a 3-bit mask per text flagging a high density of assignments, brackets and lines."""
    data, bounds = texts_to_bytes(texts)
    kinds = np.zeros(len(texts), np.uint64)
    for first, second in (b"=:", b"{(", b"\n;"):
        counts = np.diff(
            np.flatnonzero((data == first) | (data == second)).searchsorted(bounds)
        )
        kinds = kinds << 1 | (counts > _DENSITY_THRESHOLD * np.diff(bounds))
    return kinds


class _Tokens:
    """Alphanumeric tokens in a batch of texts, stored as byte offsets."""

    def __init__(self, texts: pa.Array, names: pa.Array) -> None:
        self._data, self._bounds = texts_to_bytes(texts)
        self._starts, self._ends = find_word_bounds(self._data)
        self._names = names
        self.file_kinds = _infer_file_kinds(texts)
        self.offsets = np.searchsorted(self._starts, self._bounds)
        self.text_nos = find_segment_indices(self._bounds, self._starts)

    def features(self) -> Iterator[np.ndarray]:
        """Yield the hashed feature index of every token, one array per feature template."""
        classes, transitions, length, chunk_shape = self._shapes()
        pattern = classes << 3 | transitions
        shape = pattern << 4 | length
        word = hash_slices(self._data | np.uint8(0x20), self._starts, self._ends)
        left_delim, right_delim = self._signs()
        file_kind = self.file_kinds[self.text_nos]
        extension = self._extensions()[self.text_nos]
        prev_word = self._neighbours(word, -1)
        templates = (
            *(
                [values]
                for values in (np.zeros_like(word), shape, pattern, length, word)
            ),
            *(
                [values]
                for values in (
                    left_delim,
                    right_delim,
                    prev_word,
                    self._neighbours(word, 1),
                )
            ),
            [self._neighbours(word, -2)],
            [prev_word, left_delim],
            [left_delim, classes],
            [left_delim, self._neighbours(shape, -1)],
            [right_delim, self._neighbours(shape, 1)],
            [file_kind << 5 | classes],
            [extension, classes],
            [chunk_shape],
            [chunk_shape & 15],
            [left_delim, chunk_shape >> 7],
        )
        for template_idx, (values, *rest) in enumerate(templates):
            values = combine_hashes(values, *rest) if rest else values
            hashes = (values + np.uint64(template_idx << 32)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield (hashes >> (64 - _FEATURE_BITS)).view(np.int64)

    def tags_of(self, examples: Sequence[Example]) -> np.ndarray:
        """Encode the examples' spans as one BIO tag per token."""
        tags = np.full(len(self._starts), crf.OUTSIDE)
        for example, text_start in zip(examples, self._bounds):
            for span in example.spans:
                start, end = (
                    text_start + len(example.text[:offset].encode()) for offset in span
                )
                span_tags = tags[
                    self._ends.searchsorted(start, "right") : self._starts.searchsorted(
                        end
                    )
                ]
                span_tags[:], span_tags[:1] = crf.INSIDE, crf.BEGIN
        return tags

    def spans_of(self, tags: np.ndarray) -> list[list[Span]]:
        """Decode BIO tags into code point spans per text, including trailing Base64 padding."""
        token_ranges: list[list[int]] = []
        for token_idx in np.flatnonzero(tags).tolist():
            is_first = token_idx == self.offsets[self.text_nos[token_idx]]
            is_adjacent = (
                token_ranges and token_ranges[-1][1] == token_idx - 1 and not is_first
            )
            if is_adjacent and tags[token_idx] == crf.INSIDE:
                token_ranges[-1][1] = token_idx
            else:
                token_ranges.append([token_idx, token_idx])
        spans = [[] for _ in self._bounds[1:]]
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        for first, last in token_ranges:
            text_idx = self.text_nos[first]
            end = self._ends[last]
            padding = re.match(
                rb"(?:={1,2}+(?![\w=]))?", self._data[end : end + 3].tobytes()
            )
            offsets = np.array(
                [self._bounds[text_idx], self._starts[first], end + padding.end()]
            )
            text_start, start, end = (
                offsets - np.searchsorted(continuations, offsets)
            ).tolist()
            spans[text_idx].append(
                Span("secret", start - text_start, end - text_start, is_base=False)
            )
        return spans

    def _shapes(self) -> tuple[np.ndarray, ...]:
        """Return each token's character classes, class transition bucket and length bucket.

        A fourth array bit-packs the same three features for the token's chunk: the sequence of
        tokens joined to it by connector characters.
        """
        starts = self._starts
        ends = self._ends
        classes = _BYTE_CLASSES.take(self._data)
        char_types = classes & (_LOWER | _UPPER | _DIGIT)
        cum_transitions = np.cumsum(
            np.r_[False, char_types[1:] != char_types[:-1]], dtype=np.int32
        )
        transitions = cum_transitions[ends - 1] - cum_transitions[starts]
        classes = np.bitwise_or.reduceat(classes, np.c_[starts, ends].ravel())[
            ::2
        ].astype(int)

        is_chunk_start = np.ones(len(starts), bool)
        is_joined = _IS_CONNECTOR_BYTE.take(
            self._data[ends[:-1]]
        ) & _IS_CONNECTOR_BYTE.take(self._data[starts[1:] - 1])
        is_chunk_start[1:] = ~is_joined | (starts[1:] - ends[:-1] > 2)
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_shapes = (
            np.bitwise_or.reduceat(classes, chunk_starts) << 7
            | _CLASS_TRANSITION_BUCKETS.take(
                np.add.reduceat(transitions, chunk_starts), mode="clip"
            )
            << 4
            | _LENGTH_BUCKETS.take(
                np.add.reduceat(ends - starts, chunk_starts), mode="clip"
            )
        )
        shapes = (
            classes,
            _CLASS_TRANSITION_BUCKETS.take(transitions, mode="clip"),
            _LENGTH_BUCKETS.take(ends - starts, mode="clip"),
            np.repeat(chunk_shapes, np.diff(chunk_starts, append=len(starts))),
        )
        return tuple(values.astype(np.uint64) for values in shapes)

    def _signs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash up to four delimiter bytes before each token and up to two after it."""
        starts, ends = self._starts, self._ends
        prev_ends = np.maximum(np.r_[0, ends][:-1], self._bounds[self.text_nos])
        next_starts = np.minimum(
            np.r_[starts, len(self._data)][1:], self._bounds[self.text_nos + 1]
        )
        return (
            hash_slices(self._data, np.maximum(prev_ends, starts - 4), starts),
            hash_slices(self._data, ends, np.minimum(next_starts, ends + 2)),
        )

    def _extensions(self) -> np.ndarray:
        extensions = pc.replace_substring_regex(
            self._names, r"(?s)^.*?(\.\w+)?$", r"\1"
        )
        data, bounds = texts_to_bytes(pc.ascii_lower(extensions))
        return hash_slices(data, bounds[:-1], bounds[1:])

    def _neighbours(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value of the token ``shift`` positions ahead, or 0 outside the same text."""
        shifted = np.roll(values, -shift)
        boundary_idx = (
            self.offsets[:, None] + np.arange(min(-shift, 0), max(-shift, 0))
        ).ravel()
        shifted[boundary_idx[(boundary_idx >= 0) & (boundary_idx < len(values))]] = 0
        return shifted
