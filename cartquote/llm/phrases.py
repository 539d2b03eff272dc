"""Split batches of texts into segments and match passages with an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartquote.llm.arrays import (
    hash_slices,
    mix64,
    find_segment_indices,
    texts_to_bytes,
)

SEGMENTS_TYPE = "array<struct<start: int, n_words: int, anchor: long, content: long>>"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
_HASH_BASE = 0x9E3779B97F4A7C15


def split_into_segments(texts: pa.Array, window: int) -> pa.Array:
    """Split each text into runs of windows with the same ``anchor``, each with a content hash.

    A window's anchor is its minimizer: the smallest hash among its n-grams, where n is a third of
    the window size. It depends only on the window's words, and adjacent windows usually share it.
    """
    data, offsets = texts_to_bytes(texts)
    word_bounds = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    offsets = np.searchsorted(word_bounds[::2], offsets)
    hashes = _PhraseHashes(hash_slices(data, word_bounds[::2], word_bounds[1::2]))
    positions = np.arange(offsets[-1])
    window_starts = np.flatnonzero(
        positions + window <= np.repeat(offsets[1:], np.diff(offsets))
    )
    ngram_size = -(-window // 3)
    n_ngrams = window - ngram_size + 1
    ngram_hashes = hashes.of(
        positions[: max(len(positions) - ngram_size + 1, 0)], ngram_size
    )
    anchors = _sliding_minimum(ngram_hashes, n_ngrams)[window_starts]

    is_start = (np.diff(window_starts, prepend=-2) != 1) | (
        np.diff(anchors, prepend=anchors[:1]) != 0
    )
    is_start |= np.diff(find_segment_indices(offsets, window_starts), prepend=-1) != 0
    # Cap the segment length, since periodic text can keep the same anchor indefinitely.
    is_start |= (
        window_starts - np.maximum.accumulate(window_starts * is_start)
    ) % n_ngrams == 0
    first_windows = np.flatnonzero(is_start)
    starts = window_starts[first_windows]
    sizes = np.diff(first_windows, append=len(window_starts)) + window - 1
    fields = {
        "start": (starts - offsets[find_segment_indices(offsets, starts)]).astype(
            np.int32
        ),
        "n_words": sizes.astype(np.int32),
        "anchor": anchors[first_windows].view(np.int64),
        "content": hashes.of(starts, sizes).view(np.int64),
    }
    segments = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), segments)


class _PhraseHashes:
    """Polynomial rolling hash of any word range, computed from prefix sums."""

    def __init__(self, words: np.ndarray) -> None:
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.cumprod(np.full_like(words, _HASH_BASE)), out=self._sums[1:]
        )
        self._inverses = np.cumprod(np.full_like(words, pow(_HASH_BASE, -1, 1 << 64)))

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + sizes] - self._sums[starts]) * self._inverses[starts]
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def find_passages(
    passages: pa.Array, texts: pa.Array
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (text index, start word, end word, passage index) for every passage occurrence.

    Both inputs must contain words separated by single spaces. The Aho-Corasick alphabet has one
    symbol per distinct passage word, plus one for all out-of-vocabulary words.
    """
    passages, texts = (pc.split_pattern(strings, " ") for strings in (passages, texts))
    vocab = passages.flatten().unique()

    def encode_words(word_lists: pa.Array) -> Iterator[tuple[int, ...]]:
        word_ids = (
            pc.index_in(word_lists.flatten(), vocab).fill_null(len(vocab)).to_numpy()
        )
        for start, end in pairwise(word_lists.offsets.to_pylist()):
            yield tuple(word_ids[start:end].tolist())

    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for passage_idx, word_ids in enumerate(encode_words(passages)):
        automaton.add_word(word_ids, passage_idx)
    automaton.make_automaton()
    sizes = passages.value_lengths().to_pylist()
    for text_idx, word_ids in enumerate(encode_words(texts) if sizes else ()):
        for last_word_idx, passage_idx in automaton.iter(word_ids):
            yield text_idx, last_word_idx + 1 - sizes[
                passage_idx
            ], last_word_idx + 1, passage_idx


def remove_word_ranges(
    text: bytes, bounds: Sequence[int], keep_spacing: bool
) -> tuple[int, bytes]:
    """Return the original word count and the text without the [start, end) ranges in ``bounds``."""
    words = _WORD_WITH_TRAILING_SPACE.findall(text) if keep_spacing else text.split()
    offsets = [0, *bounds, len(words)]
    remaining_words = chain.from_iterable(
        words[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    if keep_spacing:
        return len(words), text[: len(text) - len(text.lstrip())] + b"".join(
            remaining_words
        )
    return len(words), b" ".join(remaining_words)
