"""Find substrings repeated across a host's pages using a suffix array over their tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartquote.llm.arrays import (
    find_hashes,
    hash_slices,
    mix64,
    find_segment_indices,
    texts_to_bytes,
)

_BLOCK_START = np.uint64(1)
_MULTIPLIER = np.uint64(0x100000001B3)


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling; return order and ranks.

    Tokens are ordered by first occurrence. Suffixes with the same first ``depth`` tokens share a
    rank and keep their stream order. If ``depth`` equals the stream length, there are no ties.
    """
    size = len(tokens)
    ranks = pa.array(tokens).dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    order, prefix_length = _stable_argsort(ranks), 1
    while prefix_length < min(depth, size):
        step = min(prefix_length, depth - prefix_length)
        by_second_half = np.r_[
            np.arange(size - step, size), order[order >= step] - step
        ]
        order = by_second_half[_stable_argsort(ranks[by_second_half])]
        rank_pairs = ranks << 32
        rank_pairs[:-step] |= ranks[step:]
        ranks[order] = np.cumsum(np.diff(rank_pairs[order], prepend=0) != 0)
        prefix_length += step
    return order, ranks[order]


def _stable_argsort(ranks: np.ndarray) -> np.ndarray:
    return np.sort(ranks << 32 | np.arange(len(ranks))) & 0xFFFFFFFF


class PageStream:
    """Pages concatenated into a single token stream. Each page is a text with one line per block.

    Each block is prefixed with a sentinel token, repeated to pad the block to a *window* of
    ``width`` tokens, so that a short block still matches when it is repeated in full. Longer
    repeated substrings are detected through the windows they contain.
    """

    def __init__(self, pages: pa.Array, width: int) -> None:
        data, offsets = texts_to_bytes(pages)
        ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        starts = np.r_[0, ends + 1][:-1]
        last_word_indices = np.flatnonzero(data[ends] == ord("\n"))
        self._block_sizes = np.diff(last_word_indices, prepend=-1)
        cum_padding = np.cumsum(np.maximum(width - self._block_sizes, 1))
        self._block_ends = last_word_indices + cum_padding + 1
        self._tokens = np.full(self._block_ends.max(initial=0), _BLOCK_START)
        word_positions = np.arange(len(ends)) + np.repeat(
            cum_padding, self._block_sizes
        )
        self._tokens[word_positions] = hash_slices(data, starts, ends)
        self.block_offsets = np.searchsorted(ends[last_word_indices], offsets)
        page_offsets = np.r_[0, self._block_ends][self.block_offsets]
        self._page_nos = find_segment_indices(
            page_offsets, np.arange(len(self._tokens))
        )
        self._page_ends = page_offsets[1:]
        self._width = width

    def recurring_windows(self, min_pages: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and page counts of windows found in at least ``min_pages`` pages."""
        order, ranks = build_suffix_array(self._tokens, self._width)
        within_page = self._is_within_page(order)
        order = order[within_page]
        ranks = ranks[within_page]
        is_first = np.diff(ranks, prepend=0) != 0
        is_new_page = is_first | (np.diff(self._page_nos[order], prepend=0) != 0)
        page_counts = np.bincount(ranks[is_new_page])[ranks[is_first]]
        is_frequent = page_counts >= min_pages
        return (
            self._window_hashes()[order[is_first][is_frequent]],
            page_counts[is_frequent],
        )

    def occurrences(
        self, sorted_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching window's start offset, page index and index in ``sorted_hashes``."""
        starts, hash_indices = find_hashes(self._window_hashes(), sorted_hashes)
        within_page = self._is_within_page(starts)
        return (
            starts[within_page],
            self._page_nos[starts[within_page]],
            hash_indices[within_page],
        )

    def coverage(self, starts: np.ndarray) -> np.ndarray:
        """Return the fraction of each block's words covered by the windows at ``starts``."""
        covered = np.zeros(len(self._tokens), bool)
        for offset in range(self._width):
            covered[starts + offset] = True
        bounds = self._block_ends - self._block_sizes, self._block_ends
        count_at_start, count_at_end = np.searchsorted(np.flatnonzero(covered), bounds)
        return (count_at_end - count_at_start) / self._block_sizes

    def _is_within_page(self, starts: np.ndarray) -> np.ndarray:
        return starts + self._width <= self._page_ends[self._page_nos[starts]]

    def _window_hashes(self) -> np.ndarray:
        hashes = np.zeros(max(len(self._tokens) - self._width + 1, 0), np.uint64)
        for offset in range(self._width):
            hashes *= _MULTIPLIER
            hashes += self._tokens[offset : offset + len(hashes)]
        return mix64(hashes)
