"""Apply BPE merges in rank order.

The symbols of a piece form a doubly linked list, and a priority queue orders adjacent pairs by
merge rank, leftmost first. Stale entries, whose pair has changed since being queued, are skipped.
Pieces of any length can use a binary heap in O(n log n). Short pieces are very common, so they are
vectorized: each queue is a row of one array, and all queues are popped at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from cartquote.llm.arrays import mix64, find_segment_indices

# A short-piece queue entry packs the merge rank (high bits) and the pair's position (low bits).
_POSITION_BITS = 5
SHORT_PIECE_LENGTH = 1 << _POSITION_BITS

_SLOT_BITS = 18
_NO_ENTRY = np.iinfo(np.int32).max
_NO_SYMBOL = -1


def build_merge_tables(
    pairs: Sequence[tuple[int, int]], merged_ids: Sequence[int]
) -> dict:
    """Build the :class:`MergeTable` arguments from id pairs and their merged ids, in rank order."""
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    sorted_entries = sorted(
        (left << 32 | right, rank) for (left, right), rank in ranks.items()
    )
    keys, key_ranks = np.array([*sorted_entries, (np.iinfo(np.int64).max, 0)]).T.copy()
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    slots[_hash_to_slot(keys)] = np.arange(len(keys))
    slots[np.bincount(_hash_to_slot(keys), minlength=len(slots)) > 1] = -1
    results = np.array(merged_ids, np.int64)
    return dict(
        ranks=ranks, keys=keys, key_ranks=key_ranks, slots=slots, results=results
    )


def _hash_to_slot(keys: np.ndarray) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) >> (64 - _SLOT_BITS)).view(np.int64)


class MergeTable:
    """Maps pairs to merge ranks (as a dict and an array-backed hash table) and ranks to merged ids."""

    def __init__(
        self,
        ranks: dict[tuple[int, int], int],
        keys: np.ndarray,
        key_ranks: np.ndarray,
        slots: np.ndarray,
        results: np.ndarray,
    ) -> None:
        self._ranks, self._results = ranks, results
        self._keys = keys
        self._key_ranks = key_ranks
        self._slots = slots

    def apply(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a single piece and return its token ids."""
        get_rank = self._ranks.get
        ranks = map(get_rank, pairwise(symbols))
        queue = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        # One sentinel terminates both ends of the list, since it is also at index -1.
        symbols = [*symbols, _NO_SYMBOL]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        while queue:
            rank, left = heappop(queue)
            right = next_idx[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left] = merged = self._results.item(rank)
            symbols[right] = _NO_SYMBOL
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
                heappush(queue, (rank, prev_idx[left]))
            if (rank := get_rank((merged, symbols[successor]))) is not None:
                heappush(queue, (rank, left))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def apply_to_all(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the merges to concatenated pieces and return their token ids and offsets.

        Each piece must have 1 to ``SHORT_PIECE_LENGTH`` symbols.
        """
        sizes = np.diff(offsets)
        positions = np.arange(len(symbols))
        piece_idx = find_segment_indices(offsets, positions)
        symbols, local_positions = (
            np.r_[symbols, _NO_SYMBOL],
            np.r_[positions - offsets[piece_idx], 0],
        )
        prev_idx = np.r_[positions - 1, -1]
        next_idx = np.r_[positions + 1, -1]
        prev_idx[offsets[:-1]] = next_idx[offsets[1:] - 1] = -1
        latest_entries = np.full(len(symbols), _NO_ENTRY, np.int32)

        def refresh_entries(left: np.ndarray) -> np.ndarray:
            ranks = self._ranks_of(symbols[left] << 32 | symbols[next_idx[left]])
            entries = np.where(
                ranks < 0, _NO_ENTRY, ranks << _POSITION_BITS | local_positions[left]
            )
            latest_entries[left] = entries
            return entries

        # Each merge pops one entry and pushes two, so a queue needs at most twice the piece length.
        queues = np.full((len(sizes), 2 * sizes.max(initial=1)), _NO_ENTRY, np.int32)
        queues[piece_idx, local_positions[:-1]] = refresh_entries(positions)
        flat_queues = queues.reshape(-1)
        width = queues.shape[1]
        active = np.arange(len(sizes))
        next_free = active * width + sizes - 1
        while len(active):
            min_idx = active * width + queues.take(active, axis=0).argmin(axis=1)
            popped, flat_queues[min_idx] = flat_queues[min_idx], _NO_ENTRY
            has_entry = popped != _NO_ENTRY
            left = offsets[active] + (popped & SHORT_PIECE_LENGTH - 1) * has_entry
            valid = np.flatnonzero(has_entry & (latest_entries[left] == popped))
            merging, left, active = active[valid], left[valid], active[has_entry]
            right = next_idx[left]
            symbols[left] = self._results.take(popped[valid] >> _POSITION_BITS)
            symbols[right], latest_entries[right] = _NO_SYMBOL, _NO_ENTRY
            next_idx[left] = successor = next_idx[right]
            prev_idx[successor] = left
            flat_queues[min_idx[valid]] = refresh_entries(prev_idx[left])
            flat_queues[next_free[merging]] = refresh_entries(left)
            next_free[merging] += 1
        token_positions = np.flatnonzero(symbols != _NO_SYMBOL)
        return symbols[token_positions], token_positions.searchsorted(offsets)

    def _ranks_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up each pair's rank, or -1 if absent. Only hash collisions need a binary search."""
        key_idx = self._slots.take(_hash_to_slot(keys))
        collisions = np.flatnonzero(key_idx < 0)
        key_idx[collisions] = self._keys.searchsorted(keys[collisions])
        return np.where(
            self._keys.take(key_idx) == keys, self._key_ranks.take(key_idx), -1
        )
