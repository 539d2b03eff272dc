"""Align two tokenizations with a two-pointer merge, vectorized across a batch of texts."""

from __future__ import annotations

import numpy as np

# Split long texts into chunks of about this many tokens so they do not become stragglers in the
# merge. A few tokens at each split point are probed for a boundary shared by both tokenizations.
_TOKENS_PER_CHUNK = 1024
_LOOKAHEAD_TOKENS = 6


def find_aligned_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the A and B tokens that share an end offset, in order.

    ``a_ends`` and ``b_ends`` are strictly increasing byte offsets into the same texts, and
    ``a_offsets`` delimits each text's A tokens. The state has one column per unfinished text: its A
    pointer, B pointer and A stop index. Each step advances the pointer whose token ends first. If
    both tokens end at the same offset, they are matched as a shared boundary and both advance.
    """
    a_to_b = np.full(len(a_ends), -1)
    state = _initial_state(a_ends, b_ends, a_offsets)
    while state.size:
        a, b, stop = state
        end_diff = a_ends.take(a) - b_ends.take(b)
        aligned = np.flatnonzero(end_diff == 0)
        a_to_b[a.take(aligned)] = b.take(aligned)
        a += end_diff <= 0
        b += end_diff >= 0
        if not (unfinished := a < stop).all():
            state = state.compress(unfinished, axis=1)
    matched = np.flatnonzero(a_to_b >= 0)
    return matched, a_to_b[matched]


def _initial_state(
    a_ends: np.ndarray, b_ends: np.ndarray, a_offsets: np.ndarray
) -> np.ndarray:
    bounds = [a_offsets]
    for text_idx in np.flatnonzero(np.diff(a_offsets) > _TOKENS_PER_CHUNK):
        start, stop = a_offsets[text_idx : text_idx + 2]
        split_points = np.arange(start + _TOKENS_PER_CHUNK, stop, _TOKENS_PER_CHUNK)
        candidates = (split_points[:, None] - np.arange(_LOOKAHEAD_TOKENS)).ravel()
        is_shared = (
            b_ends[np.searchsorted(b_ends, a_ends[candidates])] == a_ends[candidates]
        )
        bounds.append(candidates[is_shared] + 1)
    bounds = np.unique(np.concatenate(bounds))
    start_bytes = np.r_[0, a_ends][bounds[:-1]]
    return np.stack(
        [bounds[:-1], np.searchsorted(b_ends, start_bytes, "right"), bounds[1:]]
    )
