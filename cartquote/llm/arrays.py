"""Vectorized word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# UTF-8 (lead byte, length) for Latin-1 symbols, general punctuation and symbols, and emoji.
_UTF8_SYMBOL_SEQUENCES = ((0xC2, 2), (0xE2, 3), (0xF0, 4))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one UTF-8 buffer of newline-terminated texts and their boundary offsets."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    _, offsets, data = lines.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(lines) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of alphanumeric runs. ``data`` must be valid UTF-8."""
    in_word = _IS_WORD_BYTE.take(data)
    for lead_byte, length in _UTF8_SYMBOL_SEQUENCES:
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Map ascending ``positions`` to the indices of their segments, as delimited by ``offsets``."""
    return np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(positions, offsets))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each entire slice, reading eight bytes at a time."""
    windows = _sliding_uint64_view(data)
    lengths = ends - starts
    prefixes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = combine_hashes(lengths.astype(np.uint64), prefixes)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        first_chunks = np.cumsum(counts) - counts
        slice_ids = np.repeat(long_indices, counts)
        offsets = 8 * (
            np.arange(1, len(slice_ids) + 1) - np.repeat(first_chunks, counts)
        )
        masks = _LOW_BYTE_MASKS.take(lengths[slice_ids] - offsets, mode="clip")
        chunk_hashes = combine_hashes(
            ~offsets.astype(np.uint64), windows[starts[slice_ids] + offsets] & masks
        )
        hashes[long_indices] += np.add.reduceat(chunk_hashes, first_chunks)
    return hashes


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and prefix hashes for each size (max 8 bytes), skipping shorter words."""
    prefixes = _sliding_uint64_view(data)[starts]
    lengths = ends - starts
    word_indices = [np.flatnonzero(lengths >= size) for size in sizes]
    hashes = [
        mix64(prefixes[idx] & _LOW_BYTE_MASKS[size])
        for idx, size in zip(word_indices, sizes)
    ]
    return np.concatenate(word_indices), np.concatenate(hashes)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_hashes(
    hashes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching values in ``hashes`` and in the sorted array ``targets``."""
    prefilter = np.zeros(1 << 18, bool)
    prefilter[targets >> 46] = True
    candidates = np.flatnonzero(prefilter.take((hashes >> 46).view(np.int64)))
    target_indices = np.searchsorted(targets, hashes[candidates]) % max(len(targets), 1)
    is_match = targets[target_indices] == hashes[candidates]
    return candidates[is_match], target_indices[is_match]


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the element-wise pairs of two arrays. Values must be below 2**31."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
