"""Exact inner products of integer vectors using lookup tables (the Method of Four Russians).

A two's complement vector is a sum of *bit planes*, each a binary vector scaled by a power of two.
Eight dimensions of a plane pack into one byte, whose inner product with an anchor is one of the 256
subset sums of the anchor's eight corresponding components. No multiplication is needed.
"""

from __future__ import annotations

import numpy as np

DIMS_PER_GROUP = 8


def pack_planes(vectors: np.ndarray) -> list[bytes]:
    """Pack each vector into bytes ordered by bit plane and dimension group, sign plane first.

    Each vector stores only as many planes as its components require.
    """
    depths = [
        value.bit_length() + 1
        for value in np.maximum(vectors, ~vectors).max(axis=1).tolist()
    ]
    bits = (
        (vectors >> bit & 1).astype(np.uint8) for bit in reversed(range(max(depths)))
    )
    planes = np.stack(
        [np.packbits(plane, axis=1, bitorder="little") for plane in bits], axis=1
    )
    return [
        vector_planes[-depth:].tobytes() for vector_planes, depth in zip(planes, depths)
    ]


class PackedVectors:
    """A batch of vectors of equal ``width``, packed by :func:`pack_planes`."""

    def __init__(self, packed: list[bytes], width: int) -> None:
        self._planes = np.frombuffer(b"".join(packed), np.uint8).reshape(
            -1, width // DIMS_PER_GROUP
        )
        self._depths = np.fromiter(map(len, packed), np.int64) // (
            width // DIMS_PER_GROUP
        )
        self._ends = np.cumsum(self._depths)

    def planes(self, row_indices: np.ndarray) -> np.ndarray:
        """Return bytes indexed by (row, plane, group), sign-extending rows with fewer planes."""
        depths = self._depths[row_indices, None]
        offsets_from_end = np.minimum(np.arange(depths.max(), 0, -1), depths)
        return self._planes.take(
            self._ends[row_indices, None] - offsets_from_end, axis=0
        )


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Build a (group, byte, anchor) lookup table summing the components each byte's bits select.

    Lookups are memory-bound, so the table uses the smallest dtype that fits a full plane's sum.
    """
    dtype = np.min_scalar_type(-1 - np.abs(anchors.astype(object)).sum(axis=1).max())
    components = anchors.T.reshape(-1, DIMS_PER_GROUP, len(anchors)).astype(
        dtype, order="C"
    )
    sums = np.zeros((len(components), 1 << DIMS_PER_GROUP, len(anchors)), dtype)
    for bit in range(DIMS_PER_GROUP):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + components[:, bit, None]
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Compute the inner product matrix, with a row per packed vector and a column per anchor."""
    n_vectors, depth, n_groups = planes.shape
    scores = np.zeros((n_vectors, sums.shape[2]), _select_score_dtype(sums, depth))
    for plane in range(depth):
        plane_scores = sums[0].take(planes[:, plane, 0], axis=0)
        for group in range(1, n_groups):
            plane_scores += sums[group].take(planes[:, plane, group], axis=0)
        scores <<= 1
        scores += plane_scores if plane else -plane_scores
    return scores


def _select_score_dtype(sums: np.ndarray, depth: int) -> np.dtype:
    """Choose a score dtype that cannot overflow, falling back to Python integers above 64 bits."""
    if 8 * sums.itemsize + depth <= 32:
        return np.dtype(np.int32)
    max_abs_score = int(np.abs(sums).max(axis=1).sum(axis=0).max()) << depth
    return np.result_type(np.int64, sums.dtype, np.min_scalar_type(-1 - max_abs_score))
