"""Choose bit partitions and thresholds for Hamming distance search over 64-bit fingerprints.

Uses the general pigeonhole principle from Qin et al., "GPH: Similarity Search in Hamming Space"
(2018). Split the bits into m partitions and assign each a threshold such that sum(threshold + 1)
equals max_distance + 1. Any two fingerprints within that distance are then within the threshold on
at least one partition. Partitions with threshold -1 are skipped. Every such plan finds all matching
pairs, so the statistics computed here affect only the search cost, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

BITS = 64

# Histograms are computed per slice of this many bits to bound their size.
_SLICE_BITS = 8

# Shuffling and sorting one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20


class BitPartition(NamedTuple):
    """A group of bit positions and the maximum Hamming distance of a candidate on those bits."""

    bits: tuple[int, ...]
    threshold: int


def bits_to_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def generate_flip_masks(bits: Sequence[int], max_flips: int) -> list[int]:
    """Return a mask for every subset of ``bits`` with at most ``max_flips`` elements."""
    return [
        bits_to_mask(subset)
        for k in range(max_flips + 1)
        for subset in combinations(bits, k)
    ]


def plan_search(fingerprints: DataFrame, max_distance: int) -> list[BitPartition]:
    """Choose the bit partitions to probe from statistics on all distinct ``fingerprint`` values."""
    correlation = _compute_bit_correlation(fingerprints)
    partitionings = [
        group_bits(correlation, n) for n in range(1, min(max_distance + 2, BITS) + 1)
    ]
    masks = {
        mask
        for partitions in partitionings
        for bits in partitions
        for mask in _build_slice_masks(bits)
    }
    histograms = _compute_histograms(fingerprints, masks)
    plans = []
    for partitions in partitionings:
        costs = [_estimate_costs(bits, histograms, max_distance) for bits in partitions]
        cost, thresholds = allocate_thresholds(costs, max_distance)
        plans.append(
            (
                cost,
                [
                    BitPartition(*part)
                    for part in zip(partitions, thresholds)
                    if part[1] >= 0
                ],
            )
        )
    return min(plans)[1]


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[tuple[int, ...]]:
    """Build evenly sized bit partitions by greedily adding the most correlated unassigned bit.

    Grouping redundant bits together keeps the other partitions selective.
    """
    affinity = np.abs(correlation) * (1 - np.eye(BITS))
    free_bits, partitions = list(range(BITS)), []
    for n_remaining in range(n_partitions, 0, -1):
        bits = []
        for _ in range(len(free_bits) // n_remaining):
            bits.append(
                free_bits.pop(
                    affinity[np.ix_(free_bits, bits or free_bits)].sum(axis=1).argmax()
                )
            )
        partitions.append(tuple(bits))
    return partitions


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the cheapest (cost, thresholds) with full recall, given each partition's costs.

    Uses dynamic programming over the partitions, with the running sum(threshold + 1) as state.
    """
    best = [(0.0, ()), *[(np.inf, ())] * (max_distance + 1)]
    for partition_costs in costs:
        alloc_costs = [0.0, *partition_costs]
        best = [
            min(
                (
                    best[budget - alloc][0] + alloc_costs[alloc],
                    (*best[budget - alloc][1], alloc - 1),
                )
                for alloc in range(budget + 1)
            )
            for budget in range(len(best))
        ]
    return best[-1]


def _build_slice_masks(bits: Sequence[int]) -> list[int]:
    return [bits_to_mask(bit_slice) for bit_slice in batched(bits, _SLICE_BITS)]


def _estimate_costs(
    bits: Sequence[int], histograms: dict[int, np.ndarray], max_threshold: int
) -> list[float]:
    """Estimate a partition's probe and verification cost per fingerprint at each threshold.

    Pairwise distances are exact within a slice. Slices are assumed to be independent.
    """
    distributions = []
    for values, counts in map(histograms.get, _build_slice_masks(bits)):
        distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
        weights = counts / max(counts.sum(), 1)
        distributions.append(
            np.bincount(distances.ravel(), np.outer(weights, weights).ravel(), 1)
        )
    candidates = counts.sum() * reduce(np.convolve, distributions)
    probes = np.cumsum([float(comb(len(bits), k)) for k in range(max_threshold + 1)])
    return [
        _PROBE_COST * probes[t] + candidates[: t + 1].sum()
        for t in range(max_threshold + 1)
    ]


def _compute_histograms(
    fingerprints: DataFrame, masks: set[int]
) -> dict[int, np.ndarray]:
    """Return the distinct masked fingerprint values and their counts for each mask."""
    value_counts = (
        fingerprints.withColumn("mask", explode(lit(sorted(masks)).cast("array<long>")))
        .groupBy("mask", expr("fingerprint & mask"))
        .count()
    )
    rows = np.array(sorted(value_counts.collect()), np.int64).reshape(-1, 3)
    return {mask: rows[rows[:, 0] == mask, 1:].T for mask in masks}


def _compute_bit_correlation(fingerprints: DataFrame) -> np.ndarray:
    """Return P(agree) - P(disagree) for every pair of bit positions across the fingerprints."""

    def sum_agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch[0].to_numpy().view(np.uint8), bitorder="little")
            signs = 2.0 * bits.reshape(-1, BITS) - 1
            sums += signs.T @ signs
        yield pa.record_batch({"cell": np.arange(sums.size), "agreement": sums.ravel()})

    values = fingerprints.select("fingerprint")
    partial_sums = values.mapInArrow(sum_agreements, "cell long, agreement double")
    totals = dict(partial_sums.groupBy("cell").sum("agreement").collect())
    sums = np.array([totals.get(cell, 0.0) for cell in range(BITS * BITS)]).reshape(
        BITS, BITS
    )
    return sums / max(sums[0, 0], 1)
