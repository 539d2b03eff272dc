"""Tests for hard negative mining against a brute-force integer reference implementation."""

from __future__ import annotations

from math import floor, inf, isfinite, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cartquote.llm.bit_planes import (
    PackedVectors,
    inner_products,
    pack_planes,
    subset_sums,
)
from cartquote.llm.hard_negatives import TILE_BYTES, mine_hard_negatives
from tests.llm.samples import table

SCHEMA = "vec_id long, label string, embedding array<double>"


def build_planes(vectors):
    return PackedVectors(pack_planes(vectors), vectors.shape[1]).planes(
        np.arange(len(vectors))
    )


@pytest.mark.parametrize("depth", [1, 2, 9, 28, 29, 30, 31, 32, 50, 64])
def test_lookup_table_inner_products_are_exact(depth):
    limit = 1 << depth - 1
    vectors = np.random.default_rng(depth).integers(-limit, limit, (50, 24))
    vectors[:2] = [[-limit], [limit - 1]]
    vectors[25:] >>= np.arange(25)[:, None]
    scores = inner_products(subset_sums(vectors[:7]), build_planes(vectors))
    assert (scores == vectors.astype(object) @ vectors[:7].T).all()


def test_bit_depth_is_chosen_per_vector():
    vectors = np.repeat([[0], [-128], [127], [128], [1 << 40]], 16, axis=1)
    assert [len(packed) // 2 for packed in pack_planes(vectors)] == [1, 8, 8, 9, 42]


@pytest.mark.parametrize("depth", [9, 16, 17, 24, 25, 32, 33, 34])
@pytest.mark.parametrize("total", [0, 127, 128, 2**15 - 1, 2**15, 2**31 - 1, 2**31])
def test_anchors_at_dtype_boundaries_do_not_overflow(depth, total):
    anchors = np.diff(np.arange(17) * total // 16) * np.array([[1], [-1]])
    vectors = np.repeat([[-1 << depth - 1], [(1 << depth - 1) - 1], [-1]], 16, axis=1)
    scores = inner_products(subset_sums(anchors), build_planes(vectors))
    assert (scores == vectors.astype(object) @ anchors.T).all()


def mine_reference_negatives(rows):
    valid_rows = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector, *(vector or ())) and all(
            map(isfinite, vector)
        ):
            row = label, [floor(256 * x) for x in vector]
            if all(abs(x) < 1 << 63 for x in row[1]):
                valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    for anchor, (label, vector) in valid_rows.items():
        scores = {
            i: sum(x * y for x, y in zip(vector, row[1]))
            for i, row in valid_rows.items()
        }
        in_range_ids = {i for i, score in scores.items() if -1 << 63 <= score < 1 << 63}
        ranked = sorted(in_range_ids - {anchor}, key=lambda i: (-scores[i], i))
        for positive in [
            i for i in ranked if valid_rows[i][0] == label and anchor % 5 == 0
        ][:5]:
            negative_ids = (i for i in ranked if valid_rows[i][0] != label)
            pos_score = scores[positive]
            hard_ids = [
                i
                for i in negative_ids
                if 30 * pos_score <= 100 * scores[i] <= 90 * pos_score
            ]
            for rank, negative in enumerate(hard_ids[:10], 1):
                yield anchor, positive, rank, negative, pos_score, scores[negative]


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 16_000])
def test_edge_cases_and_ties_match_reference(spark, tile_bytes):
    rng = Random(1)
    shared = [[rng.uniform(-1, 1) for _ in range(11)] for _ in range(4)]
    rows = [
        (
            i,
            rng.choice("aaabc"),
            rng.choice([*shared, [rng.gauss() for _ in range(11)]]),
        )
        for i in range(-20, 380)
    ]
    edge_cases = [
        None,
        [],
        [1.0, None],
        [nan],
        [inf],
        [-inf],
        [1e30],
        [0.5],
        [0.0] * 11,
        [4e6, -4e6],
    ]
    rows += [(400 + 5 * i, "a", vector) for i, vector in enumerate(edge_cases)]
    rows += [(None, "a", shared[0]), (500, None, shared[0]), (505, "alone", shared[0])]
    rows += [
        rows[20],
        (5, "", shared[1]),
        (510, "a", [3e6, -4e6]),
        (511, "b", [2e6, -1e6]),
    ]
    rows += [(515, "a", [1e9, 1.0]), (516, "b", [6e8]), (520, "b", [3e16, -3e16, 3e16])]
    embeddings = table(spark, SCHEMA, rows)
    result = mine_hard_negatives(
        embeddings, expr("vec_id % 5 = 0"), tile_bytes=tile_bytes
    )
    expected = sorted(mine_reference_negatives(rows))
    assert sorted(result.collect()) == expected and len(expected) > 1000
    assert max(row[-1] for row in expected) * 100 > 1 << 63
    assert any(
        (positive, negative) == (515, 516)
        for _, positive, _, negative, _, _ in expected
    )


def test_score_band_bounds_are_inclusive(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((n, "b", [float(n)]) for n in (29, 30, 90, 91)),
    ]
    result = mine_hard_negatives(
        table(spark, SCHEMA, rows), expr("vec_id = 0"), scale=1
    )
    assert sorted(result.collect()) == [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)]


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(table(spark, SCHEMA, []), lit(True)).collect() == []
