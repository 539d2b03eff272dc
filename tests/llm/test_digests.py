"""Test similarity digests against a reference implementation and on edited texts."""

from __future__ import annotations

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartquote.llm import digests
from cartquote.llm.arrays import hash_slices
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)


def compute_reference_digest(text: str) -> bytes:
    data = np.frombuffer(text.encode(), np.uint8)
    spans = [(0, len(data))] if 0 < len(data) < 16 else []
    for window, run_length in ((16, 32), (64, 64)):
        scores = digests.entropy_scores(data, window)
        ranks = (digests.PROSE_PRECEDENCE[scores] if window == 64 else -scores).tolist()
        popularity = Counter(
            min(
                range(max(run_start, 0), min(run_start + run_length, len(ranks))),
                key=ranks.__getitem__,
            )
            for run_start in range(1 - run_length, len(ranks))
            if ranks
        )
        spans += [
            (start, start + window)
            for start in popularity
            if 4 * popularity[start] >= run_length
        ]
    bounds = np.array(sorted(spans), int).reshape(-1, 2).T
    hashes = list(dict.fromkeys(hash_slices(data, *bounds).tolist()))
    bloom_filters = np.zeros((-(-len(hashes) // 160), 2048), bool)
    for i, feature_hash in enumerate(hashes):
        bloom_filters[i // 160, [feature_hash >> 11 * n & 2047 for n in range(5)]] = (
            True
        )
    return np.packbits(bloom_filters).tobytes()


def test_rolling_entropy_matches_per_window_entropy():
    data = (generate_text(Random(1), 60) + "a" * 80).encode() + bytes(range(100))
    expected = [
        -sum(n / 64 * log2(n / 64) for n in Counter(data[start : start + 64]).values())
        * 1000
        / 6
        for start in range(len(data) - 63)
    ]
    assert digests.entropy_scores(np.frombuffer(data, np.uint8)) == pytest.approx(
        expected, abs=1
    )


def test_digests_match_reference_across_chunk_boundaries(monkeypatch):
    random = Random(2)
    texts = [
        generate_text(random, n_words) for n_words in (0, 1, 9, 12, 2500, 0, 30, 200)
    ]
    texts += ["x" * size for size in (15, 16, 17, 63, 64, 65, 500)]
    monkeypatch.setattr(digests, "_PART_BYTES", 333)
    assert digests.digest_block(pa.array(texts)) == [
        compute_reference_digest(text) for text in texts
    ]


def test_similarity_is_proportional_to_text_overlap(spark):
    random = Random(3)
    text = generate_text(random, 6000)
    other = generate_text(random, 6000)
    third = len(text) // 3
    shared, replacement = text[:-third], other[:third]
    edits = [text, shared + replacement, replacement + shared, text[:third], other]
    pairs_df = table(
        spark, "doc_id long, text string, edit string", [(0, text, e) for e in edits]
    )
    fingerprints_df = digests.fingerprint_texts(pairs_df, versus=["edit"])
    columns = "edit_fingerprint", "fingerprint"
    scores_df = digests.compare_fingerprints(
        fingerprints_df, *columns, keep=["near_edit"]
    )
    scores, recomputed_scores = zip(*scores_df.collect())
    assert (
        scores
        == recomputed_scores
        == pytest.approx([1, 2 / 3, 2 / 3, 1 / 3, 0], abs=0.1)
    )
    assert (scores[0], scores[-1]) == (1, 0)


def test_short_edited_text_similarity_matches_bit_count_reference():
    random = Random(4)
    texts = [
        generate_text(random, 40).encode("ascii", "ignore")[:80].decode()
        for _ in range(50)
    ]
    edits = [text[:54] + other[:26] for text, other in zip(texts, texts[1:])]
    for pair in zip(
        digests.digest_block(pa.array(texts)), digests.digest_block(pa.array(edits))
    ):
        left, right = (int.from_bytes(digest) for digest in pair)
        min_bits, max_bits = sorted((left.bit_count(), right.bit_count()))
        chance_overlap = min_bits * max_bits / 2048
        adjusted_overlap = ((left & right).bit_count() - chance_overlap) / (
            min_bits - chance_overlap
        )
        assert (
            0
            < digests.likeness(*pair)
            == pytest.approx(adjusted_overlap * min_bits / max_bits)
        )


def test_fingerprints_edge_case_documents(spark):
    rows = digests.fingerprint_texts(
        create_documents_df(spark, make_edge_case_documents()), versus=["text"]
    ).collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_documents()
    ]
    assert [row.fingerprint == "" for row in rows] == [True, True, *[False] * 7]
    assert len({row.fingerprint for row in rows}) == 7 and {
        row.near_text for row in rows
    } == {1}
    assert digests.fingerprint_texts(create_documents_df(spark, [])).collect() == []


def test_measured_precedence_ranks_most_frequent_entropy_last_before_padding(spark):
    precedence = digests.measure_precedence(
        create_documents_df(spark, [(1, "abcdefgh" * 50), (2, None)])
    )
    assert precedence[500] == 900 and precedence[:100].min() == 901
