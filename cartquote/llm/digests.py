"""Similarity digests built from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte window of a
text is ranked by the rarity of its entropy score. The rarest window in each run of 64 gains one
popularity point, and windows with at least 16 points are selected as features. 16-byte windows are
selected similarly, to cover short texts and short shared passages. Features are inserted into a
chain of 2048-bit Bloom filters, 160 per filter. The similarity of two digests is the overlap of
their filters beyond that expected by chance.

Each input row produces one output row, including duplicates and null ids. Null text is treated as
empty and has an empty digest. A text shorter than the smallest window is used as a single feature.
Long texts get longer chains and are processed in chunks. Ties in rarity go to the first window.
Empty input produces empty output, and a result column replaces a ``keep`` column of the same name.
No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from cartquote.llm.arrays import hash_slices, find_segment_indices, texts_to_bytes
from cartquote.llm.frames import map_texts

WINDOW = 64
SHORT_WINDOW = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropy scores range from 0 to 1000. Windows below 100 are treated as uninformative padding.
_SCORES = np.arange(1001)
_PADDING_SCORE = 100
_PROSE_SCORE = 640

# Popularity window size per feature size. A feature needs a quarter that many popularity points.
_POPULARITY_WINDOW_SIZES = {WINDOW: 64, SHORT_WINDOW: 32}

_PART_BYTES = 1 << 16
_POSITION_BITS = 20
_NO_WINDOW = np.uint32(0xFFFFFFFF)


def _rank_entropy_scores(frequencies: np.ndarray) -> np.ndarray:
    """Rank entropy scores from rarest to most common, with padding scores last."""
    return np.argsort(np.lexsort([frequencies, _SCORES < _PADDING_SCORE])).astype(
        np.uint32
    )


# Prose entropy is unimodal, so scores get rarer with distance from the mode. Unlike an empirical
# precedence table, this fixed one keeps digests comparable across corpora.
PROSE_PRECEDENCE = _rank_entropy_scores(-np.abs(_SCORES - _PROSE_SCORE))

# The bytes in a short window are seldom all distinct, so higher entropy ranks as rarer.
_SHORT_PRECEDENCE = _rank_entropy_scores(-_SCORES)


def entropy_scores(data: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Compute rolling entropy scores, updating incrementally as bytes enter and exit the window."""
    if len(data) < window:
        return np.zeros(0, np.int32)
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, window):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    # c * log2(c) in fixed point (1/65536 of a score), to avoid floating-point drift in the sum.
    counts = np.arange(window + 1)
    scale = (1000 << 16) / (window * np.log2(window))
    increments = np.diff(
        np.rint(scale * counts * np.log2(np.maximum(counts, 1))).astype(np.int32)
    )
    deltas = increments.take(matches_before)
    deltas[window:] -= increments.take(matches_after[:-window])
    return 1000 - (np.cumsum(deltas, dtype=np.int32)[window - 1 :] >> 16)


def _is_window_within_text(
    size: int, offsets: np.ndarray, window: int = WINDOW
) -> np.ndarray:
    """Return a mask of the positions whose window lies within a single text."""
    valid_mask = np.ones(size, bool)
    valid_mask[np.maximum(offsets[1:, None] - np.arange(1, window + 1), 0)] = False
    return valid_mask


def _select_feature_windows(
    data: np.ndarray, offsets: np.ndarray, window: int, precedence: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield feature start offsets. Texts are padded so no popularity window spans two of them."""
    valid_mask = _is_window_within_text(len(data), offsets, window)
    popularity_window = _POPULARITY_WINDOW_SIZES[window]
    for chunk_start in range(0, len(data), _PART_BYTES):
        context_start = max(chunk_start - popularity_window, 0)
        scores = entropy_scores(
            data[
                context_start : chunk_start + _PART_BYTES + popularity_window + window
            ],
            window,
        )
        starts = np.flatnonzero(valid_mask[context_start:][: len(scores)])
        padded_positions = starts + popularity_window * np.cumsum(
            np.diff(starts, prepend=-2) != 1
        )
        rolling_min = np.full(
            padded_positions.max(initial=0) + popularity_window + 1, _NO_WINDOW
        )
        rolling_min[padded_positions] = precedence.take(
            scores[starts]
        ) << _POSITION_BITS | starts.astype(np.uint32)
        for level in range(popularity_window.bit_length() - 1):
            rolling_min = np.minimum(
                rolling_min[: -(1 << level)], rolling_min[1 << level :]
            )
        run_bounds = np.flatnonzero(
            np.r_[True, rolling_min[1:] != rolling_min[:-1], True]
        )
        selected = rolling_min[
            run_bounds[:-1][np.diff(run_bounds) >= popularity_window // 4]
        ]
        starts = (selected[selected != _NO_WINDOW] % (1 << _POSITION_BITS)).astype(
            np.int64
        ) + context_start
        yield starts[(starts >= chunk_start) & (starts < chunk_start + _PART_BYTES)]


def digest_block(
    texts: pa.Array, precedence: np.ndarray = PROSE_PRECEDENCE
) -> list[bytes]:
    """Compute each text's digest as a serialized chain of Bloom filters."""
    data, offsets = texts_to_bytes(texts)
    text_lengths = np.diff(offsets) - 1
    spans = [
        np.stack([offsets[:-1], offsets[1:] - 1])[
            :, (text_lengths > 0) & (text_lengths < SHORT_WINDOW)
        ]
    ]
    for window, ranks in ((SHORT_WINDOW, _SHORT_PRECEDENCE), (WINDOW, precedence)):
        feature_starts = _select_feature_windows(data, offsets, window, ranks)
        spans += [np.stack([starts, starts + window]) for starts in feature_starts]
    spans = np.hstack(spans)
    starts, ends = spans[:, np.argsort(spans[0], kind="stable")]
    text_indices = find_segment_indices(offsets, starts)
    hashes = hash_slices(data, starts, ends)

    # Deduplicate features within each text, keeping the first occurrence.
    order = np.argsort(hashes, kind="stable")
    duplicates = order[1:][
        (np.diff(hashes[order]) == 0) & (np.diff(text_indices[order]) == 0)
    ]
    hashes = np.delete(hashes, duplicates)
    text_indices = np.delete(text_indices, duplicates)

    feature_counts = np.bincount(text_indices, minlength=len(texts))
    chain_offsets = np.r_[0, np.cumsum(-(-feature_counts // FEATURES_PER_FILTER))]
    feature_indices = (
        np.arange(len(hashes))
        - (np.cumsum(feature_counts) - feature_counts)[text_indices]
    )
    filter_indices = (
        chain_offsets[text_indices] + feature_indices // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [filters[start:end].tobytes() for start, end in pairwise(chain_offsets)]


def likeness(first: bytes, second: bytes) -> float:
    """Return the chance-corrected overlap of two digests as a fraction of the larger set-bit count.

    The similarity is 1 for identical digests, including empty ones, and 0 for unrelated texts.
    """
    if first == second or not first or not second:
        return float(first == second)
    short_chain, long_chain = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in sorted((first, second), key=lambda digest: (len(digest), digest))
    )
    short_popcounts, long_popcounts = (
        np.bitwise_count(chain).sum(1, float) for chain in (short_chain, long_chain)
    )
    shared_bits = 0.0
    for bloom_filter, popcount in zip(short_chain, short_popcounts):
        expected = popcount * long_popcounts / FILTER_BITS
        stddev = np.sqrt(
            expected * (1 - popcount / FILTER_BITS) * (1 - long_popcounts / FILTER_BITS)
        )
        excess = np.bitwise_count(long_chain & bloom_filter).sum(1) - expected
        max_overlap = np.minimum(popcount, long_popcounts)
        # Insertions shift the chain, so one filter's features may span several in the other digest.
        shared_bits += min(
            popcount,
            (max_overlap * excess / (max_overlap - expected))[
                excess > 2 + 4 * stddev
            ].sum(),
        )
    return min(shared_bits, long_popcounts.sum()) / max(
        short_popcounts.sum(), long_popcounts.sum()
    )


def _encode_base64(digest: bytes) -> str:
    return base64.b64encode(digest).decode()


def measure_precedence(docs: DataFrame) -> np.ndarray:
    """Build a precedence table from entropy score frequencies across all windows in a corpus.

    Use this for non-prose text. Digests are only comparable if built with the same table.
    """

    def compute_histogram(texts: pa.Array) -> list:
        data, offsets = texts_to_bytes(texts)
        scores = entropy_scores(data)
        scores = scores[_is_window_within_text(len(data), offsets)[: len(scores)]]
        return [[np.bincount(scores), *[None] * (len(texts) - 1)]]

    block_histograms = map_texts(docs, compute_histogram, "counts array<long>", keep=())
    score_counts = dict(
        block_histograms.select(posexplode("counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return _rank_entropy_scores(
        np.array([score_counts.get(score, 0) for score in _SCORES])
    )


def fingerprint_texts(
    docs: DataFrame,
    versus: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    precedence: np.ndarray = PROSE_PRECEDENCE,
) -> DataFrame:
    """Return the ``keep`` columns and ``fingerprint``, the Base64-encoded digest of ``text``.

    Each text column named in ``versus`` adds ``<name>_fingerprint`` and ``near_<name>``, its
    similarity to ``text``.
    """

    def compute_fingerprints(*columns: pa.Array) -> list:
        texts = pa.concat_arrays(columns).dictionary_encode()
        dictionary_digests = digest_block(texts.dictionary, precedence)
        text_digests, *comparison_digests = (
            [dictionary_digests[index] for index in indices]
            for indices in texts.indices.to_numpy().reshape(len(columns), -1)
        )
        results = [list(map(_encode_base64, text_digests))]
        for digests in comparison_digests:
            results += [
                list(map(_encode_base64, digests)),
                list(map(likeness, text_digests, digests)),
            ]
        return results

    comparison_fields = (
        f"{name}_fingerprint string, near_{name} double" for name in versus
    )
    result_ddl = ", ".join(["fingerprint string", *comparison_fields])
    return map_texts(docs, compute_fingerprints, result_ddl, keep, ("text", *versus))


def compare_fingerprints(
    pairs: DataFrame, first: str, second: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``likeness``, the similarity of two fingerprint columns."""

    def compute_similarity(*columns: pa.Array) -> list:
        digests = (map(base64.b64decode, column.to_pylist()) for column in columns)
        return [list(map(likeness, *digests))]

    return map_texts(
        pairs, compute_similarity, "likeness double", keep, (first, second)
    )
