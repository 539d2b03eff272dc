"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging.

Sequences are concatenated into one array and delimited by ``offsets``. Each has an implicit OUTSIDE
tag before its first token and after its last. A token has one feature id per feature template.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from cartquote.llm.arrays import find_segment_indices
from cartquote.llm.descent import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class LinearChainCRF(NamedTuple):
    """Per-feature emission weights for BEGIN and INSIDE, and the tag transition matrix."""

    weights: np.ndarray
    transitions: np.ndarray


def emissions(weights: np.ndarray, features: Iterable[np.ndarray]) -> np.ndarray:
    """Compute emission scores for each token and tag, with the OUTSIDE score fixed at 0."""
    scores = sum(weights.take(feature_ids, axis=0) for feature_ids in features)
    return np.c_[np.zeros(len(scores)), scores]


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    l1: float = 0.2,
    l2: float = 0.1,
    steps: int = 60,
) -> LinearChainCRF:
    """Fit a CRF on short tagged sequences by maximizing the regularized conditional likelihood."""
    active_features, compact_ids = np.unique(np.stack(features), return_inverse=True)
    lengths = np.diff(offsets)
    seq_ids = find_segment_indices(offsets, np.arange(len(tags)))
    timesteps = np.arange(len(tags)) - offsets[seq_ids]
    padded_tags = np.full((lengths.max() + 2, len(lengths)), OUTSIDE)
    padded_tags[timesteps + 1, seq_ids] = tags
    observed_counts = np.bincount(
        (3 * padded_tags[:-1] + padded_tags[1:]).ravel(), minlength=9
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        # Padding is forced to OUTSIDE, so it adds equally to observed and expected transition counts.
        scores = np.tile([0, -np.inf, -np.inf], (lengths.max() + 1, len(lengths), 1))
        scores[timesteps, seq_ids] = emissions(params[9:].reshape(-1, 2), compact_ids)
        tag_probs, expected_counts = marginals(scores, params[:9].reshape(3, 3))
        residuals = tag_probs[timesteps, seq_ids] - np.eye(3)[tags]
        weight_grads = [
            np.bincount(
                compact_ids.ravel(), np.tile(residuals[:, tag], len(compact_ids))
            )
            for tag in (BEGIN, INSIDE)
        ]
        return (
            np.r_[
                expected_counts.ravel() - observed_counts, np.ravel(weight_grads, "F")
            ]
            + l2 * params
        )

    params = minimize(
        compute_gradient, np.zeros(9 + 2 * len(active_features)), l1, steps, rate=0.3
    )
    weights = np.zeros((feature_count, 2), np.float32)
    weights[active_features] = params[9:].reshape(-1, 2)
    return LinearChainCRF(weights, params[:9].reshape(3, 3))


def marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm.

    ``scores`` is indexed by (timestep, sequence, tag).
    """
    emission_factors = np.exp(scores)
    transition_factors = np.exp(transitions)
    forward = np.zeros((len(scores) + 1, *scores.shape[1:]))
    forward[0, :, OUTSIDE] = 1
    for t, factor in enumerate(emission_factors):
        predicted = forward[t] @ transition_factors
        factor /= (predicted * factor) @ np.ones((3, 1))
        forward[t + 1] = predicted * factor
    backward = np.ones(scores.shape[1:])
    expected_counts = np.zeros((3, 3))
    for t in reversed(range(len(scores))):
        weighted_backward = emission_factors[t] * backward
        expected_counts += transition_factors * (forward[t].T @ weighted_backward)
        forward[t + 1] *= backward
        backward = weighted_backward @ transition_factors.T
    return forward[1:], expected_counts


def decode(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for all sequences.

    A span can be tagged BEGIN/INSIDE only if that scores at least as well as OUTSIDE. Tokens whose
    upper bound on this gain is negative must be OUTSIDE, so Viterbi runs only on the remaining spans.
    """
    gains = transitions - transitions[OUTSIDE, OUTSIDE]
    continuation_gain = gains[BEGIN:, BEGIN:].max()
    boundary_gain = (
        gains[OUTSIDE, BEGIN:].max() + gains[BEGIN:, OUTSIDE].max() - continuation_gain
    )
    cum_gain = np.r_[
        0,
        np.cumsum(np.maximum(scores[:, BEGIN], scores[:, INSIDE]) + continuation_gain),
    ]
    max_gain = (
        np.maximum.accumulate(cum_gain[::-1])[-2::-1]
        - np.minimum.accumulate(cum_gain)[:-1]
    )
    candidates = np.flatnonzero(max_gain + boundary_gain > -1e-3)
    is_boundary = (np.diff(candidates) > 1) | (
        np.diff(find_segment_indices(offsets, candidates)) > 0
    )
    tags = np.full(len(scores), OUTSIDE)
    transition_scores = transitions.tolist()
    for span in np.split(candidates, np.flatnonzero(is_boundary) + 1):
        tags[span] = viterbi(scores[span].tolist(), transition_scores)
    return tags


def viterbi(scores: list[list[float]], transitions: list[list[float]]) -> list[int]:
    """Return the highest-scoring tags for one sequence. Ties prefer OUTSIDE, then BEGIN."""
    path_scores, backpointers = [0.0, -np.inf, -np.inf], []
    for token_scores in [*scores, [0.0] * 3]:
        candidates = [
            [path_scores[prev] + transitions[prev][tag] for prev in TAGS]
            for tag in TAGS
        ]
        backpointers.append([incoming.index(max(incoming)) for incoming in candidates])
        path_scores = [
            max(incoming) + score for incoming, score in zip(candidates, token_scores)
        ]
    path = [OUTSIDE]
    for prev_tags in reversed(backpointers[1:]):
        path.append(prev_tags[path[-1]])
    return path[:0:-1]
