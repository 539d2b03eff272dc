"""Toxicity severity scoring with cumulative-link ordinal regression.

A text's score is the sum of the weights of its distinct words and word stems, and the probability
that its grade exceeds k is ``sigmoid(score - threshold[k])``. All grades share the weights; only
the increasing thresholds differ. Grade 0 is non-toxic. Scores are not normalized by length, so
harmless text cannot dilute an insult. A stem is any prefix of three to eight bytes; training
selects the lengths that suit a language, so the model generalizes to unseen forms of an insult.

Scoring returns one row per input row, including duplicates and null ids, without a shuffle. A
null or empty text scores 0. Long texts are not truncated. Ties resolve to the lower grade.
Empty input gives empty output, and result columns overwrite ``keep`` columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, xxhash64

from cartquote.functions.columns import named_columns
from cartquote.llm.arrays import (
    distinct_pairs,
    find_hashes,
    hash_prefixes,
    hash_slices,
    find_segment_indices,
    texts_to_bytes,
    find_word_bounds,
)
from cartquote.llm.descent import minimize
from cartquote.llm.frames import map_texts, stored_lookup
from cartquote.plans.scratch import materialize, scratch_scope

MAX_EXAMPLES = 30_000

_STEM_BYTES = range(3, 9)
_L1_PENALTY = 0.5
_NUM_ITERATIONS = 300

# Select a feature if its texts' mean grade is this many standard errors above the overall mean.
_MIN_TREND = 3.0


class SeverityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the thresholds between consecutive grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


class _TrainingSet(NamedTuple):
    """A sparse binary text-by-feature matrix in coordinate format, with a grade per text."""

    features: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.grades))


def train_on_grades(
    docs: DataFrame, grades: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SeverityModel:
    """Fit a model to ``grades``, which holds a ``doc_id`` and a non-negative integer ``grade``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and
    all features significantly associated with higher grades. Label rows with nulls are ignored,
    and a document with several labels takes the highest. Texts are deduplicated. If no label is
    above 0, the model predicts every text as non-toxic.
    """
    return _fit(_sample_training_set(docs, grades, max_examples))


def train_on_flags(
    docs: DataFrame, flags: DataFrame, levels: int = 3, max_examples: int = MAX_EXAMPLES
) -> SeverityModel:
    """Fit a model like :func:`train_on_grades`, from a binary ``toxic`` flag per ``doc_id``.

    An initial binary fit scores the toxicity of each flagged text. Those texts are bucketed by
    score quantile into ``levels`` grades, and the final model is fitted to these grades.
    """
    grades = flags.selectExpr("doc_id", "sign(CAST(toxic AS int)) AS grade")
    examples = _sample_training_set(docs, grades, max_examples)
    is_flagged = examples.grades > 0
    if is_flagged.any():
        scores = examples.scores(_fit(examples).weights)[is_flagged]
        bin_edges = np.quantile(scores, np.arange(1, levels) / levels)
        examples.grades[is_flagged] += np.unique(
            np.searchsorted(bin_edges, scores), return_inverse=True
        )[1]
    return _fit(examples)


def predict_severity(
    docs: DataFrame, model: SeverityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the model's predictions for each ``text``.

    ``expected_severity`` is the mean grade and ``grade`` the median. ``toxic_probability`` is the
    probability of any grade above 0, and ``is_toxic`` is true when it exceeds 0.5.
    """
    is_nonzero = model.weights != 0
    features = model.features[is_nonzero]
    weights = model.weights[is_nonzero]
    thresholds = model.thresholds

    def predict_batch(texts: pa.Array) -> list:
        rows, columns = _filter_known_features(*_extract_text_features(texts), features)
        scores = np.bincount(rows, weights[columns], len(texts))
        exceedance_probs = _sigmoid(scores[:, None] - thresholds)
        grades = (exceedance_probs > 0.5).sum(axis=1)
        return [
            exceedance_probs.sum(axis=1),
            grades,
            exceedance_probs[:, :1].sum(axis=1),
            grades > 0,
        ]

    output_schema = "expected_severity double, grade int, toxic_probability double, is_toxic boolean"
    return map_texts(docs, predict_batch, output_schema, keep)


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and stem."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    starts, ends = find_word_bounds(data)
    rows = find_segment_indices(offsets, starts)
    word_indices, stem_hashes = hash_prefixes(data, starts, ends, _STEM_BYTES)
    return (
        np.r_[rows, rows[word_indices]],
        np.r_[hash_slices(data, starts, ends), stem_hashes],
    )


def _filter_known_features(
    rows: np.ndarray, hashes: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    found, columns = find_hashes(hashes, features)
    return distinct_pairs(rows[found], columns)


def _to_list_array(rows: np.ndarray, values: np.ndarray, num_rows: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _extract_feature_sets(texts: pa.Array) -> list:
    rows, hashes = _extract_text_features(texts)
    features, columns = np.unique(hashes, return_inverse=True)
    rows, columns = distinct_pairs(rows, columns)
    return [_to_list_array(rows, features[columns], len(texts))]


@scratch_scope()
def _sample_training_set(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> _TrainingSet:
    labels = (
        grades.where("doc_id IS NOT NULL AND grade >= 0")
        .groupBy("doc_id")
        .agg(*named_columns(grade="CAST(max(grade) AS int)"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(stored_lookup(labels), "doc_id")
    examples = materialize(
        labelled_docs.withColumn("content", xxhash64("text", "grade")).dropDuplicates(
            ["content"]
        )
    )
    features = _select_features_by_trend(examples)

    def encode_features(texts: pa.Array) -> list:
        return [
            _to_list_array(
                *_filter_known_features(*_extract_text_features(texts), features),
                len(texts),
            )
        ]

    encoded = map_texts(
        examples, encode_features, "columns array<long>", ["content", "grade"]
    )
    table = encoded.orderBy("content").limit(max_examples).toArrow()
    feature_indices = table["columns"].combine_chunks()
    rows = np.repeat(np.arange(len(feature_indices)), feature_indices.value_lengths())
    return _TrainingSet(
        features,
        rows,
        feature_indices.flatten().to_numpy(),
        np.array(table["grade"], int),
    )


def _select_features_by_trend(examples: DataFrame) -> np.ndarray:
    """Select features associated with toxicity or higher grades (Cochran-Armitage trend test)."""
    trend_exprs = []
    for outcome in ("sign(grade)", "grade"):
        summary = examples.selectExpr(
            "count(*)", f"avg({outcome})", f"var_pop({outcome})"
        )
        num_examples, mean, outcome_variance = (value or 0 for value in summary.first())
        variance_expr = (
            f"{outcome_variance}D * count(*) * (1 - count(*) / {num_examples or 1})"
        )
        trend_exprs.append(
            f"try_divide(sum({outcome} - {mean}D), sqrt({variance_expr}))"
        )
    selected_features = (
        map_texts(
            examples, _extract_feature_sets, "features array<long>", keep=["grade"]
        )
        .select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            *named_columns(
                texts="count(*)", trend=f"round(greatest({', '.join(trend_exprs)}), 6)"
            )
        )
        .where(f"texts > 1 AND trend >= {_MIN_TREND}")
    )
    return np.sort(
        selected_features.select("feature")
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _fit(examples: _TrainingSet) -> SeverityModel:
    """Maximise the likelihood under an L1 penalty, which leaves most weights at zero.

    The parameters are the weights, the first threshold and the logarithms of the gaps between
    thresholds, which keeps the thresholds ordered.
    """
    num_features = len(examples.features)
    grades = examples.grades
    num_thresholds = grades.max(initial=0)
    if not num_thresholds:
        return SeverityModel(examples.features, np.zeros(num_features), np.zeros(0))

    def compute_gaps(params: np.ndarray) -> np.ndarray:
        return np.exp(params[num_features + 1 :])

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.r_[params[num_features], compute_gaps(params)])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = examples.scores(params)
        bounds = np.r_[-np.inf, compute_thresholds(params), np.inf]
        # The likelihood F(upper) - F(lower) is F(upper) (1 - F(lower)) (1 - exp(lower - upper)).
        gap_term = (1 / np.expm1(np.minimum(np.diff(bounds), 100)))[grades]
        grad_lower = _sigmoid(bounds[grades] - scores) + gap_term
        grad_upper = _sigmoid(bounds[grades + 1] - scores) - 1 - gap_term
        grad_weights = -np.bincount(
            examples.columns, (grad_lower + grad_upper)[examples.rows], num_features
        )
        grad_thresholds = (
            np.bincount(grades, grad_lower)[1:] + np.bincount(grades, grad_upper)[:-1]
        )
        return np.r_[
            grad_weights,
            np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, compute_gaps(params)],
        ]

    penalties = np.r_[np.full(num_features, _L1_PENALTY), np.zeros(num_thresholds)]
    params = minimize(
        compute_gradient,
        np.zeros(num_features + num_thresholds),
        penalties,
        _NUM_ITERATIONS,
    )
    return SeverityModel(
        examples.features, params[:num_features], compute_thresholds(params)
    )
