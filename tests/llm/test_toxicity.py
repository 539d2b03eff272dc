"""Tests for the ordinal regression toxicity model on held-out texts. All insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartquote.llm import toxicity
from cartquote.llm.frames import read_table
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
)

WORDS_BY_GRADE = ([""], ["grumble", "meh"], ["nitwit", "dolt"], ["vermin", "wretch"])


def make_graded_texts(ids: range) -> list[tuple[int, str, int]]:
    rng = Random(ids.start)
    grades = rng.choices(range(4), weights=[5, 2, 2, 1], k=len(ids))
    return [
        (
            doc_id,
            f"{generate_text(rng, 20)} “{rng.choice(WORDS_BY_GRADE[grade]).upper()}”!",
            grade,
        )
        for doc_id, grade in zip(ids, grades)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_graded_texts(range(600))
    edge_case_labels = [(None, 3), (0, None), (900, 0), (905, 0), (905, 0), (12345, 2)]
    labels = table(
        spark, "doc_id long, grade int", [(r[0], r[2]) for r in rows] + edge_case_labels
    )
    docs = create_documents_df(
        spark, [row[:2] for row in rows] + make_edge_case_documents()
    )
    return toxicity.train_on_grades(docs, labels)


def test_predicts_held_out_grades_and_expected_severity(spark, model):
    rows = make_graded_texts(range(1000, 1200))
    predictions = toxicity.predict_severity(
        create_documents_df(spark, [row[:2] for row in rows]), model
    ).collect()
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    assert [row.grade for row in predictions] == [row[2] for row in rows]
    assert max(abs(row.expected_severity - row.grade) for row in predictions) < 0.4
    assert all(
        row.is_toxic == (row.toxic_probability > 0.5) == (row.grade > 0)
        for row in predictions
    )


def compute_reference_probabilities(score: float, thresholds) -> np.ndarray:
    return np.diff(
        [0, *(1 / (1 + np.exp(score - threshold)) for threshold in thresholds), 1]
    )


def test_fit_is_local_minimum_of_reference_loss():
    rng = np.random.default_rng(0)
    features = rng.random((400, 5)) < 0.4
    grades = np.searchsorted(
        [1, 2, 4], features @ [0, 1, 2, 3, -1] + rng.logistic(size=400)
    )
    fitted = toxicity._fit(
        toxicity._TrainingSet(np.arange(5), *np.nonzero(features), grades)
    )

    def loss(params):
        scored = zip(features @ params[:5], grades)
        likelihoods = [
            compute_reference_probabilities(score, params[5:])[grade]
            for score, grade in scored
        ]
        return 0.5 * np.abs(params[:5]).sum() - np.log(likelihoods).sum()

    optimum = np.r_[fitted.weights, fitted.thresholds]
    assert all(
        loss(optimum + step) > loss(optimum)
        for step in np.r_[np.eye(8), -np.eye(8)] / 50
    )


def test_scores_match_reference_and_ties_resolve_to_lower_grade(spark):
    weights = {"aa": 1.0, "bb": 0.5, "cc": 2.5}
    thresholds = np.array([1.0, 2.0, 3.5])
    hashes = toxicity._extract_text_features(pa.array(list(weights)))[1]
    order = np.argsort(hashes)
    model = toxicity.SeverityModel(
        hashes[order], np.array([*weights.values()])[order], thresholds
    )
    texts = ["aa", "AA, bb aa", "cc bb", "cc bb aa", "dd"]
    predictions = toxicity.predict_severity(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    for text, row in zip(texts, predictions):
        probs = compute_reference_probabilities(
            sum(w for word, w in weights.items() if word in text), thresholds
        )
        assert row.expected_severity == pytest.approx(probs @ range(4))
        assert row.toxic_probability == pytest.approx(1 - probs[0])
    assert [row.grade for row in predictions] == [0, 1, 2, 3, 0]


def test_severity_trained_on_binary_labels_correlates_with_insult_count(spark):
    rng = Random(8)
    insults = "grumble nitwit dolt vermin wretch oaf lout cad".split()
    counts = rng.choices(range(5), weights=[8, 1, 1, 1, 1], k=900)
    rows = [
        (
            doc_id,
            " ".join([generate_text(rng, 20), *rng.sample(insults, count)]),
            min(count, 1),
        )
        for doc_id, count in enumerate(counts)
    ]
    schema = "doc_id long, text string, toxic int"
    train_df = table(spark, schema, rows[:600])
    test_df = table(spark, schema, rows[600:])
    predictions = toxicity.predict_severity(
        test_df.where("toxic = 1"), toxicity.train_on_flags(train_df, train_df)
    )
    pairs = [
        (counts[row.doc_id], row.expected_severity) for row in predictions.collect()
    ]
    assert np.corrcoef(np.transpose(pairs))[0, 1] > 0.85


def test_edge_cases_are_non_toxic_and_long_text_does_not_dilute_severity(spark, model):
    rows = [
        *make_edge_case_documents(),
        (1, generate_text(Random(1), 40_000) + " vermin"),
    ]
    predictions = toxicity.predict_severity(
        create_documents_df(spark, rows), model, keep=["doc_id", "grade"]
    ).collect()
    assert [(row.doc_id, row.grade) for row in predictions] == [
        (n, 3 * (n == 1)) for n, _ in rows
    ]


def test_unseen_word_forms_are_classified_by_short_or_long_stem(spark):
    rng = Random(2)
    label_by_stem = {"zug": 1, "wombleg": 1, "womblet": 0, "zun": 0}
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 9)} {stem}{rng.randbytes(3).hex()}",
            label_by_stem[stem],
        )
        for doc_id, stem in enumerate(list(label_by_stem) * 60)
    ]
    schema = "doc_id long, text string, toxic int"
    train_df = table(spark, schema, rows[:160])
    test_df = table(spark, schema, rows[160:])
    predictions = toxicity.predict_severity(
        test_df, toxicity.train_on_flags(train_df, train_df), keep=["toxic"]
    )
    assert predictions.where("is_toxic != (toxic = 1)").isEmpty()


def test_model_trained_without_labels_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = toxicity.train_on_flags(
        empty_df, table(spark, "doc_id long, toxic int", [])
    )
    assert toxicity.predict_severity(empty_df, model).collect() == []
    prediction = toxicity.predict_severity(
        create_documents_df(spark, [(1, "vermin")]), model
    ).first()
    assert tuple(prediction) == (1, 0, 0, 0, False)


def test_predicts_labels_of_held_out_sample_documents(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder(0.1), name) for name in ("documents", "labels")
    )
    model = toxicity.train_on_flags(docs, labels.where("doc_id % 4 != 0"))
    test_df = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    predictions = toxicity.predict_severity(test_df, model, keep=["toxic"])
    outcomes = predictions.selectExpr("toxic", "int(is_toxic) AS rejected")
    rejection_rates = dict(outcomes.groupBy("toxic").avg("rejected").collect())
    assert len(model.thresholds) == 3
    assert rejection_rates[1] > 0.8 and rejection_rates[0] < 0.01
