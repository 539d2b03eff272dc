"""Tests for passage deduplication against a sliding-window reference. All texts are synthetic."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

from cartquote.llm import queries, repeats
from cartquote.llm.repeats import locate_passages, remove_duplicate_passages
from cartquote.plans import joins
from tests.comparison import assert_tables_equal
from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def split_words_and_windows(text, size):
    words = (text or "").encode().split()
    return words, [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def remove_repeats_reference(rows, size):
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in split_words_and_windows(text, size)[1]:
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, windows = split_words_and_windows(text, size)
        starts = (
            i
            for i, w in enumerate(windows)
            if doc_id is not None and first_doc_ids[w] < doc_id
        )
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), deduplicated.decode(), len(removed_positions)


def assert_matches_reference(spark, rows, size, **options):
    docs = create_documents_df(spark, rows).repartition(3)
    result = remove_duplicate_passages(
        docs, window_words=size, keep_spacing=False, **options
    ).drop("removed")
    expected = list(remove_repeats_reference(rows, size))
    assert sort_rows(result.collect()) == sort_rows(expected)
    assert any(0 < num_removed < num_words for _, num_words, _, num_removed in expected)


def test_duplicates_edits_and_edge_cases_match_reference(spark):
    rng = Random(2)
    sources = [generate_text(rng, 300).split() for _ in range(4)] + [
        ["la"] * 300,
        ["a", "b", "c"] * 100,
    ]
    rows = make_edge_case_documents()
    for doc_id in rng.sample(range(-50, 500), 80):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.choice([0, rng.randrange(200)])
            words += rng.choice(sources)[
                start : start + rng.choice([49, 50, 51, 120, 300])
            ]
            words += generate_text(rng, rng.choice([0, 1, 30])).split()
        spaced_words = (word + rng.choice([" ", "\n", "\t\x0b "]) for word in words)
        rows.append((doc_id, "".join(spaced_words)))
    duplicate = " ".join(sources[0])
    rows += [
        (None, duplicate),
        (-99, duplicate),
        (-99, duplicate),
        (7000, rows[3][1]),
        (7000, duplicate),
    ]
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize(("size", "shard_passages"), [(1, 4096), (9, 2)])
def test_skewed_anchors_and_shards_match_reference(spark, size, shard_passages):
    rng = Random(size)
    rows = [
        (doc_id, " ".join([*rng.choices(["a", "A", "a b"], k=60), f"own{doc_id}"]))
        for doc_id in range(120)
    ]
    shared_text = generate_text(rng, 10)
    rows += [
        (200 + i, f"{generate_text(rng, 5)} {shared_text} {generate_text(rng, 5)}")
        for i in range(150)
    ]
    assert_matches_reference(spark, rows, size, shard_passages=shard_passages)


def test_matches_reference_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(repeats, "stored_lookup", repeats.materialize)
    session, rng = spark.newSession(), Random(3)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shared_text = generate_text(rng, 70)
    rows = [
        (doc_id, f"{generate_text(rng, doc_id % 7)} {shared_text}")
        for doc_id in range(40)
    ]
    assert_matches_reference(
        session, [*rows, rows[5], (None, shared_text), (41, None)], 50
    )


def test_preserves_whitespace_and_passthrough_columns(spark):
    rows = [
        (1, "one two three one two three"),
        (2, "\n Zero\tone two  three\nfour.\n"),
        (3, " "),
    ]
    docs = create_documents_df(spark, rows).withColumnRenamed("row", "removed")
    result = remove_duplicate_passages(
        docs, ["doc_id", "key", "text", "removed"], window_words=3
    )
    assert sorted(result.select("doc_id", "key", "text", "removed").collect()) == [
        (1, "extra", rows[0][1], []),
        (2, "extra", "\n Zero\tfour.\n", [(1, 4)]),
        (3, "extra", " ", []),
    ]
    passages = locate_passages(docs, 3).select(
        "key.doc_id", "start", "end", "first_doc"
    )
    assert sorted(passages.collect()) == [(1, 0, 3, 1), (1, 3, 6, 1), (2, 1, 4, 1)]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).collect() == []


def test_query_matches_duckdb_reference(spark, sample_folder):
    folder = sample_folder(0.01)
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.sql(queries.DEDUPLICATED_WORDS_SQL).to_arrow_table()
    assert any(expected["n_removed"].to_pylist())
    assert_tables_equal(queries.deduplicated_words(spark, folder), expected)
