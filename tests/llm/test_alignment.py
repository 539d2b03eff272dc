"""Test cross-tokenizer alignment against the tokenizer libraries and sets of byte offsets."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cartquote.llm import alignment, queries
from cartquote.llm.lockstep import find_aligned_tokens
from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

TEXTS = [
    "Hello, world! It's 2025.",
    "  two spaces before and after  ",
    "special <|endoftext|> <s> </s> <unk> <0x41> strings",
    "a▁b is spelled with the piece marker",
    "漢字と😀 naïve\x00� \r\n\ttabs",
    " ",
    "17 27",
]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return alignment.load_tokenizers(spark)


@pytest.fixture(scope="module")
def align_plainly():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        if tokenizer_b.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace("▁", " ").encode()

    def align(text):
        b = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b)) != f" {text}".encode():
            return [], [], []
        a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ends = {
            end: j
            for j, end in enumerate(accumulate(len(get_piece_bytes(n)) for n in b))
        }
        a_ends = enumerate(accumulate(map(len, a.tokens)))
        return a.ids, b, [(i, b_ends[end]) for i, end in a_ends if end in b_ends]

    return align


@given(
    st.lists(st.lists(st.sampled_from(["", "a", "b", "ab"]), max_size=12), max_size=6)
)
def test_merge_links_exactly_the_shared_end_offsets(texts):
    boundaries = [
        boundary for text in texts for boundary in ([*text, "ab"] if text else [])
    ]
    a, b = (
        np.flatnonzero([side in boundary for boundary in boundaries]) + 1
        for side in "ab"
    )
    sizes = [sum("a" in boundary for boundary in text) + bool(text) for text in texts]
    a_links, b_links = find_aligned_tokens(a, b, np.array([0, *accumulate(sizes)]))
    assert list(a[a_links]) == list(b[b_links]) == sorted(set(a) & set(b))


def test_tokens_and_links_match_reference(spark, tokenizers, align_plainly):
    rows = [*enumerate(TEXTS), *make_edge_case_documents()]
    expected = []
    for doc_id, text in rows:
        a, b, links = align_plainly(text)
        expected.append((doc_id, a, b, [i for i, _ in links], [j for _, j in links]))
    aligned_df = alignment.align_texts(create_documents_df(spark, rows), tokenizers)
    assert sort_rows(aligned_df.collect()) == sort_rows(expected)
    assert expected[3] == (3, [], [], [], []) and expected[2][1]


def test_tokenizer_agreement_matches_reference(spark, tmp_path, align_plainly):
    random = Random(5)
    rows = [
        *enumerate(TEXTS + [generate_text(random, 80) for _ in range(40)]),
        *make_edge_case_documents(),
    ]
    create_documents_df(spark, rows).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    aligned = [align_plainly(text) for _, text in rows]
    counts = Counter((a[i], b[j]) for a, b, links in aligned for i, j in links)
    max_counts = {b: count for (_, b), count in reversed(counts.most_common())}

    expected = []
    for (doc_id, _), (a, b, links) in zip(rows, aligned):
        groups = ";".join(
            "|".join(
                ",".join(map(str, ids)) for ids in (a[i + 1 : k + 1], b[j + 1 : m + 1])
            )
            for (i, j), (k, m) in pairwise([(-1, -1), *links])
        )
        n_best = sum(counts[a[i], b[j]] == max_counts[b[j]] for i, j in links)
        count_sum = sum(counts[a[i], b[j]] for i, j in links)
        digest = groups and sha256(groups.encode()).hexdigest()
        expected.append(
            (doc_id, len(a), len(b), len(links), len(links), n_best, count_sum, digest)
        )
    result_df = queries.tokenizer_agreement(spark, str(tmp_path))
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    tie_counts = Counter(
        b for (_, b), count in counts.items() if count == max_counts[b]
    )
    assert max(tie_counts.values()) > 1


def test_unseen_token_pairs_score_zero(spark, tokenizers):
    empty_df, nonempty_df = (
        alignment.align_texts(create_documents_df(spark, rows), tokenizers, ["pairs"])
        for rows in ([], [(1, "the cat")])
    )
    counts = alignment.count_pairs(empty_df, tokenizers)
    assert alignment.score_links(empty_df, counts, tokenizers).collect() == []
    assert alignment.score_links(nonempty_df, counts, tokenizers).collect() == [
        (1, 2, 0, 0)
    ]


def test_output_column_overwrites_passthrough_column_with_same_name(spark, tokenizers):
    docs_df = create_documents_df(spark, [(1, "the cat")]).withColumnRenamed(
        "key", "n_a"
    )
    aligned_df = alignment.align_texts(
        docs_df, tokenizers, ["n_a"], keep=["n_a", "count"]
    )
    assert aligned_df.first().asDict() == {"count": "extra", "n_a": 2}
