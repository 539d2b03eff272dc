"""Test BPE for parity with the tokenizers library and for lossless round trips."""

from __future__ import annotations

import json
import os
import struct
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartquote.llm import bpe, queries
from tests.llm.samples import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    table,
)

VOCABULARY_PATH = Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
EDGE_CASE_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "1",
    "é",
    "😀",
    "\x1c",
    "\x85",
    "\xa0",
    "\u0558",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(VOCABULARY_PATH))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(**bpe.parse_vocabulary(json.loads(VOCABULARY_PATH.read_text())))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.load_vocabulary(spark)


def encode_texts(codec: bpe.Codec, texts: list[str]) -> list[np.ndarray]:
    block = pa.array(["before", *texts, "after"])[1:-1]
    return [np.frombuffer(packed, "<u4") for packed in codec.encode(block)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=6) | st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"])
    ).map("".join)
)
def test_encoding_matches_library_and_round_trips(codec, library, text):
    (ids,) = encode_texts(codec, [text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


def test_block_splits_only_at_pretoken_boundaries(codec, library):
    parts = [
        "",
        "s",
        "1",
        ".",
        "'",
        " ",
        "\n",
        "é",
        "\xa0",
        "\u3000",
        "€",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = list(map("".join, product(parts, repeat=4)))
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids.tolist() for ids in encode_texts(codec, texts)] == expected


def test_full_pretoken_cache_does_not_affect_encoding(codec, library, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 8)
    text = " ".join(f"piece{chr(0x430 + n % 30)}" for n in range(90))
    assert encode_texts(codec, [text])[0].tolist() == library.encode(text).ids


def test_edge_case_documents_round_trip(spark, vocabulary, library):
    rows = make_edge_case_documents()
    encoded_df = bpe.encode(create_documents_df(spark, rows), vocabulary)
    decoded_df = bpe.decode(encoded_df, vocabulary, keep=["doc_id", "token_ids"])
    assert sort_rows(decoded_df.collect()) == sort_rows(
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    )


def test_decode_handles_null_unknown_and_partial_ids(spark, vocabulary, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    rows = [
        (1, None),
        (2, [64, None, -1, 10**6, 65]),
        (3, partial_emoji_ids),
        (4, [50256]),
    ]
    decoded_df = bpe.decode(
        table(spark, "doc_id long, token_ids array<int>", rows), vocabulary
    )
    assert dict(decoded_df.collect()) == {
        1: "",
        2: "ab",
        3: library.decode(partial_emoji_ids),
        4: "<|endoftext|>",
    }


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(create_documents_df(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, str(VOCABULARY_PATH.with_name("word_bpe_49k.json")))


def test_sample_digests_match_library(spark, sample_folder, library):
    folder = sample_folder(0.001)
    expected = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sort_rows(queries.token_digests(spark, folder).collect()) == sort_rows(
        expected
    )
