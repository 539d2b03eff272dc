"""Align the output of two tokenizers on the same texts for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE whose input is prefixed with a space. Tokenizer B is a SentencePiece
model, which adds that prefix itself. Both treat special token strings as plain text. An A token and
a B token that end at the same byte offset form a *link*. Links split the text into *groups* that
cover the same bytes on both sides, and are found by :mod:`cartquote.llm.lockstep`. Aggregating link
counts over a corpus gives the most frequently aligned A token for each B token.

Each input row produces one output row and is included in the counts, even duplicates and rows with
null ids. A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip
it. Long texts are not truncated. All pairs tied for the highest count are marked as best. Empty
input produces empty output. Only ``text`` and the ``keep`` columns are read, and an output column
replaces a ``keep`` column with the same name.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm import bpe
from cartquote.llm.frames import map_blocks, map_texts
from cartquote.llm.lockstep import find_aligned_tokens
from cartquote.sources import files

DEFAULT_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

_COLUMN_TYPES = {
    **dict.fromkeys(("a_ids", "b_ids", "a_links", "b_links"), "array<int>"),
    **dict.fromkeys(("n_a", "n_b", "n_groups"), "long"),
    "groups": "string",
    "pairs": "binary",
}


def load_tokenizers(
    spark: SparkSession, a_path: str | None = None, b_path: str | None = None
) -> Broadcast:
    """Load and broadcast a byte-level BPE (``tokenizers`` format) and a SentencePiece model.

    Each path may be a local path or a URI. They default to ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """

    def read_model(path: str | None, default_filename: str) -> bytes:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_filename)
        return files.read_bytes(
            spark, path if "://" in path else f"file://{os.path.abspath(path)}"
        )

    codec_args = bpe.parse_vocabulary(
        json.loads(read_model(a_path, bpe.DEFAULT_VOCABULARY))
    )
    sp_model = SentencePieceProcessor(
        model_proto=read_model(b_path, DEFAULT_SENTENCEPIECE_MODEL)
    )
    a_size = len(codec_args["strings"])
    b_size = sp_model.get_piece_size()
    sections = (a_size, ","), (a_size, "|"), (b_size, ","), (b_size, ";")
    return spark.sparkContext.broadcast(
        {
            "codec": codec_args | {"specials": {}},
            "pieces": sp_model,
            "a_bytes": codec_args["strings"],
            "b_bytes": pa.array(
                [_piece_to_bytes(sp_model, token_id) for token_id in range(b_size)]
            ),
            "numerals": pa.array(
                [f"{i}{sep}" for size, sep in sections for i in range(size)]
            ),
            "pair_type": np.dtype("<u4" if a_size * b_size < 1 << 32 else "<i8"),
        }
    )


def _piece_to_bytes(sp_model: SentencePieceProcessor, token_id: int) -> bytes:
    piece = sp_model.id_to_piece(token_id)
    if sp_model.is_byte(token_id):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def align_texts(
    docs_df: DataFrame,
    tokenizers: Broadcast,
    columns: Sequence[str] = ("a_ids", "b_ids", "a_links", "b_links"),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Align each ``text`` without a shuffle, returning ``keep`` and the requested ``columns``.

    * ``a_ids``, ``b_ids``: token ids; ``n_a``, ``n_b``: token counts.
    * ``a_links``, ``b_links``: positions of the linked tokens, i.e. the last token of each group.
    * ``groups``: ids by group, formatted as ``a1,a2|b1;a3|b2,b3``; ``n_groups``: group count.
    * ``pairs``: linked id pairs, packed for :func:`count_pairs` and :func:`score_links`.
    """

    def align_batch(texts: pa.Array) -> list:
        alignment = _Alignment(texts, tokenizers.value)
        return [getattr(alignment, name) for name in columns]

    output_schema = ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)
    return map_texts(docs_df, align_batch, output_schema, keep)


def count_pairs(aligned_df: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Count links per ``(a_id, b_id)``; ``is_best`` flags the highest ``count`` for each ``b_id``.

    In a linked pair, one token's bytes are a suffix of the other's. The row count is therefore
    roughly bounded by the total size of the vocabularies in bytes, regardless of corpus size.
    """
    b_size = len(tokenizers.value["b_bytes"])
    pair_dtype = tokenizers.value["pair_type"]

    def count_batch_pairs(batches):
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch["pairs"].to_pylist()), pair_dtype)
            pair_counts = np.unique(pairs, return_counts=True)
            yield pa.record_batch(
                [col.astype(np.int64) for col in pair_counts], ["pair", "count"]
            )

    counts_df = (
        aligned_df.select("pairs")
        .mapInArrow(count_batch_pairs, "pair long, count long")
        .groupBy(
            *named_columns(a_id=f"INT(pair DIV {b_size})", b_id=f"INT(pair % {b_size})")
        )
        .agg(*named_columns(count="sum(count)"))
    )
    return with_columns(
        counts_df, is_best="count = max(count) OVER (PARTITION BY b_id)"
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    tokenizers: Broadcast,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each text's links against :func:`count_pairs` output from this or another corpus.

    Returns the ``keep`` columns, ``n_links``, ``n_best`` (links marked as best) and ``count_sum``.
    A pair missing from ``counts_df`` has a count of 0 and is not considered best.
    """
    b_size = len(tokenizers.value["b_bytes"])
    pair_dtype = tokenizers.value["pair_type"]
    # Safe to collect: the table size is bounded by the vocabularies (see count_pairs).
    counts = counts_df.selectExpr(
        f"a_id * {b_size}L + b_id AS pair", "is_best", "count"
    ).toArrow()
    pair_index = pd.Index(counts["pair"].to_numpy().astype(pair_dtype))
    metrics = [np.r_[counts[name].to_numpy(), 0] for name in ("is_best", "count")]
    lookup = aligned_df.sparkSession.sparkContext.broadcast((pair_index, metrics))

    def score_batch(packed: pa.Array) -> list:
        pair_index, metrics = lookup.value
        n_links = pc.binary_length(packed).to_numpy() // pair_dtype.itemsize
        indices = pair_index.get_indexer(
            np.frombuffer(b"".join(packed.to_pylist()), pair_dtype)
        )
        offsets = np.r_[0, np.cumsum(n_links)]
        return [
            n_links,
            *(np.diff(np.r_[0, np.cumsum(col[indices])][offsets]) for col in metrics),
        ]

    output_schema = "n_links long, n_best long, count_sum long"
    return map_blocks(aligned_df, score_batch, output_schema, keep, [F.col("pairs")])


class _Alignment:
    """Token alignment for a batch of texts, with one attribute per output column."""

    def __init__(self, texts: pa.Array, tokenizers: dict) -> None:
        self._tokenizers = tokenizers
        self.a_ids, self.b_ids = _tokenize_lossless(texts, tokenizers)
        self._a, self._a_offsets = _flatten_with_offsets(self.a_ids)
        self._b, self._b_offsets = _flatten_with_offsets(self.b_ids)
        self._a_linked, self._b_linked = find_aligned_tokens(
            _token_end_offsets(self._a, tokenizers["a_bytes"]),
            _token_end_offsets(self._b, tokenizers["b_bytes"]),
            self._a_offsets,
        )
        self._link_offsets = np.searchsorted(self._a_linked, self._a_offsets)
        self.n_a, self.n_b = np.diff(self._a_offsets), np.diff(self._b_offsets)
        self.n_groups = np.diff(self._link_offsets)

    @property
    def a_links(self) -> pa.Array:
        return self._places(self._a_linked, self._a_offsets)

    @property
    def b_links(self) -> pa.Array:
        return self._places(self._b_linked, self._b_offsets)

    @property
    def pairs(self) -> list[bytes]:
        a = self._a[self._a_linked].astype(np.int64)
        b = self._b[self._b_linked]
        pairs = (a * len(self._tokenizers["b_bytes"]) + b).astype(
            self._tokenizers["pair_type"]
        )
        return [
            pairs[start:end].tobytes() for start, end in pairwise(self._link_offsets)
        ]

    @property
    def groups(self) -> pa.Array:
        """Format the groups by looking up each token's id and trailing separator in ``numerals``."""
        a_size, b_size = (len(self._tokenizers[key]) for key in ("a_bytes", "b_bytes"))
        a, b = self._a.copy(), self._b + 2 * a_size
        a[self._a_linked] += a_size
        b[self._b_linked] += b_size
        group_sizes = np.diff(np.stack([self._a_linked, self._b_linked]), prepend=-1)
        is_a = np.repeat(
            np.tile([True, False], group_sizes.shape[1]), group_sizes.T.ravel()
        )
        merged = np.empty(len(is_a), np.int32)
        merged[np.flatnonzero(is_a)], merged[np.flatnonzero(~is_a)] = a, b
        formatted = _decode_tokens(
            merged, self._a_offsets + self._b_offsets, self._tokenizers["numerals"]
        )
        return pc.ascii_rtrim(formatted, ";")

    def _places(self, link_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        positions = link_indices - np.repeat(offsets[:-1], self.n_groups)
        return pa.ListArray.from_arrays(self._link_offsets, positions.astype(np.int32))


def _tokenize_lossless(texts: pa.Array, tokenizers: dict) -> list[pa.ListArray]:
    """Return A and B ids per text, or empty lists unless both decode to the space-prefixed text."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    a_ids = [
        np.frombuffer(ids, "<i4")
        for ids in bpe.Codec(**tokenizers["codec"]).encode(prefixed)
    ]
    b_ids = list(map(tokenizers["pieces"].encode, texts.to_pylist()))
    encodings = [pa.array(ids, pa.list_(pa.int32())) for ids in (a_ids, b_ids)]
    is_lossless = pc.not_equal(texts, "")
    for ids, vocab in zip(encodings, (tokenizers["a_bytes"], tokenizers["b_bytes"])):
        is_match = pc.equal(
            _decode_tokens(*_flatten_with_offsets(ids), vocab),
            prefixed.cast(pa.binary()),
        )
        is_lossless = pc.and_(is_lossless, is_match)
    return [pc.if_else(is_lossless, ids, pa.scalar([], ids.type)) for ids in encodings]


def _flatten_with_offsets(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths())]


def _decode_tokens(ids: np.ndarray, offsets: np.ndarray, vocab: pa.Array) -> pa.Array:
    """Look up ``ids`` in ``vocab`` and concatenate the tokens between consecutive offsets."""
    _, token_offsets, data = vocab.take(ids).buffers()
    bounds = np.frombuffer(token_offsets, np.int32, len(ids) + 1)[offsets]
    return pa.Array.from_buffers(
        vocab.type, len(bounds) - 1, [None, pa.py_buffer(bounds), data]
    )


def _token_end_offsets(ids: np.ndarray, vocab: pa.Array) -> np.ndarray:
    return np.cumsum(pc.binary_length(vocab).to_numpy().take(ids))
