"""Byte-level BPE encoding and decoding with a pretrained vocabulary.

Text is split on special tokens and pre-tokenized into pieces such as words, whose bytes are merged
into tokens by :mod:`cartquote.llm.merges`. Each distinct word is encoded once per batch of texts.
Decoding concatenates the vocabulary's byte strings.

Each input row produces one output row, including duplicates and rows with null ids. A null text or
id list is treated as empty. Texts are never truncated, and no shuffle is required. Empty input
produces empty output, and an output column replaces a ``keep`` column with the same name.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
import sys
from collections.abc import Sequence
from functools import cache
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cartquote.llm.frames import map_blocks, map_texts
from cartquote.llm.merges import SHORT_PIECE_LENGTH, MergeTable, build_merge_tables
from cartquote.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: splits text into letters, numbers, symbols and whitespace.
_PRETOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WORD_PATTERN = " ?(?:[{L}]+|[{N}]+)"

# Letters and numbers added after Unicode 16. The tokenizers library still treats them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
    10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f
    12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2
    18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff
    1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
    2cea2-2cead 323b0-33479
"""
_SUPPLEMENTARY = re.compile("[\U00010000-\U0010ffff]")

# Maximum number of encoded short pieces cached per Python worker (about 60 MB).
_REMEMBERED_PIECES = 340_000

# Byte classes. _VISIBLE only indicates that the byte starts a non-whitespace character.
_UNKNOWN, _BLANK, _VISIBLE, _SIGN, _LETTER, _DIGIT = range(6)
_BYTE_CLASSES = np.full(256, _UNKNOWN, np.uint8)
for _kind, _members in (
    (_BLANK, string.whitespace.encode()),
    (_SIGN, string.punctuation.encode()),
    (_VISIBLE, [ord("'"), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]),
    (_LETTER, string.ascii_letters.encode()),
    (_DIGIT, string.digits.encode()),
):
    _BYTE_CLASSES[list(_members)] = _kind


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    ``path`` is a local path or a URI and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    Truncation and padding settings are ignored. Other tokenizer types raise ``ValueError``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    uri = path if "://" in path else f"file://{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(
        parse_vocabulary(json.loads(files.read_text(spark, uri)))
    )


def parse_vocabulary(tokenizer: dict) -> dict:
    """Parse a tokenizer config into a dict of plain-value arguments for :class:`Codec`."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added = tokenizer.get("added_tokens", [])
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, ("dropout", "end_of_word_suffix", "ignore_merges")))
        or any(
            token.get(flag)
            for token in added
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    vocab = model["vocab"]
    alphabet = _bytes_to_unicode()
    specials = {token["content"]: token["id"] for token in added}
    char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
    id_to_bytes = {
        vocab[token]: bytes(map(char_to_byte.get, token))
        for token in vocab.keys() - specials
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in specials.items()}
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    pairs = [(vocab[left], vocab[right]) for left, right in merges]
    return {
        "byte_ids": np.array([vocab[char] for char in alphabet]),
        "merges": build_merge_tables(
            pairs, [vocab[left + right] for left, right in merges]
        ),
        "specials": specials,
        "strings": pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        ),
        "cutters": (
            _compile_pattern(_PRETOKEN_PATTERN, 0xFFFF),
            _compile_pattern(_PRETOKEN_PATTERN, sys.maxunicode),
        ),
        "word": _compile_pattern(_WORD_PATTERN, 0xFFFF),
        "remembered": {},
    }


@cache
def _compile_pattern(template: str, highest: int) -> re.Pattern:
    """Compile a regex for code points up to ``highest``. One limited to U+FFFF is much faster."""
    code_points = np.arange(highest + 1, dtype="<u4")
    for bounds in (hex_range.split("-") for hex_range in _NEWER_UNICODE_RANGES.split()):
        code_points[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = 0
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")

    def expand(char_class: str) -> str:
        return "".join(
            f"{run[0]}-{run[-1]}" for run in regex.findall(f"{char_class}+", characters)
        )

    return re.compile(
        template.format(L=expand(r"\p{L}"), N=expand(r"\p{N}"), S=expand(r"\s"))
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [
        chr(byte if byte in visible_bytes else next(unused_code_points))
        for byte in range(256)
    ]


class Codec:
    """Converts between text and token ids packed as little-endian unsigned 32-bit integers."""

    def __init__(
        self,
        byte_ids: np.ndarray,
        merges: dict,
        specials: dict[str, int],
        strings: pa.Array,
        cutters: tuple[re.Pattern, re.Pattern],
        word: re.Pattern,
        remembered: dict[str, bytes],
    ) -> None:
        self._byte_ids = byte_ids
        self._merges = MergeTable(**merges)
        self._word = word
        self._specials = specials
        self._strings = strings
        self._remembered = remembered
        self._basic_cutter, self._full_cutter = cutters
        special_patterns = map(re.escape, sorted(specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as packed token ids, mapping special token strings to their ids."""
        special_rows = [
            i for i, text in enumerate(texts.to_pylist()) if self._special.search(text)
        ]
        chunks, text_offsets = _split_into_chunks(texts, special_rows)
        chunks = chunks.dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = list(map(self._remembered.get, unique_chunks))
        cache_misses = [
            chunk for chunk, packed in zip(unique_chunks, cached_ids) if not packed
        ]
        if special_rows:
            cache_misses = filterfalse(self._special.search, cache_misses)
        get_word_ids = self._learn_words(
            list(filter(self._word.fullmatch, cache_misses))
        ).get
        encoded = [
            packed or get_word_ids(chunk) or self._encode_chunk(chunk)
            for chunk, packed in zip(unique_chunks, cached_ids)
        ]
        data, offsets = _get_data_and_offsets(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return _split_bytes(data, offsets[text_offsets])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = self._strings.take(ids[(ids >= 0) & (ids < len(self._strings))])
        return str(
            tokens.buffers()[2][: tokens.total_values_length], "utf-8", "replace"
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        packed, get_cached = [], self._remembered.get
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                packed.append(struct.pack("<I", self._specials[part]))
            else:
                pattern = (
                    self._full_cutter
                    if _SUPPLEMENTARY.search(part)
                    else self._basic_cutter
                )
                packed += [
                    get_cached(piece) or self._learn(piece)
                    for piece in pattern.findall(part)
                ]
        return b"".join(packed)

    def _learn(self, piece: str) -> bytes:
        ids = self._merges.apply(list(map(self._byte_ids.item, piece.encode())))
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= SHORT_PIECE_LENGTH:
            self._remember({piece: packed})
        return packed

    def _learn_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode and cache single-piece words, skipping long ones, and return their packed ids."""
        short_words = [
            word for word in words if len(word.encode()) <= SHORT_PIECE_LENGTH
        ]
        data, offsets = _get_data_and_offsets(pa.array(short_words, pa.string()))
        ids, offsets = self._merges.apply_to_all(self._byte_ids[data], offsets)
        encoded_words = dict(
            zip(short_words, _split_bytes(ids.astype("<u4"), 4 * offsets))
        )
        self._remember(encoded_words)
        return encoded_words

    def _remember(self, pieces: dict[str, bytes]) -> None:
        self._remembered.update(pieces)
        if len(self._remembered) > _REMEMBERED_PIECES:
            # Evict the newest entries: frequent pieces are cached early, so these recur the least.
            for _ in range(len(self._remembered) - _REMEMBERED_PIECES * 3 // 4):
                self._remembered.popitem()


def _split_into_chunks(
    texts: pa.Array, unsplit_rows: Sequence[int]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks of whole pieces (usually one); return chunks and per-text offsets.

    Splits occur where the bytes alone identify a piece boundary: between ASCII character classes
    and before a word's leading space. Texts at the indices in ``unsplit_rows`` are not split.
    """
    data, offsets = _get_data_and_offsets(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (left >= _SIGN) & (left != right) & ((right >= _SIGN) | (right == _BLANK))
    )
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & (right >= _VISIBLE)
    for row in unsplit_rows:
        is_boundary[offsets[row] : offsets[row + 1]] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(bounds, offsets)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_bytes(data: np.ndarray, byte_offsets: np.ndarray) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in pairwise(byte_offsets.tolist())]


def encode(
    docs_df: DataFrame, vocabulary: Broadcast, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each ``text``, returning the ``keep`` columns and ``token_ids``."""

    def encode_batch(texts: pa.Array) -> list:
        codec = Codec(**vocabulary.value)
        return [[np.frombuffer(packed, "<i4") for packed in codec.encode(texts)]]

    return map_texts(docs_df, encode_batch, "token_ids array<int>", keep)


def decode(
    tokens_df: DataFrame, vocabulary: Broadcast, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids``, skipping null or unknown ids; return ``keep`` columns and ``text``."""

    def decode_batch(id_lists: pa.Array) -> list:
        codec = Codec(**vocabulary.value)
        return [[codec.decode(ids.values.drop_null().to_numpy()) for ids in id_lists]]

    ids = expr("coalesce(CAST(token_ids AS array<bigint>), array())")
    return map_blocks(tokens_df, decode_batch, "text string", keep, [ids])


def round_trip(
    docs_df: DataFrame, vocabulary: Broadcast, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode each ``text`` and decode the resulting ids in a single pass.

    Returns the ``keep`` columns, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit
    integers, the format used in training shards) and the ``decoded`` text.
    """

    def round_trip_batch(texts: pa.Array) -> list:
        codec = Codec(**vocabulary.value)
        packed = codec.encode(texts)
        ids = [np.frombuffer(buffer, "<u4") for buffer in packed]
        return [list(map(len, ids)), packed, list(map(codec.decode, ids))]

    return map_texts(
        docs_df,
        round_trip_batch,
        "n_tokens long, packed_ids binary, decoded string",
        keep,
    )


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Add SHA-256 checksums of the ids and decoded text to round-trip output, dropping the text."""
    return tokens_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "packed_ids",
    )
