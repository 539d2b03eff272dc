"""Unigram word segmentation for concatenated names such as ``freecasinobonus``."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, lower, regexp_extract_all

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm.frames import map_blocks, sanitize_text
from cartquote.plans.scratch import materialize

# Added to the total word count so that a small corpus does not inflate word probabilities.
_LISTED_WORD_SMOOTHING_TOTAL = 1_000_000
_LISTED_WORD_FREQUENCY = 1e-4
_UNKNOWN_LETTER_COST = log(10)


class Unigrams(NamedTuple):
    """A DataFrame of ``word`` and ``count``, and the total used to normalize the counts."""

    counts: DataFrame
    total: int


def count_words(texts: DataFrame, listed_words: Sequence[str] = ()) -> Unigrams:
    """Count the lowercased words in ``text``, ignoring nulls.

    Each of ``listed_words`` also gets a pseudocount of 1 per 10,000 words, even if it never occurs.
    """
    words = regexp_extract_all(lower(sanitize_text("text")), lit(r"\p{L}++"), 0)
    word_counts = materialize(
        texts.select(explode(words).alias("word"))
        .where("length(word) > 1")
        .groupBy("word")
        .count()
    )
    total = (
        word_counts.agg(F.sum("count")).first()[0] or 0
    ) + _LISTED_WORD_SMOOTHING_TOTAL
    pseudocounts = texts.sparkSession.range(1).select(
        explode(lit(sorted(set(listed_words))).cast("array<string>")),
        lit(round(_LISTED_WORD_FREQUENCY * total)),
    )
    return Unigrams(word_counts.union(pseudocounts), total)


def segment_names(names: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Split each distinct non-null, non-empty ``name`` into ``words``.

    Substrings are joined to the unigram counts, so the vocabulary can be any size. Only substring
    lengths that occur in the vocabulary are generated, so the cost is linear in the name length.
    """
    length_rows = unigrams.counts.select(F.length("word")).distinct().collect()
    word_lengths = lit(sorted(length for (length,) in length_rows)).cast("array<int>")
    distinct_names = names.select("name").where("name != ''").distinct()
    keyed_names = materialize(with_columns(distinct_names, key="unhex(md5(name))"))
    substrings = (
        keyed_names.selectExpr("key", "split(name, '') AS characters")
        .selectExpr("*", "explode(sequence(0, size(characters) - 1)) AS start")
        .withColumn("letters", explode(word_lengths))
        .where("start + letters <= size(characters)")
        .withColumn(
            "word", expr("array_join(slice(characters, start + 1, letters), '')")
        )
    )
    vocab_matches = (
        substrings.join(unigrams.counts, "word")
        .groupBy("key")
        .agg(*named_columns(known="collect_list(struct(start, letters, count))"))
    )
    lattices = with_columns(
        keyed_names.join(vocab_matches, "key", "left"), known="coalesce(known, array())"
    )
    total = unigrams.total

    def segment_batch(texts: pa.Array, matches: pa.Array) -> list:
        return [
            [
                _viterbi(*row, total)
                for row in zip(texts.to_pylist(), matches.to_pylist())
            ]
        ]

    input_cols = [col("name"), col("known")]
    return map_blocks(
        lattices, segment_batch, "words array<string>", ["name"], input_cols
    )


def _viterbi(name: str, matches: list[dict], total: int) -> list[str]:
    """Return the most probable segmentation, preferring the longer last word on ties.

    An out-of-vocabulary (OOV) word has the probability of a word seen once, divided by ten for each
    letter after the first.
    """
    counts_by_end = defaultdict(Counter)
    for match in matches:
        counts_by_end[match["start"] + match["letters"]][match["start"]] += match[
            "count"
        ]

    # best[end] is (minimum cost, start of last word). best_oov is the best path ending in an OOV word.
    best, best_oov = [(0.0, 0)], (log(total), 0)
    for end in range(1, len(name) + 1):
        counts = counts_by_end[end].items()
        best.append(
            min(
                [
                    best_oov,
                    *((best[start][0] + log(total / n), start) for start, n in counts),
                ]
            )
        )
        extended_oov = best_oov[0] + _UNKNOWN_LETTER_COST, best_oov[1]
        best_oov = min(extended_oov, (best[end][0] + log(total), end))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
