"""Deduplicate passages across documents, keeping each only in the first document that contains it.

A *window* is a fixed number of consecutive words. Words are split on ASCII whitespace and compared
exactly. The algorithm has three steps:

1. Split each document into *segments*: runs of windows with the same *anchor*, the minimum n-gram
   hash in the window. Identical windows have identical anchors, so only segments whose anchor
   occurs in multiple documents are retained, and these are deduplicated.
2. Count their windows and chain those confirmed in at least two documents into *passages*.
3. Shard the passages by anchor and compile each shard into an Aho-Corasick automaton. Scan each
   segment with the automaton for its anchor to locate the passages in it. Segments are routed only
   to automata that could match them, so the cost is linear in the corpus size.

A window is removed if it also occurs under a lower ``doc_id``. Duplicates within a document or
among rows with the same id are preserved. Rows with a null id are excluded from matching. Each
input row produces one output row. Null text is treated as empty, long texts are not truncated, and
empty input produces empty output. Other columns are read only if listed in ``keep``, and an output
column overwrites a ``keep`` column with the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract_all

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm.frames import (
    document_key,
    map_blocks,
    map_texts,
    stored_lookup,
    sanitize_text,
)
from cartquote.llm.phrases import (
    SEGMENTS_TYPE,
    split_into_segments,
    find_passages,
    remove_word_ranges,
)
from cartquote.plans.joins import broadcast_if_small, build_lookup_table
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources.files import write_table

WINDOW_WORDS = 50

# A passage is shorter than two windows, so each automaton uses a few tens of megabytes.
PASSAGES_PER_SHARD = 4096

# Shards with more segments than this multiple of their passage capacity are split across tasks.
_SEGMENTS_PER_PASSAGE = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SEGMENT_KEYS = ["anchor", "content"]


def remove_duplicate_passages(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    window_words: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Return the ``keep`` columns and ``text`` with windows found in earlier documents removed.

    Duplicates are detected in the original input, not the remaining text. ``removed`` lists the
    deleted word ranges as [``start``, ``end``); ``n_words`` and ``n_removed`` are word counts. With
    ``keep_spacing``, words retain their trailing whitespace; otherwise single spaces are used.
    """
    path = scratch_path(docs.sparkSession, "repeats")
    with scratch_scope():
        occurrences = locate_passages(docs, window_words, shard_passages)
        spans = write_table(
            _merge_spans(occurrences.where("first_doc < key.doc_id")), path
        )

    def remove_spans(texts: pa.Array, bounds: pa.Array) -> list:
        rows = zip(texts.cast(pa.binary()).to_pylist(), bounds.to_pylist())
        return list(zip(*(remove_word_ranges(*row, keep_spacing) for row in rows)))

    keyed_docs = docs.select(
        *keep, sanitize_text("text").alias("_text"), document_key().alias("_key")
    )
    joined = keyed_docs.join(
        broadcast_if_small(spans.toDF("_key", "_removed")), "_key", "left"
    )
    joined = with_columns(joined, _removed="coalesce(_removed, array())")
    bounds = expr("flatten(transform(_removed, span -> array(span.start, span.end)))")
    schema = "n_words long, text string"
    return with_columns(
        map_blocks(
            joined, remove_spans, schema, [*keep, "_removed"], [col("_text"), bounds]
        ),
        n_removed="aggregate(_removed, 0L, (total, span) -> total + span.end - span.start)",
        removed="_removed",
    ).drop("_removed")


def locate_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Find every occurrence of each duplicate passage, including the first.

    Returns the document ``key``, the word range [``start``, ``end``) and ``first_doc``, the lowest
    id containing the passage. A long duplicate appears as a series of overlapping passages.
    """
    texts = docs.where("doc_id IS NOT NULL").select(document_key().alias("key"), "text")
    segments = materialize(_find_shared_segments(texts, window_words))
    distinct_segments = materialize(_deduplicate_segments(texts, segments))
    passages = _confirm_passages(distinct_segments, window_words)
    matches = _match_passages(distinct_segments, passages, window_words, shard_passages)
    return segments.join(matches, _SEGMENT_KEYS).selectExpr(
        "key", "start + hit_start AS start", "start + hit_end AS end", "first_doc"
    )


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Locate the segments whose anchor occurs in more than one document."""
    schema = f"stretches {SEGMENTS_TYPE}"
    segmented = map_texts(
        texts, lambda batch: [split_into_segments(batch, window)], schema, ["key"]
    )
    segments = materialize(segmented).selectExpr("key", "inline(stretches)")
    anchors = build_lookup_table(
        segments, ["anchor"], is_shared="min(key.doc_id) < max(key.doc_id)"
    )
    return segments.join(anchors.where("is_shared"), "anchor", "left_semi")


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per distinct segment, with its ``text``, ``first_doc`` and ``last_doc``.

    ``is_alone`` is true if no other distinct segment has the same anchor.
    """
    anchors = build_lookup_table(
        segments, ["anchor"], is_alone="min(content) = max(content)"
    )
    deduped = materialize(
        segments.groupBy(_SEGMENT_KEYS)
        .agg(
            *named_columns(
                first="min(struct(key, start, n_words))", last_doc="max(key.doc_id)"
            )
        )
        .join(anchors, "anchor")
        .select("first.*", *_SEGMENT_KEYS, "last_doc", "is_alone")
    )
    source_docs = texts.join(
        stored_lookup(deduped.select("key").distinct()), "key", "left_semi"
    )
    segments_by_doc = deduped.groupBy("key").agg(
        *named_columns(
            wanted=f"sort_array(collect_list(struct({', '.join(deduped.drop('key').columns)})))"
        )
    )
    return (
        source_docs.dropDuplicates(["key"])
        .join(segments_by_doc, "key")
        .withColumn(
            "words", regexp_extract_all(sanitize_text("text"), lit(_WORD_PATTERN), 0)
        )
        .selectExpr("key.doc_id AS first_doc", "words", "inline(wanted)")
        .withColumn("text", expr("array_join(slice(words, start + 1, n_words), ' ')"))
        .drop("words", "start")
    )


def _window_hash_sql(words: str, window: int) -> str:
    return f"xxhash64(slice({words}, start + 1, {window}))"


def _confirm_passages(segments: DataFrame, window: int) -> DataFrame:
    """Build passages (``anchor``, ``text``, ``first_doc``) that cover each duplicate window once.

    Two windows are chained if they always occur together, so any occurrence of a window implies the
    full passage. A segment that is the only one with its anchor becomes a single passage.
    """
    next_word = f"coalesce(get(words, start + {window}), '')"
    duplicate_windows = (
        with_columns(segments.where("NOT is_alone"), words="split(text, ' ')")
        .selectExpr("*", f"explode(sequence(0, n_words - {window})) AS start")
        .groupBy("anchor", expr(_window_hash_sql("words", window)))
        .agg(
            *named_columns(
                place="min(struct(content, start))",
                first_doc="min(first_doc)",
                last_doc="max(last_doc)",
                places="count(*)",
                goes_on=f"min({next_word}) = max({next_word}) AND min({next_word}) != ''",
            )
        )
        .where("first_doc < last_doc")
        .select("anchor", "place.*", "first_doc", "places", "goes_on")
    )
    over_sql = "OVER (PARTITION BY anchor, content ORDER BY start)"
    is_chained = f"lag(struct(goes_on, start + 1, places)) {over_sql} <=> struct(true, start, places)"
    numbered = with_columns(
        with_columns(duplicate_windows, opens=f"NOT {is_chained}"),
        no=f"count_if(opens) {over_sql}",
    )
    chains = numbered.groupBy(*_SEGMENT_KEYS, "no", "first_doc").agg(
        *named_columns(start="min(start)", size=f"INT(count(*)) + {window - 1}")
    )
    segment_texts = segments.where("NOT is_alone").select(*_SEGMENT_KEYS, "text")
    chained_passages = with_columns(
        materialize(chains).join(segment_texts, _SEGMENT_KEYS),
        text="array_join(slice(split(text, ' '), start + 1, size), ' ')",
    )
    columns = ["anchor", "text", "first_doc"]
    return (
        segments.where("is_alone")
        .select(columns)
        .union(chained_passages.select(columns))
    )


def _match_passages(
    segments: DataFrame, passages: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return ``hit_start``, ``hit_end`` and ``first_doc`` for each passage match in each segment.

    An anchor with too many passages for one automaton is split into ``parts`` buckets by the hash
    of each passage's first window, and a segment is routed only to the buckets of its own windows.
    A shard with too many segments is salted across ``lanes`` tasks, with its passages replicated.
    """
    passage_counts = materialize(passages.groupBy("anchor").count())
    n_shards = (
        passage_counts.agg(F.sum("count")).first()[0] or 0
    ) // shard_passages + 1
    bucket_counts = passage_counts.selectExpr(
        "anchor", f"ceil(count / {shard_passages}) AS parts"
    )
    skewed_anchors = stored_lookup(bucket_counts.where("parts > 1"))

    def assign_shards(df: DataFrame, last_start: str) -> DataFrame:
        bucket_sql = f"""pmod({_window_hash_sql("split(text, ' ')", window)}, parts)"""
        shards_sql = f"""IF(parts IS NULL, array(pmod(xxhash64(anchor), {n_shards})),
            array_distinct(transform(sequence(0, {last_start}),
                start -> pmod(xxhash64(anchor, {bucket_sql}), {n_shards}))))"""
        return with_columns(
            df.join(skewed_anchors, "anchor", "left"), shard=f"explode({shards_sql})"
        )

    texts = assign_shards(segments, f"n_words - {window}")
    n_salts_sql = f"ceil(count(*) / {_SEGMENTS_PER_PASSAGE * shard_passages})"
    skewed_shards = stored_lookup(
        texts.groupBy("shard").agg(*named_columns(lanes=n_salts_sql)).where("lanes > 1")
    )

    def salt_and_group(df: DataFrame, salt_sql: str, *columns: str) -> GroupedData:
        joined = df.join(skewed_shards, "shard", "left").fillna(1, "lanes")
        return joined.select(
            *named_columns(task="shard", lane=salt_sql), *columns
        ).groupBy("task", "lane")

    def match_shard(texts: pa.Table, patterns: pa.Table) -> pa.Table:
        matches = find_passages(
            patterns["passage"].combine_chunks(), texts["text"].combine_chunks()
        )
        text_indices, starts, ends, passage_indices = np.fromiter(
            matches, (np.int32, 4)
        ).T
        return pa.table(
            {name: texts[name].take(text_indices) for name in _SEGMENT_KEYS}
            | {
                "hit_start": starts,
                "hit_end": ends,
                "first_doc": patterns["holder"].take(passage_indices),
            }
        )

    patterns = with_columns(
        assign_shards(passages, "0"), passage="text", holder="first_doc"
    )
    id_type = dict(passages.dtypes)["first_doc"]
    return (
        salt_and_group(texts, "pmod(content, lanes)", "text", *_SEGMENT_KEYS)
        .cogroup(
            salt_and_group(
                patterns, "explode(sequence(0L, lanes - 1))", "passage", "holder"
            )
        )
        .applyInArrow(
            match_shard,
            f"anchor long, content long, hit_start int, hit_end int, first_doc {id_type}",
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each ``key`` and return them in sorted order.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    spans = occurrences.groupBy("key").agg(
        *named_columns(spans="collect_set(struct(start, end))")
    )
    sorted_bounds = with_columns(
        spans, starts="sort_array(spans.start)", ends="sort_array(spans.end)"
    )
    return with_columns(
        sorted_bounds,
        start="filter(starts, (at, no) -> no = 0 OR at > ends[no - 1])",
        end="filter(ends, (at, no) -> no + 1 = size(starts) OR at < starts[no + 1])",
    ).selectExpr("key", "arrays_zip(start, end) AS spans")
