"""Extract the main text of each web page, removing boilerplate repeated across its host.

Each host's pages are concatenated into a token stream, and a suffix array finds long substrings
that recur across distinct pages. Blocks covered by these substrings are removed, and the unique
runs between them are kept. Markup heuristics then handle non-recurring cases: comments, rotating
ads and single-page hosts.

Large hosts are sharded by size, with one suffix array per shard. At least half of the pages that
contain a recurring substring fall in shards where it reaches half the frequency threshold. Local
counts at that lower threshold are therefore summed, and the candidates that can still qualify (few,
regardless of host size) are recounted across all shards. The result is independent of the sharding.
The text is shuffled once.

Each input row produces one output row, including duplicates and rows with null ids. Null or empty
html produces empty text, and long pages are not truncated. Pages whose url is null or has no host
are grouped as one host. Duplicates and near-duplicates keep their article, even if they make up the
whole host. Ties between candidate articles go to the first. Empty input produces empty output.
Other columns are read only if listed in ``keep``, and result columns replace any of the same name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from heapq import nlargest
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm.arrays import distinct_pairs
from cartquote.llm.frames import map_texts, stored_lookup
from cartquote.llm.markup import Block, read_blocks
from cartquote.llm.suffix_array import PageStream
from cartquote.llm.urls import extract_host
from cartquote.plans.scratch import materialize

MIN_TOKENS = 8
MIN_SHARE = 0.02
TEMPLATE_SHARE = 0.6
SHARD_BYTES = 1 << 20

# A block counts as recurring if recurring substrings cover at least this fraction of its words.
_MIN_BLOCK_COVERAGE = 0.7

_TASK_BYTES = 8 << 20

# A block's recurrence level is 0 if it is unique and rises by one as its page frequency doubles.
_TEMPLATE_LEVEL = 99

_SHARD_KEYS = ("_host", "_shard")
_RESULT_SCHEMA = "text string, n_chars long, n_blocks int, n_recurring_blocks int"


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    min_tokens: int = MIN_TOKENS,
    min_share: float = MIN_SHARE,
    template_share: float = TEMPLATE_SHARE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Extract the main ``text`` of each page from ``url`` and ``html``, one line per block.

    A substring of ``min_tokens`` tokens is *recurring* if it appears on at least the fraction
    ``min_share`` of its host's pages, including two with distinct content. It is removed unless it
    is among the article's paragraphs, which may legitimately repeat a sentence. If it exceeds
    ``template_share`` of the pages by at least one page, it is removed there too.

    Returns the ``keep`` columns, ``text``, its length ``n_chars``, and the page's block counts
    ``n_blocks`` and ``n_recurring_blocks``.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    keep_cols = [name for name in keep if name.lower() not in result_schema.names]
    sharded_df = _shard_page_blocks(pages, keep_cols, shard_bytes)

    def build_stream(shard: pa.Table) -> PageStream:
        return PageStream(shard["_lines"].combine_chunks(), min_tokens)

    def find_candidates(shard: pa.Table) -> pa.Table:
        threshold = min_share * len(shard) - 1e-6
        min_pages = (
            max(threshold, 2) if shard["_shards"][0].as_py() == 1 else threshold / 2
        )
        windows, page_counts = build_stream(shard).recurring_windows(min_pages)
        return _build_host_window_table(
            shard, window=windows.view(np.int64), pages=page_counts
        )

    def count_candidate_pages(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        windows = np.sort(candidates["window"].to_numpy().view(np.uint64))
        _, page_idx, window_idx = build_stream(shard).occurrences(windows)
        window_idx, page_idx = distinct_pairs(window_idx, page_idx)
        group_starts = np.flatnonzero(np.diff(window_idx, prepend=-1))
        content_hashes = shard["_content"].to_numpy()[page_idx]
        return _build_host_window_table(
            shard,
            window=windows[window_idx[group_starts]].view(np.int64),
            pages=np.diff(group_starts, append=len(window_idx)),
            lowest=np.minimum.reduceat(content_hashes, group_starts),
            highest=np.maximum.reduceat(content_hashes, group_starts),
        )

    def extract_shard_text(shard: pa.Table, recurring: pa.Table) -> pa.Table:
        return _extract_articles(
            shard, keep_cols, _compute_block_levels(build_stream(shard), recurring)
        )

    level_expr = f"""IF(pages - 1 >= {template_share} * host_pages, {_TEMPLATE_LEVEL},
        1 + floor(log2(pages / ({min_share} * host_pages))))"""
    counts_schema = "host long, host_pages long, shards long, window long, pages long"
    candidates_df = (
        sharded_df.groupBy(*_SHARD_KEYS)
        .applyInArrow(find_candidates, counts_schema)
        .groupBy("host", "host_pages", "shards", "window")
        .agg(*named_columns(pages="sum(pages)"))
        .where(f"2 * pages >= {min_share} * host_pages")
    )
    recurring_df = (
        _cogroup_with_windows(sharded_df, candidates_df)
        .applyInArrow(
            count_candidate_pages, f"{counts_schema}, lowest long, highest long"
        )
        .groupBy("host", "host_pages", "shards", "window")
        .agg(
            *named_columns(
                pages="sum(pages)", pages_differ="min(lowest) != max(highest)"
            )
        )
        .where(f"pages_differ AND pages >= {min_share} * host_pages")
        .withColumn("level", expr(level_expr))
    )
    output_schema = StructType([*pages.select(*keep_cols).schema, *result_schema])
    return _cogroup_with_windows(sharded_df, recurring_df).applyInArrow(
        extract_shard_text, output_schema
    )


def _shard_page_blocks(
    pages: DataFrame, keep_cols: Sequence[str], shard_bytes: int
) -> DataFrame:
    """Parse each page's blocks into ``_lines`` and ``_layout``, partitioned by host and shard."""
    host_hash = xxhash64(extract_host()).alias("_host")
    aggregates = named_columns(
        _host_pages="count(*)", bytes="coalesce(sum(octet_length(html)), 0)"
    )
    host_stats_df = materialize(pages.groupBy(host_hash).agg(*aggregates))
    shard_counts_df = with_columns(
        host_stats_df, _shards=f"least(ceil(bytes / {shard_bytes}), _host_pages)"
    ).drop("bytes")
    num_cores = pages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        (host_stats_df.agg(F.sum("bytes")).first()[0] or 0) // _TASK_BYTES, num_cores, 2
    )
    salted_df = pages.select(
        *keep_cols,
        host_hash,
        xxhash64("url", "html", *keep_cols).alias("_salt"),
        col("html").alias("_html"),
    )
    parsed_schema = "_lines string, _layout binary, _content long"
    parsed_df = map_texts(
        salted_df,
        _parse_pages,
        parsed_schema,
        [*keep_cols, "_host", "_salt"],
        ["_html"],
    )
    joined_df = parsed_df.join(
        stored_lookup(shard_counts_df.where("_shards > 1")), "_host", "left"
    )
    sharded_df = with_columns(
        joined_df,
        _shards="coalesce(_shards, 1)",
        _shard="coalesce(pmod(_salt, _shards), 0)",
    )
    return sharded_df.drop("_salt").repartition(num_partitions, *_SHARD_KEYS)


def _parse_pages(pages: pa.Array) -> list:
    """Return each page's lines, layout and a boilerplate-free hash for duplicate detection."""
    lines, layouts, content_hashes = [], [], []
    for texts, blocks in map(read_blocks, pages.to_pylist()):
        lines.append("\n".join(texts))
        layouts.append(np.fromiter(chain.from_iterable(blocks), np.uint32).tobytes())
        content = "\n".join(
            text for text, block in zip(texts, blocks) if not block.is_furniture
        )
        content_hashes.append(xxh3_64_intdigest(content.encode()) >> 1)
    return [lines, layouts, content_hashes]


def _build_host_window_table(shard: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Add host metadata to per-window columns. Single-shard hosts use the shard's page count."""
    first_row = shard.take(np.zeros(len(columns["window"]), np.int64)[:1])
    host_values = (
        first_row["_host"],
        first_row["_host_pages"].fill_null(len(shard)),
        first_row["_shards"],
    )
    repeated = (
        np.repeat(value.to_numpy(), len(columns["window"])) for value in host_values
    )
    return pa.table(dict(zip(("host", "host_pages", "shards"), repeated)) | columns)


def _cogroup_with_windows(sharded_df: DataFrame, windows_df: DataFrame):
    """Cogroup each shard with its host's rows from ``windows_df``."""
    replicated_df = windows_df.withColumn(
        "shard", expr("explode(sequence(0L, shards - 1))")
    )
    return sharded_df.groupBy(*_SHARD_KEYS).cogroup(
        replicated_df.groupBy("host", "shard")
    )


def _compute_block_levels(stream: PageStream, recurring: pa.Table) -> list[np.ndarray]:
    """Return the recurrence level of each block, as one array per page.

    A block gets the highest level for which substrings at or above it meet the coverage threshold.
    """
    windows = recurring["window"].to_numpy().view(np.uint64)
    order = np.argsort(windows)
    starts, _, window_idx = stream.occurrences(windows[order])
    start_levels = recurring["level"].to_numpy()[order][window_idx]
    levels = np.zeros(stream.block_offsets[-1], int)
    for level in np.unique(start_levels):
        levels[
            stream.coverage(starts[start_levels >= level]) >= _MIN_BLOCK_COVERAGE
        ] = level
    return np.split(levels, stream.block_offsets[1:-1])


def _extract_articles(
    shard: pa.Table, keep_cols: Sequence[str], levels: list[np.ndarray]
) -> pa.Table:
    texts, block_counts, recurring_counts = [], [], []
    for lines, layout, page_levels in zip(
        shard["_lines"], shard["_layout"].to_pylist(), levels
    ):
        fields = np.frombuffer(layout, np.uint32).reshape(-1, len(Block._fields))
        blocks = list(map(Block._make, fields.tolist()))
        texts.append(
            "\n".join(
                _extract_article(
                    lines.as_py().split("\n"), blocks, page_levels.tolist()
                )
            )
        )
        block_counts.append(len(blocks))
        recurring_counts.append(np.count_nonzero(page_levels))
    return pa.table(
        {name: shard[name] for name in keep_cols}
        | {
            "text": pa.array(texts, pa.string()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "n_blocks": pa.array(block_counts, pa.int32()),
            "n_recurring_blocks": pa.array(recurring_counts, pa.int32()),
        }
    )


def _extract_article(
    texts: list[str], blocks: list[Block], levels: list[int]
) -> list[str]:
    """Return the non-boilerplate block texts in the element enclosing the body and headline."""
    candidates = [i for i, block in enumerate(blocks) if not block.is_furniture]
    if not _template_covers_article(texts, blocks, levels, candidates):
        candidates = [i for i in candidates if levels[i] < _TEMPLATE_LEVEL]
    prose = [i for i in candidates if blocks[i].article_depth or not blocks[i].is_links]
    if not prose:
        return []
    body = _find_body_blocks(texts, blocks, levels, prose)
    first_block = blocks[body[0]]
    headline = _find_headline(blocks, [i for i in candidates if i <= body[0]])
    article_range = _find_enclosing_range(
        blocks, headline, body[-1], first_block.article_depth or first_block.box_depth
    )
    # A near-duplicate's body is itself recurring, so only remove blocks that recur far more often.
    body_level = min(levels[i] for i in nlargest(2, body, key=lambda i: len(texts[i])))

    def is_article_block(i: int) -> bool:
        block = blocks[i]
        if (
            levels[i] > body_level + (body_level > 0)
            and block.place != first_block.place
        ):
            return False
        if first_block.article_depth:
            return block.article_depth >= first_block.article_depth
        return not block.is_links or body[0] < i < body[-1]

    return [
        texts[i]
        for i in candidates
        if i == headline or i in article_range and is_article_block(i)
    ]


def _template_covers_article(
    texts: list[str], blocks: list[Block], levels: list[int], candidates: list[int]
) -> bool:
    """Check whether removing template blocks would drop the whole article.

    This happens, for example, when most of a host's pages are near-duplicates of the article.
    """
    in_article = [i for i in candidates if blocks[i].article_depth]
    headline_levels = [
        levels[i] for i in in_article or candidates if blocks[i].heading_rank == 1
    ]
    if min(headline_levels, default=_TEMPLATE_LEVEL) < _TEMPLATE_LEVEL:
        return False
    non_template_chars = sum(
        len(texts[i]) for i in in_article or candidates if levels[i] < _TEMPLATE_LEVEL
    )
    return bool(in_article or headline_levels) and 10 * non_template_chars <= sum(
        len(texts[i]) for i in in_article
    )


def _find_body_blocks(
    texts: list[str], blocks: list[Block], levels: list[int], prose: list[int]
) -> list[int]:
    """Return the block indices for the container path with the greatest weighted text length.

    Text is weighted higher if it is unique, inside an article or main element, or on a path that
    directly follows a headline.
    """
    weights = Counter()
    for i in prose:
        weight = (1 if levels[i] else 2) * (4 if blocks[i].article_depth else 1)
        weights[blocks[i].place] += weight * len(texts[i])
    after_headline = (
        i for prev, i in pairwise(prose) if blocks[prev].heading_rank == 1
    )
    for path in {blocks[i].place for i in after_headline}:
        weights[path] *= 8
    best_path = max(weights, key=weights.get)
    return [i for i in prose if blocks[i].place == best_path]


def _find_headline(blocks: list[Block], candidates: list[int]) -> int:
    """Return the index of the last ``h1``, else of a heading at or just before the body's start.

    Falls back to the first body block.
    """
    h1_headings = [i for i in candidates if blocks[i].heading_rank == 1]
    adjacent_headings = [
        i for i in candidates[-2:] if blocks[i].heading_rank and i + 1 >= candidates[-1]
    ]
    return (h1_headings or adjacent_headings or candidates)[-1]


def _find_enclosing_range(
    blocks: list[Block], first: int, last: int, depth: int
) -> range:
    """Return the block range of two blocks' lowest common ancestor, at most ``depth`` deep.

    A container with a single block is just a paragraph, so its parent is used instead.
    """
    depth = min(
        [depth, *(block.shared_depth for block in blocks[first + 1 : last + 1])]
    )
    for depth in (depth, depth - 1):
        while first > 0 and blocks[first].shared_depth >= depth:
            first -= 1
        while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
            last += 1
        if first < last:
            break
    return range(first, last + 1)
