"""Mine retrieval training triplets: an anchor, a same-label positive and hard negatives.

Vectors are quantized to integers and every anchor is scored exactly against every row, using the
lookup tables in :mod:`cartquote.llm.bit_planes`. The cross join is hash-partitioned by id into
tiles of bounded size, so neither side is broadcast and frequent labels or vectors cause no skew.
Each tile emits only its top-k rows.

Results are ranked by descending score, with ties broken by ascending id. A row is dropped if its
id, label or vector is null, or if a component is null, non-finite or overflows a ``long``. A pair
whose score overflows a ``long`` is dropped without affecting either row's other pairs. Short or
empty vectors are zero-padded. Rows are deduplicated by id, keeping the lowest label and vector.
Empty input produces empty output. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cartquote.functions.columns import with_columns, named_columns
from cartquote.llm.bit_planes import (
    DIMS_PER_GROUP,
    PackedVectors,
    inner_products,
    pack_planes,
    subset_sums,
)
from cartquote.llm.frames import map_blocks
from cartquote.plans.scratch import materialize

# Size limit for each side of a tile: the anchors and the packed rows.
TILE_BYTES = 32 << 20

# Batch sizes within a tile. Each lookup table covers one group of dimensions and takes 2 kB.
_LOOKUP_TABLES_PER_BATCH = 2048
_ROWS_PER_BATCH = 1024

_ROW_OVERHEAD_BYTES = 48


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: float = 256,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Mine hard negatives from a DataFrame of ``vec_id``, ``label`` and ``embedding``.

    Each component x is quantized to ``floor(scale * x)``. An anchor's positives are the top
    ``positives`` other rows with the same label. Each positive is paired with the top ``negatives``
    rows with a different label that score between ``min_percent`` and ``max_percent`` of the
    positive's score. Lower-scoring rows are too easy, and higher-scoring ones are likely mislabelled.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``.
    """
    quantized_df = materialize(_quantize_embeddings(embeddings, is_anchor, scale))
    index = _PackedRows(quantized_df, tile_bytes)
    anchors_df = quantized_df.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    unbounded_df = with_columns(
        anchors_df, lowest=f"{-1 << 63}L", highest=f"{(1 << 63) - 1}L"
    )
    pairs_df = index.best(
        unbounded_df, ["anchor_id"], positives, same_label=True
    ).selectExpr(
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
        f"BIGINT(ceil(score * 0.01 * {min_percent})) AS lowest",
        f"BIGINT(floor(score * 0.01 * {max_percent})) AS highest",
    )
    queries_df = materialize(
        pairs_df.where("lowest <= highest").join(anchors_df, "anchor_id")
    )
    pair_keys = ["anchor_id", "positive_id", "positive_score"]
    return index.best(queries_df, pair_keys, negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled = f"{float(scale)}D * DOUBLE(x)"
    # A null component makes this predicate null; NaN and infinity fail the range check.
    in_range = f"forall(embedding, x -> abs({scaled}) < pow(2, 63))"
    return (
        embeddings.where(f"vec_id IS NOT NULL AND label IS NOT NULL AND {in_range}")
        .select(
            *named_columns(
                vec_id="BIGINT(vec_id)",
                vector=f"transform(embedding, x -> floor({scaled}))",
            ),
            "label",
            is_anchor.alias("is_anchor"),
        )
        .groupBy("vec_id")
        .agg(*named_columns(row="min(struct(label, vector, is_anchor))"))
        .select("vec_id", "row.*")
    )


class _PackedRows:
    """Search index of all candidate rows, packed into bit planes once and materialized."""

    def __init__(self, df: DataFrame, tile_bytes: int) -> None:
        bit_depth = (
            "length(bin(greatest(array_max(vector), ~array_min(vector), 0))) + 1"
        )
        num_rows, max_dims, num_planes = df.selectExpr(
            "count(*)",
            "greatest(max(size(vector)), 1)",
            f"coalesce(sum({bit_depth}), 0)",
        ).first()
        width = -(-max_dims // DIMS_PER_GROUP) * DIMS_PER_GROUP
        self._width, self._tile_bytes = width, tile_bytes
        self._bytes = (
            num_planes * width // DIMS_PER_GROUP + num_rows * _ROW_OVERHEAD_BYTES
        )
        self._filled = expr(f"concat(vector, array_repeat(0L, {width} - size(vector)))")

        def pack_vectors(vectors: pa.Array) -> list:
            return [pack_planes(_to_matrix(vectors, width))]

        packed_df = map_blocks(
            df, pack_vectors, "planes binary", ["vec_id", "label"], [self._filled]
        )
        self._rows = materialize(packed_df)

    def best(
        self, queries_df: DataFrame, keys: list[str], k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` candidates per query, with their ``score`` and ``rank``.

        A query is an anchor with a score range from ``lowest`` to ``highest``, identified by
        ``keys``. ``same_label`` selects whether candidates must match or differ from the anchor's
        label. The anchor itself is excluded.
        """
        num_blocks, num_slices = self._tiling(queries_df.count())
        width = self._width

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            queries = queries.sort_by(
                [("label", "ascending"), ("anchor_id", "ascending")]
            )
            matches = _Tile(queries, candidates.sort_by("vec_id"), width).best(
                k, same_label
            )
            return pa.table(
                [*queries.select(keys).take(matches[0]).columns, *matches[1:]],
                output_cols,
            )

        output_cols = [*keys, "vec_id", "score"]
        query_side = with_columns(
            queries_df.withColumn("vector", self._filled),
            block=f"pmod(hash(anchor_id), {num_blocks})",
            slice=f"explode(sequence(0, {num_slices - 1}))",
        )
        index_side = with_columns(
            self._rows,
            block=f"explode(sequence(0, {num_blocks - 1}))",
            slice=f"pmod(hash(vec_id), {num_slices})",
        )
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions.
        query_side, index_side = (
            with_columns(side, tile=f"block * {num_slices} + slice")
            .repartitionById(num_blocks * num_slices, "tile")
            .groupBy("tile")
            for side in (query_side, index_side)
        )
        matches_df = query_side.cogroup(index_side).applyInArrow(
            search_tile, " long, ".join(output_cols) + " long"
        )
        window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY score DESC, vec_id"
        return with_columns(
            matches_df, rank=f"row_number() OVER ({window_spec})"
        ).where(f"rank <= {k}")

    def _tiling(self, num_queries: int) -> tuple[int, int]:
        """Return query block and candidate slice counts that bound tile size and use all cores."""
        query_bytes = 8 * self._width + _ROW_OVERHEAD_BYTES
        num_blocks = num_queries * query_bytes // self._tile_bytes + 1
        num_cores = self._rows.sparkSession.sparkContext.defaultParallelism
        return num_blocks, max(
            self._bytes // self._tile_bytes + 1, num_cores // num_blocks
        )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


class _Tile:
    """Scores a block of queries against a slice of candidates, which must be sorted by id."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, width: int) -> None:
        self._bands = queries
        self._width = width
        self._ids = candidates["vec_id"].to_numpy()
        self._known_labels = queries["label"].unique()
        self._labels = self._label_numbers(candidates)
        self._packed = PackedVectors(candidates["planes"].to_pylist(), width)

    def best(self, k: int, same_label: bool) -> np.ndarray:
        """Return each query's top ``k`` matches as stacked query indices, ids and scores."""
        batch_size = max(_LOOKUP_TABLES_PER_BATCH * DIMS_PER_GROUP // self._width, 1)
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(self._bands), batch_size):
            results.append(
                self._best_of(self._bands.slice(start, batch_size), k, same_label)
            )
            results[-1][0] += start
        return np.hstack(results)

    def _best_of(self, queries: pa.Table, k: int, same_label: bool) -> np.ndarray:
        anchor_ids = queries["anchor_id"].to_numpy()
        labels = self._label_numbers(queries)
        _, unique_idx, inverse_idx = np.unique(
            anchor_ids, return_index=True, return_inverse=True
        )
        lookup_tables = subset_sums(
            _to_matrix(queries["vector"], self._width)[unique_idx]
        )
        min_scores = queries["lowest"].to_numpy().copy()
        max_scores = queries["highest"].to_numpy()
        top_k = np.zeros((3, 0), np.int64)
        is_eligible = np.isin(self._labels, labels) | (not same_label)
        for batch in _iter_growing_batches(np.flatnonzero(is_eligible)):
            scores = inner_products(lookup_tables, self._packed.planes(batch)).T.take(
                inverse_idx, axis=0
            )
            query_idx, row_idx = _find_scores_in_bounds(scores, min_scores, max_scores)
            matches = np.stack(
                [
                    query_idx,
                    self._ids[batch[row_idx]],
                    scores[query_idx, row_idx].astype(np.int64),
                ]
            )
            label_mask = (
                self._labels[batch[row_idx]] == labels[query_idx]
            ) == same_label
            top_k = np.hstack(
                [top_k, matches[:, label_mask & (matches[1] != anchor_ids[query_idx])]]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            # Later rows have higher ids and lose ties, so they must beat a query's k-th score.
            full_queries, _, kth_scores = top_k[:, ranks == k - 1]
            min_scores[full_queries] = kth_scores + 1
            top_k = top_k[:, ranks < k]
        return top_k

    def _label_numbers(self, table: pa.Table) -> np.ndarray:
        return pc.index_in(table["label"], self._known_labels).fill_null(-1).to_numpy()


def _find_scores_in_bounds(
    scores: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query and row indices of in-range scores, comparing in the dtype of ``scores``."""
    limits = np.iinfo(np.int64 if scores.dtype == object else scores.dtype)
    low, high = np.clip([min_scores, max_scores], limits.min, limits.max).astype(
        scores.dtype
    )[..., None]
    return np.divmod(
        np.flatnonzero((scores >= low) & (scores <= high)), scores.shape[1]
    )


def _iter_growing_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield small batches first, since few rows can be pruned until each query has k matches."""
    start = 0
    while start < len(rows):
        end = start + min(max(start, 32), _ROWS_PER_BATCH)
        yield rows[start:end]
        start = end
