"""Near-duplicate detection with SimHash.

Documents are linked when their 64-bit fingerprints are within a small Hamming distance, and each
connected component is a duplicate group. Fingerprints are deduplicated before the search, so any
number of copies costs one row. The search is exact: it probes the bit partitions chosen by
:mod:`cartquote.llm.pigeonhole` and verifies the distance of each candidate pair.

Null, empty or blank text has fingerprint zero and is linked as usual. Long texts are not truncated.
Identical rows count as duplicates. A null ``doc_id`` is never the component id if the component has
a non-null id. Empty input produces empty output, and extra input columns never collide with
internal ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, struct
from xxhash import xxh64_digest

from cartquote.functions.columns import named_columns
from cartquote.llm.frames import document_key, map_texts, stored_lookup
from cartquote.llm.pigeonhole import (
    BITS,
    BitPartition,
    generate_flip_masks,
    bits_to_mask,
    plan_search,
)
from cartquote.plans.components import connected_components
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Lowercasing and
    whitespace splitting are ASCII-only. Text with fewer than ``shingle_words`` words forms a single
    shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while packed := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def fingerprint_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each ``text``."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint long", keep)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id)."""
    doc_fingerprints = materialize(fingerprint_documents(docs, shingle_words))
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        *named_columns(lowest="min(doc_id)")
    )
    with_roots = materialize(_with_component_root(distinct_fingerprints, max_distance))
    component_ids = build_lookup_table(with_roots, ["root"], component_id="min(lowest)")
    components = with_roots.join(component_ids, "root")
    return doc_fingerprints.join(components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the full row with the lowest ``doc_id`` (nulls last) in each duplicate group."""
    keyed_docs = docs.select(document_key().alias("key"), "text")
    distinct_fingerprints = (
        fingerprint_documents(keyed_docs, shingle_words, keep=["key"])
        .groupBy("fingerprint")
        .agg(
            *named_columns(lowest="min(struct(key.doc_id IS NULL AS is_unnamed, key))")
        )
    )
    canonical_keys = (
        _with_component_root(distinct_fingerprints, max_distance)
        .groupBy("root")
        .agg(*named_columns(key="min(lowest).key"))
    )
    rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return (
        rows.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _with_component_root(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the component's lowest fingerprint. Expects one row per ``fingerprint``."""
    fingerprints = materialize(fingerprints)
    edges = link_fingerprints(fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    bit_partitions: Sequence[BitPartition] | None = None,
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values within ``max_distance`` of each other.

    Some pairs may be omitted, but the connected components are the same as with all pairs.

    Each probe is compared with at most ``max_bucket_size`` fingerprints. Fingerprints that belong
    to or probe a larger bucket are linked by midpoint instead, so the limit never affects the
    components.
    """
    bit_partitions = bit_partitions or plan_search(fingerprints, max_distance)
    index = _bucket_fingerprints(
        fingerprints, [part._replace(threshold=0) for part in bit_partitions]
    )
    probes = _bucket_fingerprints(fingerprints, bit_partitions)
    bucket_keys = ["part", "bits"]
    hot_buckets = stored_lookup(
        index.groupBy(bucket_keys).count().where(f"count > {max_bucket_size}")
    )
    verified_edges = (
        probes.join(hot_buckets, bucket_keys, "left_anti")
        .join(
            index.join(hot_buckets, bucket_keys, "left_anti").toDF(
                *bucket_keys, "other"
            ),
            bucket_keys,
        )
        .where(
            f"other < fingerprint AND bit_count(fingerprint ^ other) <= {max_distance}"
        )
        .select("fingerprint", "other")
    )
    if hot_buckets.isEmpty():
        return verified_edges
    hot_fingerprints = (
        probes.join(hot_buckets, bucket_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return verified_edges.union(_link_by_midpoint(hot_fingerprints, max_distance))


def _bucket_fingerprints(
    fingerprints: DataFrame, bit_partitions: Sequence[BitPartition]
) -> DataFrame:
    """Assign each fingerprint to every bucket within each bit partition's Hamming threshold."""
    variants = ", ".join(
        f"struct({part_idx}, {bits_to_mask(part.bits)}L, {flip_mask}L)"
        for part_idx, part in enumerate(bit_partitions)
        for flip_mask in generate_flip_masks(part.bits, part.threshold)
    )
    exploded = fingerprints.selectExpr(
        "fingerprint", f"inline(array({variants})) AS (part, mask, flip)"
    )
    return exploded.selectExpr(
        "part", "(fingerprint & mask) ^ flip AS bits", "fingerprint"
    )


def _link_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link densely clustered fingerprints at a fixed cost each, without pairwise comparison.

    Two fingerprints are within distance d if and only if some midpoint is within floor(d / 2) of
    one and ceil(d / 2) of the other. Every fingerprint within ceil(d / 2) of a midpoint is linked
    to the lowest fingerprint within floor(d / 2) of that midpoint.
    """
    inner_radius = max_distance // 2
    flip_masks = ", ".join(
        f"{mask}L"
        for mask in generate_flip_masks(range(BITS), max_distance - inner_radius)
    )
    min_inner_expr = f"min(IF(bit_count(flip) <= {inner_radius}, fingerprint, NULL))"
    return (
        fingerprints.selectExpr("fingerprint", f"explode(array({flip_masks})) AS flip")
        .selectExpr(
            "fingerprint",
            f"{min_inner_expr} OVER (PARTITION BY fingerprint ^ flip) AS other",
        )
        .where("other != fingerprint")
    )
