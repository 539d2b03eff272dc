"""Fuzzy join on edit distance, using a deletion neighbourhood (symmetric delete) index.

Two strings within d edits become equal after deleting at most d characters from each. Both sides
are therefore expanded into hashes of all such variants and equi-joined, and the exact distance is
computed for the few resulting candidate pairs. Distances are measured in code points.

The same holds for any substring *window* at the same offset from either end of both strings. A
long string is therefore looked up by its most selective window. Its variant count then grows
linearly with its length, and URLs that differ in only a few characters do not all get paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns
from cartquote.plans.joins import broadcast_if_small, build_lookup_table
from cartquote.plans.scratch import materialize

# Window size. Strings up to this length are looked up whole. Affects performance only.
INDEXED_CHARACTERS = 24


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: int,
    window_size: int = INDEXED_CHARACTERS,
) -> DataFrame:
    """Return the distinct string pairs within ``max_distance``, with their ``edit_distance``.

    Each side must be a materialized table with one column of distinct strings, and the column names
    must differ. An edit inserts, deletes or replaces one character. Nulls never match.
    """
    ours = _filter_by_length(left.toDF("ours"), right, max_distance)
    theirs = _filter_by_length(right.toDF("theirs"), left, max_distance)
    short_left = ours.where(f"length(ours) <= {window_size}")
    short_right = theirs.where(f"length(theirs) <= {window_size + max_distance}")
    candidates = _neighbours(short_left, short_right, max_distance)
    if not (long_left := ours.where(f"length(ours) > {window_size}")).isEmpty():
        long_right = theirs.where(f"length(theirs) > {window_size - max_distance}")
        candidates = candidates.unionByName(
            _by_rarest_window(long_left, long_right, max_distance, window_size)
        )
    with_distances = candidates.selectExpr(
        "ours", "theirs", f"levenshtein(ours, theirs, {max_distance}) AS edit_distance"
    )
    matches = with_distances.where("edit_distance >= 0").distinct()
    return matches.toDF(*left.columns, *right.columns, "edit_distance")


def _filter_by_length(texts: DataFrame, others: DataFrame, distance: int) -> DataFrame:
    lengths = others.toDF("other").selectExpr("length(other) AS size").distinct()
    expanded_lengths = lengths.selectExpr(
        f"explode(sequence(size - {distance}, size + {distance}))"
    )
    valid_lengths = broadcast_if_small(
        materialize(expanded_lengths.toDF("text_size").distinct())
    )
    with_length = with_columns(texts, text_size=f"length({texts.columns[0]})")
    return with_length.join(valid_lengths, "text_size", "left_semi").drop("text_size")


def _neighbours(
    ours: DataFrame, theirs: DataFrame, distance: int, *keys: str
) -> DataFrame:
    """Join ``ours`` and ``theirs`` on ``keys``, returning one row per shared deletion variant.

    Each string has dozens of variants, which Spark's estimates miss, so a sort-merge join is forced
    to prevent either side from being broadcast.
    """
    probes = _generate_deletion_variants(ours, "ours", distance).hint("merge")
    return (
        _generate_deletion_variants(theirs, "theirs", distance)
        .join(probes, [*keys, "variant"])
        .drop("variant")
    )


def _by_rarest_window(
    ours: DataFrame, theirs: DataFrame, distance: int, size: int
) -> DataFrame:
    """Generate candidate pairs using the most selective window of each string in ``ours``.

    Candidates are counted before pairs are built, and strings are shuffled as digests until then.
    """
    ours = with_columns(ours, our_id="sha2(ours, 256)")
    theirs = with_columns(theirs, id="sha2(theirs, 256)")
    left_windows = materialize(_split_into_windows(ours, "ours", size, spare=0))
    right_windows = materialize(
        _split_into_windows(theirs, "theirs", size, spare=distance)
    )
    index = materialize(right_windows.groupBy("place", "theirs").count())
    variant_counts = build_lookup_table(
        _generate_deletion_variants(index, "theirs", distance),
        ["place", "variant"],
        partners="sum(count)",
    )
    probes = _generate_deletion_variants(
        left_windows.select("place", "ours").distinct(), "ours", distance
    )
    window_costs = build_lookup_table(
        probes.join(variant_counts, ["place", "variant"], "left"),
        ["place", "ours"],
        cost="coalesce(sum(partners), 0)",
    )
    best_windows = materialize(
        left_windows.join(window_costs, ["place", "ours"])
        .groupBy("our_id")
        .agg(*named_columns(best="min(struct(cost, place, ours))"))
        .select("our_id", "best.place", "best.ours")
    )
    window_pairs = _neighbours(
        best_windows.drop("our_id").distinct(), index.drop("count"), distance, "place"
    )
    id_pairs = best_windows.join(window_pairs.distinct(), ["place", "ours"]).join(
        right_windows, ["place", "theirs"]
    )
    candidates = id_pairs.select("our_id", "id").join(ours, "our_id").join(theirs, "id")
    return candidates.select("ours", "theirs")


def _split_into_windows(
    texts: DataFrame, name: str, size: int, spare: int
) -> DataFrame:
    """Explode each string into half-overlapping windows and a suffix, with offsets in ``place``.

    Offsets are generated as if the string were ``spare`` characters longer.
    """
    last_offset = f"length({name}) + {spare + 1 - size}"
    offsets = f"array_append(sequence(1, greatest({last_offset}, 1), {max(size // 2, 1)}), {-size})"
    with_offsets = with_columns(texts, place=f"explode({offsets})")
    return with_columns(with_offsets, **{name: f"substr({name}, place, {size})"})


def _generate_deletion_variants(
    texts: DataFrame, name: str, max_deletions: int
) -> DataFrame:
    """Explode each string into one row per deletion variant, with its hash in ``variant``.

    To limit duplicates, characters are deleted left to right, and only the first in a run of equal
    characters is eligible. A deletion past the last character is a no-op.
    """
    df = with_columns(texts, rest=name, done="1")
    input_cols = texts.columns
    for _ in range(max_deletions):
        df = (
            with_columns(df, cut="explode(sequence(done, length(rest) + 1))")
            .where("cut = done OR substr(rest, cut, 1) != substr(rest, cut - 1, 1)")
            .select(
                *input_cols,
                *named_columns(
                    rest="left(rest, cut - 1) || substr(rest, cut + 1)", done="cut"
                ),
            )
        )
    return df.selectExpr(*input_cols, "xxhash64(rest) AS variant")
