"""Temporal joins that Spark lacks: as-of joins and interval overlap joins.

Expressed as inequality joins, these would compare every pair of rows within a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, desc_nulls_first

from cartquote.functions.clock import to_micros
from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.plans.joins import broadcast_if_small
from cartquote.plans.scratch import materialize
from cartquote.plans.sweeps import with_running_aggregates


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    ties: Sequence[str] = (),
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with equal keys at or before its time.

    ``forward`` matches the earliest row at or after that time instead, and ``strict`` excludes equal
    times. Both time expressions must have the same orderable type. Ties between right rows are
    broken by the ``ties`` columns and then all other columns, in the same direction. Null keys and
    times never match, and unmatched rows have nulls in the right columns.

    Both sides are unioned and sorted, and right values are propagated with a running aggregate to
    avoid a pairwise join. Hot keys are range-partitioned by time.
    """
    value_columns = _get_right_value_columns(right, left, keys)
    struct_fields = ", ".join(dict.fromkeys([*ties, *value_columns]))
    right_events = (
        right.dropna(subset=list(keys))
        .selectExpr(
            *keys, f"{right_time} AS moment", f"struct({struct_fields}) AS offer"
        )
        .where("moment IS NOT NULL")
    )
    left_events = left.selectExpr(
        *keys, f"{left_time} AS moment", "struct(*) AS asking"
    )
    events = with_columns(
        union_all([right_events, left_events]), is_second=f"(asking IS NULL) = {strict}"
    )
    order = [
        (desc_nulls_first if forward else asc_nulls_first)("moment"),
        col("is_second"),
    ]
    nearest_agg = (
        "min" if forward else "max",
        "IF(asking IS NULL, struct(moment, offer), NULL)",
    )
    matched = with_running_aggregates(
        events, keys, order, {"nearest": nearest_agg}
    ).where("asking IS NOT NULL")
    return matched.select(
        "asking.*", *(f"nearest.offer.{name}" for name in value_columns)
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_width: timedelta,
) -> DataFrame:
    """Join rows with equal keys whose time intervals overlap, endpoints included.

    Each span is a (start, end) interval; null or reversed intervals never match. Intervals are
    exploded into the time bins they cover, which makes this an equi-join and spreads hot keys across
    bins. Each pair is kept only in the bin where its overlap starts.

    Bins are hierarchical, with each level 16 times as wide as the one below. An interval of any
    length is assigned the level at which it covers at most 17 bins, and each pair is joined at the
    higher of its two levels. ``bin_width`` is the width of the lowest level. It does not affect
    results and should be slightly longer than a typical interval. Both sides are scanned multiple
    times.
    """
    _get_right_value_columns(right, left, keys)
    join_keys = [*keys, "bin_level", "time_bin"]

    def to_bin(timestamp: str, level: str = "bin_level") -> str:
        base_bin = (
            f"{to_micros(timestamp)} div {bin_width // timedelta(microseconds=1)}"
        )
        return f"shiftright({base_bin}, 4 * {level})"

    def with_bin_level(df: DataFrame, start: str, end: str) -> DataFrame:
        level = f"length(hex({to_bin(end, '0')} - {to_bin(start, '0')})) - 1"
        return with_columns(
            df.dropna(subset=list(keys)).where(f"{start} <= {end}"), bin_level=level
        )

    def explode_bins(df: DataFrame, start: str, end: str) -> DataFrame:
        return with_columns(
            df, time_bin=f"explode(sequence({to_bin(start)}, {to_bin(end)}))"
        )

    left = with_bin_level(left, *left_span)
    right = with_bin_level(right, *right_span)
    candidate_dfs = [
        explode_bins(left, *left_span).join(explode_bins(right, *right_span), join_keys)
    ]
    sides = (left, left_span), (right, right_span)
    for (long_df, long_span), (short_df, short_span) in (sides, sides[::-1]):
        long_df = long_df.where("bin_level > 0")
        if levels := [
            str(level) for (level,) in long_df.select("bin_level").distinct().collect()
        ]:
            higher_levels = f"explode(filter(array({', '.join(levels)}), level -> level > bin_level))"
            long_bins = broadcast_if_small(
                materialize(explode_bins(long_df, *long_span))
            )
            short_bins = explode_bins(
                with_columns(short_df, bin_level=higher_levels), *short_span
            )
            candidate_dfs.append(short_bins.join(long_bins, join_keys))

    start, end = (", ".join(bounds) for bounds in zip(left_span, right_span))
    return (
        union_all(candidate_dfs)
        .where(
            f"greatest({start}) <= least({end}) AND time_bin = {to_bin(f'greatest({start})')}"
        )
        .drop("bin_level", "time_bin")
    )


def with_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    owner: str,
    span: tuple[str, str],
    label: str,
    bin_width: timedelta,
) -> DataFrame:
    """Add ``rival_count`` and ``first_rival`` to materialized, distinct rows without nulls.

    Rows conflict if they have equal keys, a different ``owner`` and overlapping intervals, endpoints
    included. ``rival_count`` is the number of conflicting rows. ``first_rival`` is the ``label`` of
    the one that starts first, with ties broken by the lowest label.

    Conflicts are counted without a pairwise join. A reverse-time sweep counts the intervals ending
    at or after a row's start, then subtracts those starting after its end and its same-owner
    overlaps. Only same-owner overlaps are joined, using :func:`overlap_join`, so they should be rare.
    """
    start, end = span
    interval_expr = f"struct({start}, {label} AS label, {owner} AS owner)"
    # The earliest interval from another owner either ranked behind a running minimum or was replaced by one.
    runner_up_expr = f"IF(is_end AND {owner} != leader.owner, greatest({interval_expr}, leader), NULL)"
    aggregated_events = with_running_aggregates(
        df.selectExpr(
            "*", f"stack(2, {end}, true, {start}, false) AS (moment, is_end)"
        ),
        keys,
        [desc("moment"), desc("is_end")],
        {
            "ended": ("sum", "INT(is_end)"),
            "started": ("sum", "INT(NOT is_end)"),
            "leader": ("min", f"IF(is_end, {interval_expr}, NULL)"),
        },
        {"second": ("min", runner_up_expr)},
    )
    overlap_counts = aggregated_events.selectExpr(
        *df.columns,
        "IF(is_end, -coalesce(started, 0), ended) AS rivals",
        f"IF(is_end, NULL, IF(leader.owner = {owner}, second.label, leader.label)) AS rival",
    )
    owner_intervals = df.selectExpr(
        *keys, owner, f"{start} AS own_start", f"{end} AS own_end"
    )
    same_owner_overlaps = overlap_join(
        df, owner_intervals, [*keys, owner], span, ("own_start", "own_end"), bin_width
    )
    return (
        union_all(
            [
                overlap_counts,
                same_owner_overlaps.selectExpr(*df.columns, "-1L AS rivals"),
            ]
        )
        .groupBy(df.columns)
        .agg(
            *named_columns(
                rival_count="sum(rivals)",
                first_rival="IF(sum(rivals) > 0, max(rival), NULL)",
            )
        )
    )


def _get_right_value_columns(
    right: DataFrame, left: DataFrame, keys: Sequence[str]
) -> list[str]:
    columns = [name for name in right.columns if name not in keys]
    if duplicate_columns := [name for name in columns if name in left.columns]:
        raise ValueError(f"both sides have the column {', '.join(duplicate_columns)}")
    return columns
