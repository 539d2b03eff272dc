"""Ordered window functions for groups that may be too large for one task.

Rows are range-partitioned into blocks, so a large group spans many tasks. Each task processes its
own block, and one summary row per block propagates a group's state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns
from cartquote.plans.joins import attach
from cartquote.plans.scratch import materialize


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, value: str
) -> DataFrame:
    """Add column ``name`` with the group's running sum of ``value``, including the current row."""
    blocks = _with_prior_blocks_aggregate(
        df, keys, order, per_block=f"sum({value})", across_blocks="sum"
    )
    local_sum = (
        f"sum({value}) OVER ({_block_window(keys, order)} ROWS UNBOUNDED PRECEDING)"
    )
    return with_columns(blocks, **{name: f"coalesce(carry, 0) + {local_sum}"}).drop(
        "block", "carry"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, value: str
) -> DataFrame:
    """Add column ``name`` with the group's previous ``value``, if any. Values must be non-null."""
    last_row = f"max(struct({', '.join(order)}, {value} AS value))"
    blocks = _with_prior_blocks_aggregate(
        df, keys, order, per_block=last_row, across_blocks="max"
    )
    local_lag = f"lag({value}) OVER ({_block_window(keys, order)})"
    return with_columns(blocks, **{name: f"coalesce({local_lag}, carry.value)"}).drop(
        "block", "carry"
    )


def _block_window(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY block, {', '.join(keys)} ORDER BY {', '.join(order)}"


def _with_prior_blocks_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    per_block: str,
    across_blocks: str,
) -> DataFrame:
    """Add ``block`` (the partition ID) and ``carry`` (the group's aggregate over prior blocks)."""
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    blocks = materialize(
        with_columns(df.repartitionByRange(*keys, *order), block="spark_partition_id()")
    )
    prior_window = f"""PARTITION BY {', '.join(keys)} ORDER BY block
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    prior_aggregates = (
        blocks.groupBy("block", *keys)
        .agg(*named_columns(summary=per_block))
        .selectExpr(
            "block", *keys, f"{across_blocks}(summary) OVER ({prior_window}) AS carry"
        )
        .where("carry IS NOT NULL")
    )
    return attach(blocks, prior_aggregates, ["block", *keys])
