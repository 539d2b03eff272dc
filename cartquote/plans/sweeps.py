"""Skew-tolerant running aggregates over the ordered rows of each key.

Non-skewed keys need one shuffle and a window. Hot keys are range-partitioned by sort order, one
task per range, and one summary row per range carries the aggregates across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from cartquote.functions.columns import with_columns, named_columns
from cartquote.plans.joins import attach, broadcast_if_small
from cartquote.plans.scratch import materialize

# Keys with roughly this many rows or more are range-partitioned. Does not affect results.
ROWS_PER_TASK = "spark.cartquote.maxSweepRowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

# Hot keys are detected by sampling, with this many sampled rows expected per full task.
_SAMPLES_PER_TASK = 200

# Maps each output column to an aggregate function ("sum", "min" or "max") and its input expression.
Aggregates = Mapping[str, tuple[str, str]]

_MERGE_EXPRS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is too large for a single task."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], *passes: Aggregates
) -> DataFrame:
    """Add aggregates over the preceding rows of each key, or null if there are no preceding values.

    Each of the ``passes`` can reference columns added by earlier passes. Ties in ``order`` are
    broken arbitrarily. Null is treated as a regular key. ``df`` is scanned multiple times.
    """
    max_rows = get_max_rows_per_task(df.sparkSession)
    fraction = min(_SAMPLES_PER_TASK / max_rows, 1.0)
    sample_counts = (
        df.sample(fraction, seed=0).groupBy(struct(*keys).alias("hot_key")).count()
    )
    hot_keys = materialize(sample_counts.where(f"count > {max_rows * fraction}"))
    (hot_sample_count,) = hot_keys.agg(F.sum("count")).first()
    if not hot_sample_count:
        return _aggregate_over_window(df, keys, order, *passes)

    hot_keys = broadcast_if_small(hot_keys)
    is_hot = struct(*keys) == col("hot_key")
    skewed_df = df.join(hot_keys, is_hot, "left_semi").repartitionByRange(
        int(hot_sample_count / fraction / max_rows) + 1,
        *keys,
        *order,
        xxhash64(*df.columns),
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    skewed_df = materialize(with_columns(skewed_df, range_no="spark_partition_id()"))
    for aggregates in passes:
        skewed_df = _aggregate_across_ranges(skewed_df, keys, order, aggregates)
    non_skewed_df = _aggregate_over_window(
        df.join(hot_keys, is_hot, "left_anti"), keys, order, *passes
    )
    return non_skewed_df.unionByName(skewed_df.drop("range_no"))


def _aggregate_over_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], *passes: Aggregates
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for aggregates in passes:
        agg_columns = {
            name: F.expr(f"{func}({expr})") for name, (func, expr) in aggregates.items()
        }
        df = df.withColumns(
            {name: column.over(window) for name, column in agg_columns.items()}
        )
    return df


def _aggregate_across_ranges(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], aggregates: Aggregates
) -> DataFrame:
    summary_exprs = {}
    carry_aggs = {}
    merge_exprs = {}
    for name, (func, expr) in aggregates.items():
        carry_col = f"carried_{name}"
        summary_exprs[carry_col], carry_aggs[carry_col] = f"{func}({expr})", (
            func,
            carry_col,
        )
        merge_exprs[name] = _MERGE_EXPRS[func].format(name, carry_col)
    range_keys = [*keys, "range_no"]
    summary_df = df.groupBy(range_keys).agg(*named_columns(**summary_exprs))
    carry_df = broadcast_if_small(
        materialize(
            _aggregate_over_window(summary_df, keys, [col("range_no")], carry_aggs)
        )
    )
    joined_df = attach(
        _aggregate_over_window(df, range_keys, order, aggregates), carry_df, range_keys
    )
    return with_columns(joined_df, **merge_exprs).drop(*carry_aggs)
