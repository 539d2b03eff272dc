"""Two strategies for partitioning a cart's rows across the cluster.

The pricing operators need only two kinds of aggregation within a cart: group totals and running
totals. They delegate both to a layout, so each rule is written once and works with either
strategy:

* :class:`ColocatedLayout` shuffles once, by cart, and computes everything with window functions.
* :class:`DistributedLayout` never needs a whole cart in one partition, so carts can be any size.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns
from cartquote.plans import ranges
from cartquote.plans.joins import attach, is_broadcastable, stored_bytes
from cartquote.plans.scratch import materialize

# Target maximum of lines per task. Each line fans out into several wide line-discount rows, which
# the task sorts five times, so a task that exceeds its memory spills repeatedly.
LINES_PER_TASK = "spark.cartquote.linesPerTask"
DEFAULT_LINES_PER_TASK = 128 * 1024

_MIN_LINES_PER_TASK = 10 * 1024
_STORED_LINE_BYTES = 8

# Spark's size estimate is far above this threshold when the actual size is unknown.
_UNKNOWN_BYTES = 1 << 50


@dataclass(frozen=True)
class Layout(ABC):
    """Base partitioning strategy. Rows with the same ``key`` columns are priced as one cart."""

    key: tuple[str, ...] = ("cart_id",)

    def per(self, scenario_col: str) -> Layout:
        """Return a copy that prices each cart separately for every value of ``scenario_col``."""
        return replace(self, key=(*self.key, scenario_col))

    def carry(
        self,
        df: DataFrame,
        passthrough_cols: Sequence[str],
        *operators: Callable[[DataFrame, Layout], DataFrame],
    ) -> DataFrame:
        """Apply ``operators`` in order. They may read ``passthrough_cols`` but not modify them."""
        for operator in operators:
            df = operator(df, self)
        return df

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Partition rows as needed for downstream per-cart operations."""

    @abstractmethod
    def prepare(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        """Prepare :meth:`gather` output for totals whose group and sort keys start with ``order``."""

    @abstractmethod
    def sort(
        self, df: DataFrame, order: Sequence[str], descending: Sequence[str]
    ) -> DataFrame:
        """Sort rows from :meth:`gather` for output: by cart, then by ``order``."""

    @abstractmethod
    def with_totals(
        self, df: DataFrame, group_cols: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add ``aggregates`` to each row, computed per cart and ``group_cols``."""

    def with_nested_totals(
        self,
        df: DataFrame,
        cart_aggregates: Mapping[str, str],
        group_cols: Sequence[str],
        running_sums: Mapping[str, str] | None = None,
        **aggregates: str,
    ) -> DataFrame:
        """Like :meth:`with_totals`, but also add ``cart_aggregates`` over the whole cart.

        ``running_sums`` accumulate over the cart's groups in order, through the current row's group.
        """
        for name, value in (running_sums or {}).items():
            df = self.with_running_total(df, [], group_cols, name, value)
        for level_cols, level_aggregates in ([], cart_aggregates), (
            group_cols,
            aggregates,
        ):
            if level_aggregates:
                df = self.with_totals(df, level_cols, **level_aggregates)
        return df

    @abstractmethod
    def with_running_total(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[str],
        name: str,
        value: str,
    ) -> DataFrame:
        """Add column ``name`` with the group's running sum of ``value``, including ties in ``order``.

        Rows with a null ``value`` are ignored, and their result is undefined.
        """


@dataclass(frozen=True, kw_only=True)
class ColocatedLayout(Layout):
    """Layout that keeps all rows of a cart in a single partition.

    The number of ``partitions`` is fixed because lines are small and fan out only after the
    shuffle. Based on their size, adaptive query execution would coalesce them into too few tasks.
    """

    partitions: int

    @classmethod
    def sized_for(
        cls, lines: DataFrame, line_count: int | None = None
    ) -> ColocatedLayout:
        """Create a layout whose partition count scales with the lines, using all cores if worthwhile.

        If ``line_count`` is omitted, it is estimated from the size of ``lines`` on disk.
        """
        spark = lines.sparkSession
        cores = spark.sparkContext.defaultParallelism
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        lines_per_task = int(
            spark.conf.get(LINES_PER_TASK, str(DEFAULT_LINES_PER_TASK))
        )
        if line_count is None:
            size = stored_bytes(lines)
            line_count = (
                shuffle_partitions * lines_per_task
                if size >= _UNKNOWN_BYTES
                else size // _STORED_LINE_BYTES
            )
        min_partitions = ceil(line_count / lines_per_task)
        if min_partitions > cores:
            min_partitions = cores * ceil(min_partitions / cores)
        partitions = max(
            min_partitions, min(line_count // _MIN_LINES_PER_TASK, cores), 2
        )
        # A shuffle identical to an upstream join's would be optimized away, allowing coalescing.
        return cls(
            partitions=(
                2 * partitions if partitions == shuffle_partitions else partitions
            )
        )

    def carry(self, df, passthrough_cols, *operators):
        if not passthrough_cols:
            return super().carry(df, passthrough_cols, *operators)
        # Each window copies rows column by column, but copies a struct in one operation. Operators
        # still see the top-level columns, and Spark prunes each one after its last use.
        packed = with_columns(df, carried=f"struct({', '.join(passthrough_cols)})")
        result = super().carry(packed, passthrough_cols, *operators)
        return with_columns(
            result, **{name: f"carried.{name}" for name in passthrough_cols}
        ).drop("carried")

    def gather(self, df):
        return df.repartition(self.partitions, "cart_id")

    def prepare(self, df, order):
        return df.sortWithinPartitions(*self.key, *order)

    def sort(self, df, order, descending):
        columns = [*self.key, *order]
        return df.sortWithinPartitions(
            columns, ascending=[c not in descending for c in columns]
        )

    def with_totals(self, df, group_cols, **aggregates):
        window = f"PARTITION BY {', '.join([*self.key, *group_cols])}"
        return with_columns(
            df, **{name: f"{agg} OVER ({window})" for name, agg in aggregates.items()}
        )

    def with_nested_totals(
        self, df, cart_aggregates, group_cols, running_sums=None, **aggregates
    ):
        # A group's rows are peers in the window ordering, so one pass computes both levels.
        window = f"PARTITION BY {', '.join(self.key)} ORDER BY {', '.join(group_cols)}"
        cart_window = (
            f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        group_window = f"{window} RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        return with_columns(
            df,
            **{
                name: f"sum({value}) OVER ({window})"
                for name, value in (running_sums or {}).items()
            },
            **{
                name: f"{agg} OVER ({cart_window})"
                for name, agg in cart_aggregates.items()
            },
            **{
                name: f"{agg} OVER ({group_window})" for name, agg in aggregates.items()
            },
        )

    def with_running_total(self, df, group_cols, order, name, value):
        window = f"PARTITION BY {', '.join([*self.key, *group_cols])} ORDER BY {', '.join(order)}"
        return with_columns(df, **{name: f"sum({value}) OVER ({window})"})


class DistributedLayout(Layout):
    """Layout in which a cart spans many partitions; totals are pre-aggregated and joined back.

    Each total rescans the rows, so they are materialized after every shuffle.
    """

    def gather(self, df):
        return df

    def prepare(self, df, order):
        return materialize(df.repartition(*self.key, *order))

    def sort(self, df, order, descending):
        columns = [*self.key, *order]
        return df.orderBy(columns, ascending=[c not in descending for c in columns])

    def with_totals(self, df, group_cols, **aggregates):
        keys = [*self.key, *group_cols]
        return _join_totals(
            df, df.groupBy(keys).agg(*named_columns(**aggregates)), keys
        )

    def with_running_total(self, df, group_cols, order, name, value):
        keys = [*self.key, *group_cols]
        subtotals = (
            df.groupBy(*keys, *order)
            .agg(*named_columns(part=f"sum({value})"))
            .dropna(subset="part")
        )
        totals = ranges.with_running_total(subtotals, keys, order, name, "part").drop(
            "part"
        )
        return _join_totals(df, totals, [*keys, *order])


def _join_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    totals = materialize(totals)
    if is_broadcastable(totals):
        return attach(df, totals.hint("broadcast"), keys)
    return materialize(attach(df, totals, keys))
