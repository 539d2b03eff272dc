"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartquote.plans.scratch import materialize

# Target block size. Vectorized code needs tens of bytes of memory per byte of text.
BLOCK_BYTES = 256 * 1024

# Broadcast threshold: tens of megabytes in total for rows with a few numeric columns.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<base_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{table_name}.parquet")


def sanitize_text(col_name: str) -> Column:
    """Cast to string, mapping nulls to empty text and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_hash() -> Column:
    """Return a hash of ``text``, or null if it is null or empty.

    The hash is nullable, so a join key containing it keeps the same type after materialization,
    which avoids a second shuffle.
    """
    return when(col("text") != "", xxhash64("text")).alias("text_hash")


def document_key() -> Column:
    """Return a join key that identifies a document even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", text_hash())


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str],
    text_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``func`` to text columns and return the ``keep`` columns plus those in ``result_ddl``.

    ``func`` receives one null-free Arrow array per column in ``text_cols`` and returns one sequence
    per result column. A result column replaces a ``keep`` column of the same name. No shuffle is
    required.
    """
    return map_blocks(
        df, func, result_ddl, keep, [sanitize_text(name) for name in text_cols]
    )


def map_blocks(
    df: DataFrame,
    func: Callable[..., Sequence],
    result_ddl: str,
    keep: Sequence[str],
    input_cols: Sequence[Column],
) -> DataFrame:
    """Like :func:`map_texts`, but accept any non-null string, binary or array ``input_cols``."""
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    input_df = df.select(
        *passthrough_cols,
        *(column.alias(f"__{i}") for i, column in enumerate(input_cols)),
    )
    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *result_schema.fields]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _split_batch(batch, batch.columns[len(passthrough_cols) :]):
                result_arrays = map(
                    pa.array,
                    func(*block.columns[len(passthrough_cols) :]),
                    result_types,
                )
                yield pa.record_batch(
                    [*block.columns[: len(passthrough_cols)], *result_arrays],
                    output_schema.names,
                )

    return input_df.mapInArrow(process_batches, output_schema)


def _split_batch(
    batch: pa.RecordBatch, input_arrays: Sequence[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into blocks of about ``BLOCK_BYTES`` per input array."""
    row_sizes = sum(
        (pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length)(
            values
        )
        .to_numpy()
        .astype(np.int64)
        for values in input_arrays
    )
    block_ids = (np.cumsum(row_sizes) - row_sizes) // (BLOCK_BYTES * len(input_arrays))
    block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    for start, end in pairwise([*block_starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def stored_lookup(df: DataFrame, max_broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize a DataFrame of fixed-width rows and add a broadcast hint if its row count is low.

    Larger tables feed the join directly from a shuffle, so adaptive query execution can split
    skewed partitions.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_broadcast_rows
        else materialized_df
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global zero-based row number by ``order_by`` without moving any group into one task.

    Sorted rows are materialized with their partition id and position. Only one summary row per
    partition is collected to the driver.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    start_indices = accumulate((count for _, _, count in partition_stats), initial=0)
    offsets = {
        partition_id: start - min_id
        for (partition_id, min_id, _), start in zip(partition_stats, start_indices)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        *df.columns, f"_place + array({offsets_sql})[_part] AS {output_col}"
    )
