"""Join helpers that handle growing tables and skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cartquote.functions.columns import with_columns, named_columns

# Limit on in-memory size. Tables over an eighth of this on disk are rejected without a scan.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 8

# Up to this many batch keys are pushed down as an IN list; larger batches use a range filter.
_MAX_IN_LIST_KEYS = 1_000

_size_cache: WeakKeyDictionary[DataFrame, tuple[int, int]] = WeakKeyDictionary()


def stored_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``rows``, which is very large if unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame, *bounding_tables: DataFrame) -> bool:
    """Return whether ``rows`` can be broadcast, based on row count, column count and string size.

    If ``rows`` is expensive to compute, pass ``bounding_tables`` to measure instead: materialized
    tables whose combined row count and string size are at least as large.
    """
    tables = bounding_tables or [rows]
    if 8 * sum(map(stored_bytes, tables)) > BROADCAST_LIMIT_BYTES:
        return False
    row_count, string_bytes = map(sum, zip(*map(_measure_size, tables)))
    return (
        row_count * _FIELD_BYTES * (len(rows.columns) + 1) + string_bytes
        <= BROADCAST_LIMIT_BYTES
    )


def _measure_size(table: DataFrame) -> tuple[int, int]:
    """Compute and cache the row count and string bytes, since file size does not bound them."""
    if table not in _size_cache:
        variable_width_cols = [
            name for name, dtype in table.dtypes if dtype == "string" or "<" in dtype
        ]
        length_terms = (
            f" + coalesce(sum(octet_length(STRING({name}))), 0)"
            for name in variable_width_cols
        )
        (stats,) = (
            table.coalesce(1)
            .selectExpr("count(*)", f"0{''.join(length_terms)}")
            .collect()
        )
        _size_cache[table] = tuple(stats)
    return _size_cache[table]


def broadcast_if_small(rows: DataFrame, *bounding_tables: DataFrame) -> DataFrame:
    """Add a broadcast hint if :func:`is_broadcastable`; otherwise return ``rows`` unchanged."""
    return rows.hint("broadcast") if is_broadcastable(rows, *bounding_tables) else rows


def make_key_filter(
    batch: DataFrame, key: str, drop: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter that keeps rows whose integer ``key`` is in the materialized ``batch``.

    The predicate is pushed down, so scans skip files and row groups that cannot contain the keys.
    With ``drop``, the filter is inverted and keeps all other rows.
    """
    keys = batch.select(key).dropna()
    min_key, max_key, key_count = keys.selectExpr(
        f"min({key})", f"max({key})", "count(*)"
    ).first()
    if key_count <= _MAX_IN_LIST_KEYS:
        in_list = ", ".join(f"{value}L" for (value,) in keys.collect()) or "NULL"
        predicate = f"{key} IN ({in_list})"
        return lambda rows: rows.where(
            f"({predicate}) IS NOT TRUE" if drop else predicate
        )
    # Pack 64 consecutive keys into each bitmap word, so a broadcast holds up to 64 times as many.
    word_index = f"shiftright({key}, 6)"
    bit_mask = f"shiftleft(1L, INT({key} & 63))"
    bitmap = keys.groupBy(*named_columns(key_word=word_index)).agg(
        *named_columns(key_bits=f"bit_or({bit_mask})")
    )
    max_words = BROADCAST_LIMIT_BYTES // (3 * _FIELD_BYTES)
    if key_count <= max_words or bitmap.count() <= max_words:
        bitmap = bitmap.hint("broadcast")
    in_bitmap = expr(f"{word_index} = key_word AND (key_bits & {bit_mask}) != 0")
    if drop:
        return lambda rows: rows.join(bitmap, in_bitmap, "left_anti")
    return lambda rows: rows.where(col(key).between(min_key, max_key)).join(
        bitmap, in_bitmap, "left_semi"
    )


def build_lookup_table(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate to one row per key, for joining to a table whose keys may be skewed.

    Adaptive query execution (AQE) splits a skewed key only if both join sides come directly from a
    shuffle. A plain ``groupBy(keys)`` would share its shuffle with the join and prevent that, so
    the keys are grouped as a single struct.
    """
    grouped = rows.groupBy(*named_columns(key=f"struct({', '.join(keys)})")).agg(
        *named_columns(**aggregates)
    )
    return grouped.selectExpr("key.*", *aggregates)


def join_with_zero_defaults(rows: DataFrame, metrics: DataFrame, key: str) -> DataFrame:
    """Left join ``metrics``, using zeros for unmatched keys and preserving nulls in matched rows."""
    joined = rows.join(with_columns(metrics, has_figures="true"), key, "left")
    fill_exprs = {
        name: f"IF(has_figures, {name}, 0)" for name in metrics.columns if name != key
    }
    return with_columns(joined, **fill_exprs).drop("has_figures")


def attach(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``lookup`` on ``keys`` using null-safe equality."""
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), join_condition, "left"
    ).drop(*key_aliases.values())
