"""Helpers for building DataFrame columns from named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def with_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument, resolving each against ``input_df``."""
    return input_df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
