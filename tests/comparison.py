"""Helpers for running Spark queries and comparing their results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartquote import duckdb_sql
from cartquote.plans.pricing import COLOCATED_CART_SIZE
from cartquote.sources.schemas import INPUT_SCHEMAS


class Expected:
    """Runs the DuckDB reference statements on an input folder and caches their results."""

    def __init__(self, folder: str) -> None:
        self.connection = duckdb.connect()
        self.computed: set[str] = set()
        for name in INPUT_SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def query(self, sql: str, *statements: str) -> pa.Table:
        """Run SQL over the inputs and the named statements."""
        for name in statements:
            self._compute(name)
        return self.connection.sql(sql).to_arrow_table()

    def _compute(self, name: str) -> None:
        if name not in self.computed:
            for dependency in duckdb_sql.get_dependencies(name):
                self._compute(dependency)
            self.connection.execute(
                f"CREATE TABLE {name} AS {duckdb_sql.get_statement_body(name)}"
            )
            self.computed.add(name)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(expected), (
        _get_column_types(actual),
        _get_column_types(expected),
    )
    columns = ", ".join(
        f"round({field.name}, 9)" if pa.types.is_floating(field.type) else field.name
        for field in actual.schema
    )
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)

        def diff_rows(left: str, right: str) -> list[tuple]:
            difference = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return connection.sql(
                f"FROM ({difference}) ORDER BY ALL LIMIT 5"
            ).fetchall()

        unexpected = diff_rows("actual", "expected")
        missing = diff_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def to_row_counter(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of row tuples."""
    return Counter(tuple(row) for row in df.collect())


def submit_concurrently(func: Callable, keys: Iterable) -> dict[object, Future]:
    """Submit ``func`` for each key to a thread pool, since planning dominates on small tables."""
    pool = ThreadPoolExecutor(6)
    futures = {key: pool.submit(func, key) for key in keys}
    pool.shutdown(wait=False)
    return futures


def create_spread_layout_session(spark: SparkSession, above: int) -> SparkSession:
    """Create a session that uses the spread layout for carts larger than ``above``."""
    session = spark.newSession()
    session.conf.set(COLOCATED_CART_SIZE, above)
    return session


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including stale files."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))
