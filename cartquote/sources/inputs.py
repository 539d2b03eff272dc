"""Load input tables and apply their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartquote.sources import files
from cartquote.sources.schemas import INPUT_SCHEMAS, PRICING_SCHEMAS

# The tables required for pricing. Jobs must request any other input table explicitly.
ALL_TABLES = tuple(PRICING_SCHEMAS)

# Carts without a timestamp are priced as of the run time. It is a parameter rather than the
# system clock so that reruns produce the same quotes.
DEFAULT_RUN_TIME = datetime(2026, 1, 1)


class InputError(ValueError):
    """Raised when an input table or a required column is missing."""


class Inputs:
    """Holds the run time and the input tables, which are exposed as attributes by name."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        run_time: datetime = DEFAULT_RUN_TIME,
    ) -> None:
        self.spark = spark
        self.tables = dict(tables)
        self.run_time = run_time

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        table_names: Iterable[str] = ALL_TABLES,
        run_time: datetime = DEFAULT_RUN_TIME,
    ) -> Inputs:
        """Load each table from the Parquet file or folder ``<folder>/<name>.parquet``."""
        table_names = list(table_names)
        read = inheritable_thread_target(spark)(
            lambda name: _read_parquet(spark, folder, name)
        )
        with ThreadPoolExecutor(len(ALL_TABLES)) as pool:
            return cls(
                spark, dict(zip(table_names, pool.map(read, table_names))), run_time
            )

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        run_time: datetime = DEFAULT_RUN_TIME,
    ) -> Inputs:
        """Build inputs from existing DataFrames, e.g. from ``spark.table`` or ``spark.read.jdbc``."""
        return cls(
            spark,
            {name: _cast_to_schema(name, df) for name, df in tables.items()},
            run_time,
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        if name not in self.tables:
            raise InputError(f"input table {name} is missing")
        return self.tables[name]

    def replace(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables replaced or added."""
        return Inputs(self.spark, self.tables | tables, self.run_time)

    def others_empty(self) -> Inputs:
        """Return a copy with missing pricing tables left empty, so Spark eliminates their joins."""
        missing_tables = [name for name in ALL_TABLES if name not in self.tables]
        return self.replace(
            **{name: _empty_table(self.spark, name) for name in missing_tables}
        )


Source = str | Inputs


def read_inputs(spark: SparkSession, source: Source, *table_names: str) -> Inputs:
    """Load the named tables from a folder or an existing :class:`Inputs`.

    Defaults to all eleven pricing tables. Raises :class:`InputError`, naming the table or column,
    if one is missing.
    """
    table_names = table_names or ALL_TABLES
    if isinstance(source, Inputs):
        return Inputs(
            spark,
            {name: getattr(source, name) for name in table_names},
            source.run_time,
        )
    return Inputs.from_folder(spark, source, table_names)


def _read_parquet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"input table {name} is missing: there is no {path}")
    try:
        stored_columns = spark.read.parquet(path).columns
    except AnalysisException as error:
        raise InputError(
            f"input table {name} has no readable schema at {path}"
        ) from error
    # Validate first: with an explicit schema, Spark silently reads missing columns as nulls.
    _require_columns(name, stored_columns)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    if name not in INPUT_SCHEMAS:
        raise InputError(f"{name} is not an input table")
    _require_columns(name, df.columns)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in INPUT_SCHEMAS[name]
        )
    )


def _require_columns(name: str, columns: Iterable[str]) -> None:
    actual_columns = {column.lower() for column in columns}
    missing = [
        column for column in INPUT_SCHEMAS[name].names if column not in actual_columns
    ]
    if missing:
        raise InputError(f"input table {name} lacks column {', '.join(missing)}")


def _empty_table(spark: SparkSession, name: str) -> DataFrame:
    return files.create_empty_df(spark, INPUT_SCHEMAS[name])
