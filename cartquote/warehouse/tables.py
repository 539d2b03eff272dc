"""A file-backed warehouse of input tables that any Spark session can register and use for pricing."""

from __future__ import annotations

import json
import uuid
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartquote.functions.clock import time_literal
from cartquote.plans.joins import is_broadcastable
from cartquote.plans.layouts import ColocatedLayout
from cartquote.plans.scratch import scratch_path
from cartquote.session import with_settings
from cartquote.sources import files
from cartquote.sources.inputs import ALL_TABLES, InputError, Source, read_inputs
from cartquote.sources.schemas import FLAG, INPUT_SCHEMAS, QUOTE_SCHEMA, TIME, schema_of
from cartquote.warehouse.statement import REQUEST_VIEWS, build_pricing_query

FUNCTION_NAME = "price_quotes"
RESULT_SCHEMA = StructType(
    [*QUOTE_SCHEMA, *schema_of(priced_at=TIME, is_overflow=FLAG)]
)

# Tables that are bucketed and sorted by the same column join without a shuffle.
_BUCKET_KEYS = {
    **dict.fromkeys(("carts", "cart_lines", "cart_codes"), "cart_id"),
    **dict.fromkeys(("invoices", "invoice_items"), "invoice_id"),
}

# The function body is nested too deeply for the analyzer's default iteration limit.
# A SQL function retains the settings it was created with.
_FUNCTION_SETTINGS = {"spark.sql.analyzer.maxIterations": "1000"}

# Marks the catalog tables created by this module. Other tables are never replaced.
_TABLE_COMMENT = "An input of cartquote"


class Warehouse:
    """Manages the eleven input tables in ``database`` and the SQL pricing function that reads them.

    The caller defines the views ``request_carts``, ``request_lines`` and ``request_codes`` with the
    columns of ``carts``, ``cart_lines`` and ``cart_codes``, and can then query::

        SELECT * FROM price_quotes(TIMESTAMP_NTZ '2026-01-01 00:00:00')

    like any table. Each call prices the current contents of the views. If a view is missing, the
    call fails with an error naming it. ``priced_at`` is the cart's timestamp, or the function
    argument if that is null. All row processing stays in the JVM.

    Everything is stored in files under ``path``, so no metastore is needed: a new application calls
    :meth:`attach`, which also restores any Parquet tables that callers created in the database.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str = "cartquote"
    ) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.database = _validate_identifier(database)

    def load(self, source: Source, buckets: int | None = None) -> None:
        """Write the inputs unmodified, replacing any previous load, and register them in the catalog.

        All eleven tables are replaced atomically, so an interrupted load changes none of them.
        Stored result tables are preserved. ``buckets`` also sets the number of pricing tasks and
        by default scales with the size of ``cart_lines``.
        """
        inputs = read_inputs(self.spark, source)
        buckets = buckets or ColocatedLayout.sized_for(inputs.cart_lines).partitions
        folder = f"inputs/{uuid.uuid4().hex}"
        self._create_database()
        for name, df in inputs.tables.items():
            self._write(name, df, f"{self.path}/{folder}/{name}", buckets)
        manifest = json.dumps({"folder": folder, "buckets": buckets})
        files.publish_text(
            self.spark, f"{self.path}/loads/{self._last_load() + 1}", manifest
        )
        self.attach()

    def attach(self) -> None:
        """Register the latest load and stored results in the catalog, and define the pricing function."""
        manifest = self._current()
        self._create_database()
        for name in ALL_TABLES:
            self._enter_input(
                name, f"{self.path}/{manifest['folder']}/{name}", manifest["buckets"]
            )
        for name in files.list_directory(self.spark, f"{self.path}/answers"):
            folder, table = f"{self.path}/answers/{name}", f"{self.database}.{name}"
            is_complete = files.exists(self.spark, f"{folder}/_SUCCESS")
            if is_complete and not self.spark.catalog.tableExists(table):
                self.spark.catalog.createTable(table, folder, "parquet")
                if any(
                    column.isPartition
                    for column in self.spark.catalog.listColumns(table)
                ):
                    self.spark.catalog.recoverPartitions(table)
        self._define_function(manifest["buckets"])

    def store_quotes(self, name: str, run_time: datetime) -> DataFrame:
        """Price the request views, save the quotes as a new table in the database, and return it."""
        table = f"{self.database}.{_validate_identifier(name)}"
        function_call = f"{FUNCTION_NAME}({time_literal(run_time)})"
        self.spark.sql(
            f"CREATE TABLE {table} USING parquet AS SELECT * FROM {function_call}"
        )
        return self.spark.table(table)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and incomplete loads, for a retention job to remove."""
        load_folders = {
            f"inputs/{name}"
            for name in files.list_directory(self.spark, f"{self.path}/inputs")
        }
        return [
            f"{self.path}/{folder}"
            for folder in load_folders - {self._current()["folder"]}
        ]

    def _last_load(self) -> int:
        return files.get_max_numeric_name(self.spark, f"{self.path}/loads")

    def _current(self) -> dict:
        if (load_id := self._last_load()) < 0:
            raise InputError(f"no inputs have been loaded into {self.path}")
        return json.loads(files.read_text(self.spark, f"{self.path}/loads/{load_id}"))

    def _create_database(self) -> None:
        location = _quote_sql_string(f"{self.path}/answers")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )

    def _write(self, name: str, df: DataFrame, folder: str, buckets: int) -> None:
        if not (key := _BUCKET_KEYS.get(name)):
            df.write.parquet(folder)
            return
        # Bucketed writes require a table. The staging table is external, so dropping it keeps the files.
        staging_table = f"{self.database}.draft_{uuid.uuid4().hex}"
        writer = (
            df.hint("rebalance", buckets, key).write.bucketBy(buckets, key).sortBy(key)
        )
        writer.saveAsTable(staging_table, "parquet", path=folder)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def _enter_input(self, name: str, folder: str, buckets: int) -> None:
        table = f"{self.database}.{name}"
        key = _BUCKET_KEYS.get(name)
        if self.spark.catalog.tableExists(table):
            existing_table = self.spark.catalog.getTable(table)
            if (existing_table.tableType, existing_table.description) != (
                "EXTERNAL",
                _TABLE_COMMENT,
            ):
                raise InputError(f"{table} exists and is not a table of this warehouse")
            self.spark.sql(f"DROP TABLE {table}")
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
            if key
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE {table} ({INPUT_SCHEMAS[name].toDDL()}) USING parquet {bucket_clause}
            LOCATION {_quote_sql_string(folder)} COMMENT {_quote_sql_string(_TABLE_COMMENT)}"""
        )

    def _define_function(self, buckets: int) -> None:
        products, discounts, discount_products = (
            self.spark.table(f"{self.database}.{name}")
            for name in ("products", "discounts", "discount_products")
        )
        can_broadcast = is_broadcastable(
            discounts, products, discounts, discount_products
        )
        with with_settings(
            self.spark, _FUNCTION_SETTINGS
        ), ExitStack() as cleanup_stack:
            # Spark analyzes the body at creation time, so use placeholders for views not yet defined.
            for table, view in REQUEST_VIEWS.items():
                if not self.spark.catalog.tableExists(view):
                    files.create_empty_df(
                        self.spark, INPUT_SCHEMAS[table]
                    ).createTempView(view)
                    cleanup_stack.callback(self.spark.catalog.dropTempView, view)
            self.spark.sql(
                f"""CREATE OR REPLACE TEMPORARY FUNCTION {FUNCTION_NAME}(run_time TIMESTAMP_NTZ)
                RETURNS TABLE ({RESULT_SCHEMA.toDDL()})
                RETURN {build_pricing_query(self.database, buckets, can_broadcast)}"""
            )


def sql_quote_warehouse(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load a warehouse, price all its carts with SQL, and return the stored result.

    The result contains every cart's quote plus ``priced_at`` and is saved as the ``quotes`` table.
    ``output`` is the folder for the new warehouse and defaults to a scratch folder. The session's
    request views are redefined to read the stored carts, lines and codes.
    """
    inputs = read_inputs(spark, source)
    database = f"cartquote_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, output or scratch_path(spark, "warehouse"), database)
    warehouse.load(inputs)
    for table, view in REQUEST_VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {database}.{table}"
        )
    return warehouse.store_quotes("quotes", run_time or inputs.run_time).drop(
        "is_overflow"
    )


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
