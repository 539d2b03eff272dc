"""SCD Type 2 catalog history and point-in-time cart pricing."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartquote.functions.clock import time_literal
from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.functions.money import total_money
from cartquote.operators.eligibility import build_product_rules
from cartquote.operators.quote import assemble_quote
from cartquote.plans.joins import broadcast_if_small
from cartquote.plans.layouts import DistributedLayout
from cartquote.plans.lookups import Lookups
from cartquote.plans.pricing import Pricing, get_normalized_carts
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources import files
from cartquote.sources.inputs import ALL_TABLES, InputError, Inputs, Source, read_inputs
from cartquote.sources.schemas import INPUT_SCHEMAS, QUOTE_SCHEMA, RANK, TIME, schema_of

CATALOG_TABLES = ("products", "discounts", "discount_products")

_VALIDITY_SCHEMA = schema_of(copy_no=RANK, valid_from=TIME, valid_to=TIME)


class CatalogHistory:
    """SCD Type 2 history of the catalog, storing every row with its validity period.

    A period runs from ``valid_from`` to ``valid_to`` (exclusive), which is null for current rows.
    Loading a snapshot closes changed or deleted rows, inserts new or reinstated ones, and leaves
    the rest unchanged. ``copy_no`` distinguishes duplicate rows. Past versions are immutable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def starts(self) -> list[datetime]:
        """Return the effective start time of each version. Versions are numbered from 1."""
        return list(map(datetime.fromisoformat, self._state()["starts"]))

    def table(self, name: str) -> DataFrame:
        """Return the full history of a catalog table, including validity periods."""
        schema = StructType([*INPUT_SCHEMAS[name], *_VALIDITY_SCHEMA])
        if not (folder := self._state()["folder"]):
            return files.create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{folder}/{name}")

    def as_of(self, timestamp: datetime) -> dict[str, DataFrame]:
        """Return the three catalog tables as of ``timestamp``."""
        as_of_literal = time_literal(timestamp)
        is_valid = f"valid_from <= {as_of_literal} AND (valid_to IS NULL OR valid_to > {as_of_literal})"
        return {
            name: self.table(name).where(is_valid).drop(*_VALIDITY_SCHEMA.names)
            for name in CATALOG_TABLES
        }

    def load(self, snapshot: Source, valid_from: datetime = datetime.min) -> int:
        """Load a catalog snapshot effective from ``valid_from`` and return its version number.

        Snapshots must arrive in chronological order. One dated at or before the latest version
        must match the history as of that time, and is then a no-op. Loads are atomic: an
        interrupted load leaves the history unchanged.
        """
        tables = read_inputs(self.spark, snapshot, *CATALOG_TABLES).tables
        starts = self.starts()
        if starts and valid_from <= starts[-1]:
            for name, stored_df in self.as_of(valid_from).items():
                if (
                    not stored_df.exceptAll(tables[name])
                    .union(tables[name].exceptAll(stored_df))
                    .isEmpty()
                ):
                    raise InputError(f"the history has other {name} for {valid_from}")
            return bisect_right(starts, valid_from)
        folder = f"data/{uuid.uuid4().hex}"
        for name, snapshot_df in tables.items():
            merged_df = _merge_snapshot(
                self.table(name), snapshot_df, time_literal(valid_from)
            )
            merged_df.write.parquet(f"{self.path}/{folder}/{name}")
        state = {
            "folder": folder,
            "starts": [start.isoformat() for start in [*starts, valid_from]],
        }
        files.publish_text(
            self.spark, f"{self.path}/versions/{len(starts) + 1}", json.dumps(state)
        )
        return len(starts) + 1

    def price(self, source: Source, output: str | None = None) -> DataFrame:
        """Price each cart in ``source`` against the catalog version in effect at its timestamp.

        Writes the quotes, with ``priced_at`` and ``catalog_version``, to ``quotes`` in the new
        folder ``output`` (a scratch folder by default). Returns those two columns and each cart's
        totals, which are also written to ``totals``. A cart that predates the first version gets
        version 0 and no quote rows.

        All carts are priced in a single pass, regardless of the number of versions.
        """
        non_catalog_tables = [name for name in ALL_TABLES if name not in CATALOG_TABLES]
        inputs = read_inputs(self.spark, source, *non_catalog_tables)
        inputs = inputs.replace(**{name: self.table(name) for name in CATALOG_TABLES})
        output = output or scratch_path(self.spark, "dated_quotes")
        with scratch_scope():
            catalog = _VersionedCatalog(inputs, self.starts())
            entries_df = materialize(catalog.pricing().entries)
            catalog.quotes(entries_df).write.parquet(f"{output}/quotes")
            aggregations = named_columns(
                list_total=total_money("price"),
                discount_total=total_money("discount_amount"),
                deposit_total=total_money("deposit_due"),
            )
            amount_columns = "price", "discount_amount", "deposit_due"
            lines_df = catalog.dated(entries_df.where("is_line"), *amount_columns)
            totals_df = (
                union_all([catalog.carts, lines_df])
                .groupBy(catalog.carts.columns)
                .agg(*aggregations)
            )
            return files.write_table(totals_df, f"{output}/totals")

    def _state(self) -> dict:
        if (
            latest_version := files.get_max_numeric_name(
                self.spark, f"{self.path}/versions"
            )
        ) < 0:
            return {"folder": None, "starts": []}
        return json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{latest_version}")
        )


def _merge_snapshot(
    history_df: DataFrame, snapshot_df: DataFrame, valid_from: str
) -> DataFrame:
    columns = ", ".join(snapshot_df.columns)
    copy_no = f"row_number() OVER (PARTITION BY {columns} ORDER BY {columns})"
    incoming_df = with_columns(snapshot_df, copy_no=copy_no, valid_from=valid_from)
    valid_to = f"IF(max(valid_from) = {valid_from}, NULL, {valid_from})"
    return (
        union_all([history_df.where("valid_to IS NULL"), incoming_df])
        .groupBy(*snapshot_df.columns, "copy_no")
        .agg(*named_columns(valid_from="min(valid_from)", valid_to=valid_to))
        .unionByName(history_df.where("valid_to IS NOT NULL"))
    )


class _VersionedCatalog:
    """A catalog combining all versions, with a surrogate key (``edition``) per ID and version.

    Each cart line uses the surrogate key for its cart's timestamp, so it joins only to the prices
    and rules in effect at that time. Rules keep their natural keys, which determine their order
    and join them to codes and invoices.
    """

    def __init__(self, inputs: Inputs, starts: list[datetime]) -> None:
        self._inputs = inputs
        start_literals = ", ".join(map(time_literal, starts))
        self._starts = f"CAST(array({start_literals}) AS ARRAY<TIMESTAMP_NTZ>)"
        self.carts = self.dated(get_normalized_carts(inputs))
        last_version = (
            f"IF(valid_to IS NULL, {len(starts)}, {self._version('valid_to')} - 1)"
        )
        versions = f"explode(sequence({self._version('valid_from')}, {last_version}))"
        products_df, discounts_df, discount_products_df = (
            with_columns(inputs.tables[name], catalog_version=versions)
            for name in CATALOG_TABLES
        )
        key_sources = (
            (products_df, "product_id"),
            (discount_products_df, "product_id"),
            (discounts_df, "discount_id"),
        )
        ids_df = union_all(
            df.select("catalog_version", *named_columns(true_id=key))
            for df, key in key_sources
        )
        key_map_df = with_columns(
            ids_df.dropna().distinct(), edition="monotonically_increasing_id()"
        )
        self._ids = broadcast_if_small(materialize(key_map_df))
        self._products = materialize(self._renumbered(products_df, "product_id"))
        self._discounts = materialize(self._renumbered(discounts_df, "discount_id"))
        self._coverage = materialize(
            self._renumbered(discount_products_df, "product_id", "discount_id")
        )

    def dated(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select ``cart_id`` and ``extra_columns``, adding ``priced_at`` and ``catalog_version``.

        ``df`` must contain the cart timestamp in ``as_of``.
        """
        version_columns = named_columns(
            priced_at="as_of", catalog_version=self._version("as_of")
        )
        return df.select("cart_id", *version_columns, *extra_columns)

    def pricing(self) -> Pricing:
        """Build the pricing plan for all carts. Its lines use surrogate keys as ``product_id``."""
        inputs = self._inputs
        restricted_ids_df = inputs.discount_attributes.selectExpr(
            "discount_id AS true_id"
        )
        restricted_df = restricted_ids_df.join(self._ids, "true_id").selectExpr(
            "edition AS discount_id"
        )
        rules_df = build_product_rules(self._discounts, self._coverage, restricted_df)
        rules_df = broadcast_if_small(
            materialize(self._restored(rules_df, "discount_id"))
        )
        lines_df = self._renumbered(
            inputs.cart_lines.join(self.carts, "cart_id"), "product_id"
        )
        lines_df = materialize(lines_df.select(inputs.cart_lines.columns))
        lookups = replace(Lookups.of(inputs), rules=rules_df)
        return Pricing(
            inputs.replace(cart_lines=lines_df, products=self._products), lookups
        )

    def quotes(self, entries_df: DataFrame) -> DataFrame:
        """Build quotes from priced entries, with natural keys and point-in-time descriptions."""
        versioned_df = with_columns(
            entries_df, catalog_version=self._version("as_of"), discount_id="product_id"
        )
        versioned_df = self._renumbered(versioned_df, "discount_id")
        rekeyed_df = with_columns(
            versioned_df, product_id="IF(is_line, product_id, discount_id)"
        )
        version_columns = "as_of", "catalog_version"
        quotes_df = assemble_quote(
            rekeyed_df,
            self._products,
            self._discounts,
            DistributedLayout(),
            version_columns,
        )
        columns = [
            *QUOTE_SCHEMA.names,
            "as_of AS priced_at",
            "catalog_version",
            "is_overflow",
        ]
        return self._restored(quotes_df, "product_id").selectExpr(*columns)

    def _version(self, timestamp: str) -> str:
        return f"size(filter({self._starts}, start -> start <= {timestamp}))"

    def _renumbered(self, df: DataFrame, *keys: str) -> DataFrame:
        for key in keys:
            key_map_df = self._ids.withColumnRenamed("true_id", key)
            df = df.join(key_map_df, ["catalog_version", key], "left")
            df = with_columns(df, **{key: "edition"}).drop("edition")
        return df

    def _restored(self, df: DataFrame, key: str) -> DataFrame:
        key_map_df = self._ids.selectExpr(f"edition AS {key}", "true_id")
        return with_columns(df.join(key_map_df, key), **{key: "true_id"}).drop(
            "true_id"
        )
