"""Stages for loading inputs and pricing carts at list price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import union_all
from cartquote.functions.money import money_columns
from cartquote.operators import carts
from cartquote.plans.pricing import get_normalized_carts
from cartquote.sources.inputs import Source, read_inputs


def load_inputs(spark: SparkSession, source: Source) -> DataFrame:
    """Load all eleven pricing tables and return their row counts.

    Raises an error naming the table or column if one is missing.
    """
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in read_inputs(spark, source).tables.items()
    )


def normalize_carts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cart with non-null payment flags and its evaluation timestamp and date."""
    return get_normalized_carts(read_inputs(spark, source, "carts"))


def price_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cart lines that match a catalog product, with list price, deposit and accounts."""
    inputs = read_inputs(spark, source, "cart_lines", "products")
    return carts.price_lines(inputs.cart_lines, inputs.products).selectExpr(
        "cart_id",
        "line_id",
        "product_id",
        "student_id",
        *money_columns("price"),
        "product_account_id AS account_id",
        *money_columns("deposit"),
        "deposit_account_id",
    )


def cart_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cart's list price totals at student, household and cart level."""
    inputs = read_inputs(spark, source, "carts", "cart_lines", "products")
    totals = carts.compute_cart_totals(
        carts.price_lines(inputs.cart_lines, inputs.products), inputs.carts
    )
    return totals.selectExpr(
        "cart_id", "entity_type", "entity_id", *money_columns("total")
    )
