"""Helpers for converting intermediate operator output to one row per candidate or link."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartquote.plans.pricing import CartBatch, Pricing
from cartquote.sources.inputs import Source, read_inputs

MATCH_TABLES = ("carts", "cart_lines", "discounts", "discount_products")
ATTRIBUTE_TABLES = (*MATCH_TABLES, "discount_attributes", "student_attributes")
CODE_TABLES = (*ATTRIBUTE_TABLES, "cart_codes", "discount_codes")
LINK_TABLES = (*CODE_TABLES, "products")
HISTORY_TABLES = (*CODE_TABLES, "invoices", "invoice_items")

CANDIDATE_COLUMNS = ("discount_id", "entity_type", "entity_id", "code")

_COPIES_PER_ARRAY = 10_000


def build_stage(
    spark: SparkSession,
    source: Source,
    stage_fn: Callable[[CartBatch], DataFrame],
    *table_names: str,
) -> DataFrame:
    """Build a stage's intermediate DataFrame for all carts from the named tables (default: all)."""
    return Pricing(read_inputs(spark, source, *table_names).others_empty()).each(
        stage_fn
    )


def explode_copies(
    df: DataFrame, first_copy: str = "1", last_copy: str = "copies"
) -> DataFrame:
    """Explode copies to one row per link with its ``copy_no``, in chunks to limit array size."""
    chunk_starts = f"sequence({first_copy}, {last_copy}, {_COPIES_PER_ARRAY})"
    copy_numbers = (
        f"sequence(piece, least(piece + {_COPIES_PER_ARRAY - 1}, {last_copy}))"
    )
    return (
        df.where("copies > 0")
        .selectExpr("*", f"explode({chunk_starts}) AS piece")
        .selectExpr("*", f"explode(CAST({copy_numbers} AS ARRAY<INT>)) AS copy_no")
    )
