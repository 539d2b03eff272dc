"""Cart normalization and list pricing of cart lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from cartquote.functions.clock import time_literal
from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import to_cents
from cartquote.plans.joins import broadcast_if_small
from cartquote.plans.layouts import Layout

PRODUCT_COLUMNS = (
    "product_id",
    "true AS is_known",
    f"{to_cents('price')} AS price",
    "account_id AS product_account_id",
    f"{to_cents('deposit')} AS deposit",
    "deposit_account_id",
)


def normalize_carts(carts: DataFrame, run_time: datetime) -> DataFrame:
    """Default null payment flags to false and ``as_of`` to ``run_time``, and add ``cart_day``."""
    as_of = f"coalesce(as_of, {time_literal(run_time)})"
    return with_columns(
        carts,
        additional_deposit="coalesce(additional_deposit, false)",
        pay_in_full="coalesce(pay_in_full, false)",
        as_of=as_of,
        cart_day=f"CAST({as_of} AS DATE)",
    )


def look_up_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join product price, deposit and accounts; ``is_known`` flags a catalog match."""
    catalog = products.selectExpr(*PRODUCT_COLUMNS)
    priced = lines.join(broadcast_if_small(catalog, products), "product_id", "left")
    return with_columns(priced, is_known="is_known IS NOT NULL")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add price, deposit and accounts, dropping lines whose product is not in the catalog."""
    return look_up_products(lines, products).where("is_known").drop("is_known")


def compute_cart_totals(priced_lines: DataFrame, carts: DataFrame) -> DataFrame:
    """Sum each cart's list prices per student, per household and overall; null without prices."""
    totals = priced_lines.groupingSets(
        [["cart_id", "student_id"], ["cart_id"]], "cart_id", "student_id"
    ).agg(*named_columns(total="try_sum(price)", is_student="grouping(student_id) = 0"))
    entities = """IF(is_student,
        array(struct('Student' AS entity_type, student_id AS entity_id)),
        array(struct('Household' AS entity_type, household_id AS entity_id),
              struct(NULL AS entity_type, 0L AS entity_id)))"""
    # An inner join lets Spark split a skewed cart with many students; a left join would not.
    non_empty_carts = carts.join(totals, "cart_id")
    empty_carts = carts.join(
        priced_lines.select("cart_id").distinct(), "cart_id", "left_anti"
    )
    return non_empty_carts.unionByName(
        empty_carts, allowMissingColumns=True
    ).selectExpr("cart_id", f"inline({entities})", "total")


def with_cart_aggregates(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add the cart-level ``cart_total`` at list price and distinct ``student_count``."""
    lines = layout.prepare(layout.gather(lines), ["student_id", "line_id"])
    lines = layout.with_totals(lines, ["student_id"], first_student_line="min(line_id)")
    return layout.with_totals(
        lines,
        [],
        cart_total="try_sum(price)",
        student_count="count(IF(line_id = first_student_line, student_id, NULL))",
    ).drop("first_student_line")
