"""Frequent itemset mining of products booked together, as candidates for minimum-count discounts."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Source, read_inputs


def frequent_product_bundles(
    spark: SparkSession,
    source: Source,
    min_carts: int = 10,
    min_support: Fraction = Fraction(1, 500),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products and count the discounts covering each.

    An itemset must appear in at least ``min_carts`` carts and in at least a ``min_support`` fraction
    of the carts that contain products.
    """
    inputs = read_inputs(spark, source, "cart_lines", "discount_products")
    items = materialize(
        inputs.cart_lines.select("cart_id", "product_id").dropna().distinct()
    )
    basket_count = items.select("cart_id").distinct().count()
    threshold = max(min_carts, math.ceil(basket_count * min_support))
    bundles = _find_frequent_itemsets(
        _build_baskets(items, threshold), threshold, max_size
    )

    discount_counts = (
        bundles.selectExpr("products", "explode(products) AS product_id")
        .join(inputs.discount_products.dropna().distinct(), "product_id")
        .groupBy("products", "discount_id")
        .agg(*named_columns(covered="count(*)"))
        .groupBy("products")
        .agg(*named_columns(covering_discounts="count_if(covered = size(products))"))
    )
    return bundles.join(discount_counts, "products", "left").selectExpr(
        "array_join(products, ',') AS bundle",
        "size(products) AS bundle_size",
        "cart_count",
        f"try_divide(cart_count, {basket_count}L) AS support",
        "coalesce(covering_discounts, 0) AS covering_discounts",
    )


def _build_baskets(items: DataFrame, threshold: int) -> DataFrame:
    """Return the distinct sorted baskets of frequent products with their cart counts.

    The support threshold bounds the number of frequent products, and therefore the basket size.
    """
    frequent_products = (
        items.groupBy("product_id").count().where(f"count >= {threshold}")
    )
    return materialize(
        items.join(materialize(frequent_products), "product_id", "left_semi")
        .groupBy("cart_id")
        .agg(*named_columns(basket="sort_array(collect_list(product_id))"))
        .where("size(basket) > 1")
        .groupBy("basket")
        .agg(*named_columns(carts="count(*)"))
    )


def _find_frequent_itemsets(
    baskets: DataFrame, threshold: int, max_size: int
) -> DataFrame:
    """Mine itemsets Apriori-style, extending only frequent itemsets by one product at a time.

    FP-growth has no size limit and would enumerate every subset of a large recurring basket.
    """
    frequent_dfs = []
    empty_itemsets = baskets.selectExpr(
        "slice(basket, 1, 0) AS products", "basket AS rest", "carts"
    )
    itemsets = _extend_itemsets(empty_itemsets)
    for _ in range(max_size - 1):
        frequent_df = materialize(
            _extend_itemsets(itemsets)
            .groupBy("products")
            .agg(*named_columns(cart_count="sum(carts)"))
            .where(f"cart_count >= {threshold}")
        )
        frequent_dfs.append(frequent_df)
        prefixes = frequent_df.selectExpr(
            "slice(products, 1, size(products) - 1) AS products",
            "element_at(products, -1) AS next",
        )
        extensions = build_lookup_table(
            prefixes, ["products"], frequent_next="collect_list(next)"
        )
        candidates = itemsets.join(extensions, "products")
        itemsets = _extend_itemsets(
            with_columns(candidates, rest="array_intersect(rest, frequent_next)")
        )
    return union_all(frequent_dfs)


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each product in ``rest``, keeping later products as the new ``rest``."""
    return itemsets.selectExpr("*", "posexplode(rest) AS (place, next)").selectExpr(
        "array_append(products, next) AS products",
        "slice(rest, place + 2, size(rest)) AS rest",
        "carts",
    )
