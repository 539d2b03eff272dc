"""Household reports on linked accounts and discounts lost between quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import named_columns
from cartquote.functions.money import total_money
from cartquote.plans import ranges
from cartquote.plans.components import connected_components
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.pricing import Pricing, get_normalized_carts, filter_inputs_by_cart
from cartquote.plans.scratch import materialize
from cartquote.sources.inputs import Source, read_inputs


def lost_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find discounts granted in a household's quote but missing from its next quote that day."""
    inputs = read_inputs(spark, source)
    requests = (
        get_normalized_carts(inputs)
        .where("household_id IS NOT NULL")
        .select("cart_id", "household_id", "cart_day", "as_of")
    )
    cart_pairs = materialize(
        ranges.with_previous(
            requests,
            keys=["household_id", "cart_day"],
            order=["as_of", "cart_id"],
            name="previous_cart_id",
            value="cart_id",
        )
        .where("previous_cart_id IS NOT NULL")
        .select("cart_id", "household_id", "previous_cart_id")
    )
    cart_ids = cart_pairs.selectExpr(
        "explode(array(cart_id, previous_cart_id)) AS cart_id"
    )
    granted_discounts = materialize(
        Pricing(filter_inputs_by_cart(inputs, cart_ids))
        .granted.groupBy("cart_id", "discount_id")
        .agg(*named_columns(amount=total_money("amount")))
    )
    previous_discounts = granted_discounts.toDF(
        "previous_cart_id", "discount_id", "previous_amount"
    )
    return (
        cart_pairs.join(previous_discounts, "previous_cart_id")
        .join(granted_discounts, ["cart_id", "discount_id"], "left_anti")
        .select(
            "cart_id",
            "discount_id",
            "household_id",
            "previous_cart_id",
            "previous_amount",
        )
    )


def linked_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group household accounts that are connected by bookings for the same students.

    Each account can claim its own family discounts. A group's ID is its lowest household ID.
    """
    inputs = read_inputs(spark, source, "carts", "cart_lines")
    bookings = materialize(
        inputs.cart_lines.join(inputs.carts, "cart_id")
        .select("student_id", "household_id")
        .dropna()
        .distinct()
    )
    # Link each student's households to the one with the lowest ID to avoid generating all pairs.
    anchors = build_lookup_table(bookings, ["student_id"], anchor="min(household_id)")
    edges = bookings.join(anchors, "student_id").select("household_id", "anchor")
    components = connected_components(edges).toDF("household_id", "group_id")
    member_counts = build_lookup_table(components, ["group_id"], others="count(*)")
    return (
        inputs.carts.select("household_id")
        .dropna()
        .distinct()
        .join(components, "household_id", "left")
        .selectExpr("household_id", "coalesce(group_id, household_id) AS group_id")
        .join(member_counts, "group_id", "left")
        .selectExpr("household_id", "group_id", "1 + coalesce(others, 0) AS group_size")
    )
