"""Trace invoices back to their originating price requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.plans.temporal import as_of_join
from cartquote.sources.inputs import Source, read_inputs


def match_invoices_to_carts(spark: SparkSession, source: Source) -> DataFrame:
    """Match each invoice to its household's latest cart on or before the issue date.

    Carts from any time on that date qualify, and void invoices and empty carts are included.
    Timestamp ties are broken by the highest cart ID. ``lag_days`` is the number of calendar days
    from cart to invoice. Guests and rows with a null timestamp or date never match. The link recorded
    in ``invoice_carts`` is returned but does not affect the match; ``agreement`` compares the two as
    'no_link', 'no_match', 'same' or 'different'.
    """
    inputs = read_inputs(spark, source, "carts", "invoices", "invoice_carts")
    matches = as_of_join(
        inputs.invoices.selectExpr(
            "invoice_id", "customer_id AS household_id", "issued_date"
        ),
        inputs.carts.selectExpr("household_id", "as_of", "cart_id AS matched_cart_id"),
        ["household_id"],
        left_time="issued_date",
        right_time="CAST(as_of AS DATE)",
        ties=["as_of", "matched_cart_id"],
    )
    links = inputs.invoice_carts.selectExpr("invoice_id", "cart_id AS linked_cart_id")
    return matches.join(links, "invoice_id", "left").selectExpr(
        "invoice_id",
        "matched_cart_id",
        "datediff(issued_date, CAST(as_of AS DATE)) AS lag_days",
        "linked_cart_id",
        """CASE
            WHEN linked_cart_id IS NULL THEN 'no_link'
            WHEN matched_cart_id IS NULL THEN 'no_match'
            WHEN matched_cart_id = linked_cart_id THEN 'same'
            ELSE 'different'
        END AS agreement""",
    )
