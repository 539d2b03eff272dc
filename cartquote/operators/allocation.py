"""Prorate fixed discount amounts across lines in whole cents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns
from cartquote.functions.money import rounded_fraction
from cartquote.operators.paths import LAST_APPLIED_STEP, STEP_KEY
from cartquote.plans.layouts import Layout

FIXED_LINKS = "sum(IF(fixed_amount != 0 AND discount_account_id IS NULL, copies, 0))"

# Aggregates needed for proration. ``sequence_steps`` can precompute both, which saves two passes.
CART_TOTALS = {"fixed_links": FIXED_LINKS}
STEP_TOTALS = {
    "linked_total": "try_sum(IF(is_known AND copies > 0, try_multiply(price, copies), NULL))"
}

PRORATION_COLUMNS = {
    "copies": f"IF(is_known AND step_no <= {LAST_APPLIED_STEP}, copies, 0)",
    "is_spread": "(is_prorated AND fixed_amount != 0) IS TRUE",
}
PRORATION_BASE = (
    "try_sum(IF(is_spread AND copies > 0, try_multiply(price, copies), NULL))"
)
SHARE = f"""CASE
    WHEN NOT is_spread THEN fixed_amount
    WHEN price IS NULL OR copies = 0 THEN NULL
    WHEN spread_base = 0 THEN 0
    ELSE {rounded_fraction("fixed_amount", "price", "nullif(spread_base, 0)")} END"""

PRORATED_TOTAL = "try_sum(IF(is_spread, try_multiply(share, copies), NULL))"
REMAINDER = "try_subtract(fixed_amount, spread_total)"
REMAINDER_LINE_ID = "max(IF(abs(share) > abs(remainder), line_id, NULL))"


def proration_gate(steps: DataFrame, layout: Layout) -> DataFrame:
    """Add ``is_prorated``: whether a cart's fixed amounts are prorated or applied in full per line.

    They are prorated when the cart has at least two links, across all paths, of fixed discounts
    without an account. An unselected discount can therefore change the value of the selected one.
    """
    steps_with_totals = _with_missing_totals(steps, layout, [], CART_TOTALS)
    return with_columns(steps_with_totals, is_prorated="fixed_links > 1")


def prorate_fixed(steps: DataFrame, layout: Layout) -> DataFrame:
    """Add each link's ``share`` of the fixed amount: by list price if prorated, otherwise in full.

    Sets ``copies`` to 0 for unknown products and steps after the last applied one, so they have no
    links downstream.
    """
    links = with_columns(
        _with_missing_totals(steps, layout, STEP_KEY, STEP_TOTALS), **PRORATION_COLUMNS
    )
    proration_base_expr = (
        f"IF(is_spread AND step_no <= {LAST_APPLIED_STEP}, linked_total, NULL)"
    )
    return with_columns(
        with_columns(links, spread_base=proration_base_expr), share=SHARE
    ).drop("linked_total")


def allocate_remainder(shares: DataFrame, layout: Layout) -> DataFrame:
    """Add ``adjustment``: the rounding remainder in cents, to be applied to the row's last copy.

    The remainder goes to the last line whose share exceeds it in absolute value, and is dropped if
    there is no such line.
    """
    shares = layout.with_totals(shares, STEP_KEY, spread_total=PRORATED_TOTAL)
    shares = layout.with_totals(
        with_columns(shares, remainder=REMAINDER), STEP_KEY, receiver=REMAINDER_LINE_ID
    )
    return with_columns(shares, adjustment="IF(line_id = receiver, remainder, 0)").drop(
        "spread_total", "remainder", "receiver"
    )


def _with_missing_totals(
    steps: DataFrame,
    layout: Layout,
    group_cols: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    if agg_exprs.keys() <= set(steps.columns):
        return steps
    return layout.with_totals(steps, group_cols, **agg_exprs)
