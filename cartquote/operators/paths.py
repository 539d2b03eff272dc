"""Derive discount terms, assign candidates to competing paths and order their steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns
from cartquote.functions.money import RATE_SCALE, rounded_quotient
from cartquote.operators.eligibility import CANDIDATE_KEY
from cartquote.plans.layouts import Layout

# Pricing rule: later steps in a cart still take part in path selection, but are never applied.
LAST_APPLIED_STEP = 999

# Identifies a step within its cart and sorts in the same order as ``step_no``.
STEP_KEY = ("discount_order", "is_clone", "candidate_no")

_VALUE_PER_CENT = f"{RATE_SCALE // 100}L"

TERMS = {
    "fixed_amount": f"""CASE kind
        WHEN 'Fixed' THEN {rounded_quotient("value", _VALUE_PER_CENT)}
        WHEN 'FixedPerSession' THEN {rounded_quotient("value", f"{_VALUE_PER_CENT} * min_count")}
        ELSE 0 END""",
    "percent_rate": "IF(kind = 'Percent', value, 0)",
    "total_rate": "IF(kind = 'TotalPercent', value, 0)",
    "exact_price": f"IF(kind = 'Exact', {rounded_quotient('value', _VALUE_PER_CENT)}, NULL)",
}

SPLIT_AMOUNT = f"""IF(entity_type = 'Household' AND needs_code AND fixed_amount != 0,
    coalesce({rounded_quotient("fixed_amount", "nullif(student_count, 0)")}, 0), fixed_amount)"""

# One ``is_clone`` flag for each path that a candidate belongs to.
CLONE_FLAGS = (
    "IF(is_stackable AND entity_type = 'Student', array(false, true), array(false))"
)
PATH_NO = "IF(is_stackable AND NOT is_clone, 0, candidate_no)"


def derive_terms(candidates: DataFrame) -> DataFrame:
    """Convert ``kind`` and ``value`` to a fixed amount, line rate, cart rate or exact price."""
    return with_columns(candidates, **TERMS)


def split_household_codes(candidates: DataFrame) -> DataFrame:
    """Split the fixed amount of a code-based household discount across the cart's students."""
    return with_columns(candidates, fixed_amount=SPLIT_AMOUNT)


def assign_paths(candidates: DataFrame, layout: Layout) -> DataFrame:
    """Assign stackable candidates to path 0 and every other candidate to its own path.

    A stackable student discount is also cloned onto its own path, so that one student can take
    it while another takes an exclusive offer.
    """
    numbered = layout.with_running_total(
        candidates, [], CANDIDATE_KEY, "candidate_no", "INT(is_lead)"
    )
    return with_columns(
        numbered.selectExpr("*", f"explode({CLONE_FLAGS}) AS is_clone"), path_no=PATH_NO
    )


def sequence_steps(
    paths: DataFrame,
    layout: Layout,
    of_cart: Mapping[str, str] | None = None,
    **of_step: str,
) -> DataFrame:
    """Add ``step_no`` within each cart, by ``discount_order`` (nulls first), then clones last.

    The same pass adds cart-level (``of_cart``) and step-level (``of_step``) aggregates for
    downstream operators.
    """
    ordered = layout.prepare(paths, [*STEP_KEY, "line_id"])
    running_totals = {"step_no": "INT(is_lead)"}
    return layout.with_nested_totals(
        ordered, of_cart or {}, STEP_KEY, running_totals, **of_step
    )
