"""Prune candidates and links by billing history, discount kind conflicts and session caps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns
from cartquote.functions.text import canonicalize
from cartquote.operators.eligibility import DISCOUNT_KEY, ENTITY_KEY
from cartquote.plans.joins import broadcast_if_small
from cartquote.plans.layouts import Layout

PERSON_TYPE = canonicalize("person_type", ("Student", "Household"))

# An invoice with the household as customer also redeems its household and unscoped discounts.
IS_REDEEMED = """(once_per_day AND CASE entity_type
    WHEN 'Student' THEN array_contains(student_redeemed, discount_id)
    WHEN 'Household'
        THEN array_contains(household_redeemed, ('Household' AS holder_type, discount_id))
        OR array_contains(household_redeemed, ('Customer' AS holder_type, discount_id))
    ELSE array_contains(household_redeemed, ('Customer' AS holder_type, discount_id))
    END IS TRUE)"""

# The entities that an invoice's redemptions are attributed to.
HOLDERS = f"""array(
    struct('Customer' AS holder_type, customer_id AS holder_id),
    struct({PERSON_TYPE} AS holder_type, person_id AS holder_id))"""

# Session slots used by a link, and its capped copies given the running total ``places_taken``.
SESSION_SLOTS = "IF(kind = 'FixedPerSession' AND is_known, copies, 0)"
CAPPED_COPIES = (
    f"copies - least({SESSION_SLOTS}, greatest(places_taken - min_count, 0))"
)

# Sort key for a discount's candidates when kinds conflict; null for the other kinds.
CONFLICT_SORT_KEY = """IF(kind IN ('FixedPerSession', 'TotalPercent'),
    struct(entity_id, line_count, code), NULL)"""


def filter_valid_invoices(invoices: DataFrame) -> DataFrame:
    """Keep invoices that have an issue date and are not voided."""
    return invoices.where("voided_id IS NULL AND issued_date IS NOT NULL").drop(
        "voided_id"
    )


def get_billed_discounts(
    invoice_items: DataFrame, discounts: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return ``invoice_id`` and ``discount_id`` for invoiced discounts matching ``condition``."""
    items = invoice_items.selectExpr("invoice_id", "product_id AS discount_id")
    discount_ids = discounts.where(condition).select("discount_id")
    return items.join(broadcast_if_small(discount_ids, discounts), "discount_id")


def explode_by_holder(billed_discounts: DataFrame) -> DataFrame:
    """Explode each billed discount into rows for the paying customer and the recipient."""
    return billed_discounts.selectExpr(
        "invoice_id", "issued_date", "discount_id", f"inline({HOLDERS})"
    ).where("holder_type IS NOT NULL AND holder_id IS NOT NULL")


def get_redemptions(
    invoices: DataFrame, invoice_items: DataFrame, discounts: DataFrame
) -> DataFrame:
    """Return once-per-day discounts on valid invoices, expanded by :func:`explode_by_holder`."""
    items = get_billed_discounts(invoice_items, discounts, "once_per_day")
    return explode_by_holder(items.join(filter_valid_invoices(invoices), "invoice_id"))


def exclude_redeemed(matches: DataFrame) -> DataFrame:
    """Drop once-per-day discounts that the entity was already invoiced for on the cart's day.

    The predicate is constant across a candidate's lines, so it can run before they are counted.
    Drops the ``student_redeemed`` and ``household_redeemed`` columns added by ``Lookups.enrich``.
    """
    return matches.where(f"NOT {IS_REDEEMED}").drop(
        "student_redeemed", "household_redeemed"
    )


def cap_session_lines(offers: DataFrame, layout: Layout) -> DataFrame:
    """Limit a per-session discount to ``min_count`` links per entity, across all its codes.

    Codes below the minimum also count towards the cap, so this runs before they are dropped.
    Unknown products do not count. Expects the output of ``count_lines`` and reduces ``copies``.
    """
    counted = layout.with_running_total(
        offers, ENTITY_KEY, ["code", "line_id"], "places_taken", SESSION_SLOTS
    )
    return with_columns(counted, copies=CAPPED_COPIES).drop("places_taken")


def prune_kind_conflicts(candidates: DataFrame, layout: Layout) -> DataFrame:
    """Resolve conflicts between ``FixedPerSession`` and ``TotalPercent`` discounts.

    If a cart has both kinds, each such discount keeps only its first candidate.
    """
    kind_flags = {
        "has_session": "max(kind <=> 'FixedPerSession')",
        "has_total": "max(kind <=> 'TotalPercent')",
    }
    return (
        layout.with_nested_totals(
            candidates,
            kind_flags,
            DISCOUNT_KEY,
            first_standing=f"min({CONFLICT_SORT_KEY})",
        )
        .where(
            f"NOT (has_session AND has_total) OR {CONFLICT_SORT_KEY} <=> first_standing"
        )
        .drop("has_session", "has_total", "first_standing")
    )
