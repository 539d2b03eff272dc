"""Discount eligibility: which discounts a cart qualifies for, and on which lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import RATE_SCALE
from cartquote.functions.text import canonicalize, normalize_text
from cartquote.plans.joins import broadcast_if_small, build_lookup_table
from cartquote.plans.layouts import ColocatedLayout, Layout

# Canonical catalog names of the discount kinds.
DISCOUNT_KINDS = ("Fixed", "FixedPerSession", "Percent", "TotalPercent", "Exact")

# Maps each catalog scope to the entity type that qualifies under it.
ENTITY_TYPE = f"""CASE {normalize_text('discount_scope')}
    WHEN 'percamper' THEN 'Student' WHEN 'perfamily' THEN 'Household' END"""

IS_ACTIVE_DISCOUNT = f"is_active AND {normalize_text('product_type')} = 'discount'"
IS_LIVE_RULE = f"{IS_ACTIVE_DISCOUNT} AND min_count > 0"
IS_USABLE_CODE = "is_issued AND NOT is_applied"

# Normalized discount terms. Expects ``is_restricted``, which flags attribute restrictions.
RULE_TERMS = (
    "discount_id",
    f"({IS_LIVE_RULE}) IS TRUE AS is_live",
    f"coalesce({canonicalize('kind', DISCOUNT_KINDS)}, nvl2(kind, 'Other', NULL)) AS kind",
    f"CAST(discount_value * {RATE_SCALE} AS BIGINT) AS value",
    f"{ENTITY_TYPE} AS entity_type",
    "min_count",
    "discount_order",
    "account_id AS discount_account_id",
    "expires_at",
    "needs_code",
    "is_restricted IS TRUE AS is_restricted",
    "is_stackable IS TRUE AS is_stackable",
    "needs_pay_in_full IS TRUE AS needs_pay_in_full",
    "once_per_day IS TRUE AS once_per_day",
)

ENTITY_ID = """CASE entity_type
    WHEN 'Student' THEN student_id WHEN 'Household' THEN household_id ELSE 0 END"""

# Predicates that each (line, rule) match must satisfy.
IS_UNEXPIRED = "(expires_at IS NULL OR expires_at >= as_of)"
MEETS_PAYMENT_TERMS = "(pay_in_full OR NOT needs_pay_in_full)"
HAS_ATTRIBUTE = "(NOT is_restricted OR array_contains(unlocked, discount_id) IS TRUE)"

REACHES_MINIMUM = "line_count >= min_count"

# Grouping keys within a cart. Each is a prefix of the next, so they can share one sort.
DISCOUNT_KEY = ("needs_code", "discount_id")
ENTITY_KEY = (*DISCOUNT_KEY, "entity_id")
CANDIDATE_KEY = (*ENTITY_KEY, "code")
OFFER_KEY = (*CANDIDATE_KEY, "line_id")


def filter_active_discounts(discounts: DataFrame) -> DataFrame:
    """Keep active discounts with a positive ``min_count``."""
    return discounts.where(IS_LIVE_RULE)


def build_product_rules(
    discounts: DataFrame, discount_products: DataFrame, discount_attributes: DataFrame
) -> DataFrame:
    """Return one normalized rule per discount and covered product, including inactive rules."""
    restricted = discount_attributes.selectExpr(
        "discount_id", "true AS is_restricted"
    ).distinct()
    rules = discounts.join(restricted, "discount_id", "left").selectExpr(*RULE_TERMS)
    coverage = discount_products.groupBy("discount_id", "product_id").agg(
        *named_columns(copies="count(*)")
    )
    return broadcast_if_small(
        coverage.join(rules, "discount_id"), discounts, discount_products
    )


def match_products(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each line to its product's active, unexpired rules whose payment terms are met.

    ``lines`` must include the normalized cart columns. The product need not be in the catalog.
    """
    matches = lines.join(rules, "product_id").where(
        f"is_live AND {IS_UNEXPIRED} AND {MEETS_PAYMENT_TERMS}"
    )
    return resolve_scope(matches).drop("is_live", "expires_at")


def resolve_scope(matches: DataFrame) -> DataFrame:
    """Add ``entity_id``: the student or household ID depending on scope, or 0 if unscoped."""
    return with_columns(matches, entity_id=ENTITY_ID)


def get_unlocked_discounts(
    student_attributes: DataFrame, discount_attributes: DataFrame
) -> DataFrame:
    """Return ``(student_id, discount_id)`` pairs where the student has a qualifying attribute."""
    attribute_matches = student_attributes.join(
        broadcast_if_small(discount_attributes), "attribute_id"
    )
    return attribute_matches.select("student_id", "discount_id")


def filter_attributes(matches: DataFrame) -> DataFrame:
    """Keep matches whose discount is unrestricted or in the line's ``unlocked`` array.

    Drops the rule's ``is_restricted`` and the ``unlocked`` column added by ``Lookups.enrich``.
    """
    return matches.where(HAS_ATTRIBUTE).drop("is_restricted", "unlocked")


def get_usable_codes(discount_codes: DataFrame) -> DataFrame:
    """Group issued, unused codes by discount and ``plain_code``, counting rows as ``listings``."""
    return (
        discount_codes.where(
            f"{IS_USABLE_CODE} AND discount_id IS NOT NULL AND rtrim(code) != ''"
        )
        .groupBy("discount_id", *named_columns(plain_code=normalize_text("code")))
        .agg(*named_columns(code="min(code)", listings="count(*)"))
    )


def resolve_valid_codes(cart_codes: DataFrame, discount_codes: DataFrame) -> DataFrame:
    """Resolve entered codes to issued, unused catalog codes, using the catalog's spelling."""
    return look_up_codes(cart_codes, get_usable_codes(discount_codes))


def look_up_codes(cart_codes: DataFrame, usable_codes: DataFrame) -> DataFrame:
    """Return ``cart_id``, ``discount_id`` and ``code`` for each usable code entered in a cart.

    ``pair_count`` is the number of matching (entered, catalog) row pairs. Both sides are
    pre-aggregated, so duplicates do not cause join fan-out.
    """
    entered_codes = cart_codes.groupBy(
        "cart_id", *named_columns(plain_code=normalize_text("code"))
    ).agg(*named_columns(entries="count(*)"))
    return entered_codes.join(usable_codes, "plain_code").selectExpr(
        "cart_id", "discount_id", "code", "entries * listings AS pair_count"
    )


def with_entered_codes(lines: DataFrame, codes: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``entered`` codes array for colocated carts, where lines times codes is small.

    Calling this before the lines fan out avoids a join over all matches in :func:`attach_codes`.
    """
    if not isinstance(layout, ColocatedLayout) or "entered" in lines.columns:
        return lines
    entered_expr = "collect_list(struct(discount_id AS unlocks, code, pair_count))"
    return lines.join(
        build_lookup_table(codes, ["cart_id"], entered=entered_expr), "cart_id", "left"
    )


def attach_codes(matches: DataFrame, codes: DataFrame, layout: Layout) -> DataFrame:
    """Add ``code``: empty for automatic discounts, otherwise one row per match and valid code."""
    if isinstance(layout, ColocatedLayout):
        with_codes = (
            with_entered_codes(matches, codes, layout)
            .where("NOT needs_code OR entered IS NOT NULL")
            .selectExpr(
                "* EXCEPT (entered)", "inline_outer(IF(needs_code, entered, NULL))"
            )
            .where("NOT needs_code OR unlocks = discount_id")
        )
        # Spark skips this shuffle unless a non-broadcast catalog join repartitioned the matches.
        with_codes = layout.gather(with_codes)
    else:
        entered_codes = codes.selectExpr(
            "cart_id AS code_cart_id", "discount_id AS unlocks", "code", "pair_count"
        )
        join_condition = (
            "cart_id = code_cart_id AND needs_code AND unlocks = discount_id"
        )
        joined = matches.join(entered_codes, expr(join_condition), "left").drop(
            "code_cart_id"
        )
        with_codes = joined.where("NOT needs_code OR code IS NOT NULL")
    return with_columns(
        with_codes, code="coalesce(code, '')", copies="copies * coalesce(pair_count, 1)"
    ).drop("unlocks", "pair_count")


def count_lines(matches: DataFrame, layout: Layout) -> DataFrame:
    """Add ``line_count`` per discount, entity and code, and flag the first row as ``is_lead``.

    Matches with a null ``entity_id`` count towards the minimum, but get zero ``copies``.
    """
    counted = layout.with_totals(
        layout.prepare(matches, OFFER_KEY),
        CANDIDATE_KEY,
        line_count="sum(copies)",
        lead_line="min(line_id)",
    )
    return with_columns(
        counted,
        is_lead="line_id = lead_line",
        copies="IF(entity_id IS NULL, 0, copies)",
    ).drop("lead_line")


def filter_candidates(offers: DataFrame) -> DataFrame:
    """Keep the (discount, entity, code) groups that meet ``min_count``."""
    return offers.where(REACHES_MINIMUM)


def filter_auto_candidates(offers: DataFrame) -> DataFrame:
    """Keep the candidates that do not require a code."""
    return filter_candidates(offers).where("NOT needs_code")


def filter_code_candidates(offers: DataFrame) -> DataFrame:
    """Keep the candidates that require a code."""
    return filter_candidates(offers).where("needs_code")


def filter_candidate_lines(offers: DataFrame, layout: Layout) -> DataFrame:
    """Keep the (discount, entity) groups that meet ``min_count`` under any code."""
    return (
        layout.with_totals(offers, ENTITY_KEY, best_count="max(line_count)")
        .where("best_count >= min_count")
        .drop("best_count")
    )
