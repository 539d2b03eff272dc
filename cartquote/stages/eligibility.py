"""Stages for discount eligibility and candidate pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import named_columns
from cartquote.functions.money import money_columns
from cartquote.operators import eligibility, pruning
from cartquote.plans.lookups import Lookups
from cartquote.plans.pricing import CartBatch, get_normalized_carts
from cartquote.sources.inputs import Source, read_inputs
from cartquote.stages.views import (
    ATTRIBUTE_TABLES,
    CANDIDATE_COLUMNS,
    CODE_TABLES,
    HISTORY_TABLES,
    LINK_TABLES,
    MATCH_TABLES,
    explode_copies,
    build_stage,
)


def active_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active discount rules with their raw catalog values."""
    rules = eligibility.filter_active_discounts(
        read_inputs(spark, source, "discounts").discounts
    )
    return rules.drop("description", "product_type", "is_active")


def match_products(spark: SparkSession, source: Source) -> DataFrame:
    """Match each line to the active discounts covering it and the entity that would qualify."""
    return _to_match_rows(_build_matches(spark, source, *MATCH_TABLES))


def resolve_scope(spark: SparkSession, source: Source) -> DataFrame:
    """Count the covered lines per cart, discount and potentially eligible entity."""
    return (
        _build_matches(spark, source, *MATCH_TABLES)
        .groupBy("cart_id", "discount_id", "entity_type", "entity_id")
        .agg(*named_columns(covered_lines="sum(copies)"))
    )


def filter_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Keep matches where the discount requires no attributes or the student has one of them."""
    return _to_match_rows(
        eligibility.filter_attributes(_build_matches(spark, source, *ATTRIBUTE_TABLES))
    )


def valid_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the issued, unused catalog codes entered in each cart."""
    inputs = read_inputs(spark, source, "cart_codes", "discount_codes")
    return eligibility.resolve_valid_codes(inputs.cart_codes, inputs.discount_codes)


def auto_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return automatic discounts whose minimum line count a student, household or cart meets."""
    offers = build_stage(spark, source, lambda batch: batch.offers, *ATTRIBUTE_TABLES)
    return _to_candidate_rows(eligibility.filter_auto_candidates(offers)).drop("code")


def code_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return code-based discounts that meet the minimum line count, once per valid code entered."""
    offers = build_stage(spark, source, lambda batch: batch.offers, *CODE_TABLES)
    return _to_candidate_rows(eligibility.filter_code_candidates(offers))


def candidate_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lines each candidate discount can apply to, with price and account."""
    return _to_link_rows(build_stage(spark, source, _build_links, *LINK_TABLES))


def cap_session_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the discount-line links after capping per-session discounts at their line limit."""

    def build_capped_links(batch: CartBatch) -> DataFrame:
        return pruning.cap_session_lines(_build_links(batch), batch.layout)

    return _to_link_rows(build_stage(spark, source, build_capped_links, *LINK_TABLES))


def exclude_redeemed(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidates, excluding once-per-day discounts already invoiced on the cart's date."""
    offers = build_stage(spark, source, lambda batch: batch.offers, *HISTORY_TABLES)
    return _to_candidate_rows(eligibility.filter_candidates(offers))


def prune_kind_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return candidates after resolving per-session vs. whole-cart percent discount conflicts."""
    candidates = build_stage(
        spark, source, lambda batch: batch.contest.rivals, *HISTORY_TABLES
    )
    return _to_candidate_rows(candidates)


def _build_matches(spark: SparkSession, source: Source, *table_names: str) -> DataFrame:
    inputs = read_inputs(spark, source, *table_names).others_empty()
    lookups = Lookups.of(inputs)
    lines = lookups.enrich(inputs.cart_lines, get_normalized_carts(inputs))
    return eligibility.match_products(lines, lookups.rules)


def _build_links(batch: CartBatch) -> DataFrame:
    return eligibility.filter_candidate_lines(batch.offers, batch.layout)


def _to_match_rows(matches: DataFrame) -> DataFrame:
    return explode_copies(matches).selectExpr(
        "cart_id",
        "line_id",
        "product_id",
        "student_id",
        "discount_id",
        "entity_type",
        "entity_id",
    )


def _to_candidate_rows(candidates: DataFrame) -> DataFrame:
    return candidates.where("is_lead").selectExpr(
        "cart_id", *CANDIDATE_COLUMNS, "line_count"
    )


def _to_link_rows(links: DataFrame) -> DataFrame:
    return explode_copies(links).selectExpr(
        "cart_id",
        *CANDIDATE_COLUMNS,
        "line_id",
        "copy_no",
        "product_id",
        "student_id",
        "is_known",
        *money_columns("price"),
        "product_account_id",
    )
