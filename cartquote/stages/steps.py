"""Stages for deriving discount terms, assigning paths, ordering steps and applying amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.money import money_columns, to_money, to_rate
from cartquote.operators import allocation, ledger, paths
from cartquote.plans.pricing import CartBatch
from cartquote.sources.inputs import Source, read_inputs
from cartquote.stages.views import (
    CANDIDATE_COLUMNS,
    HISTORY_TABLES,
    explode_copies,
    build_stage,
)

_STEP_LINK_COLUMNS = (
    "cart_id",
    "CAST(step_no AS INT) AS step_no",
    "line_id",
    "copy_no",
    "CAST(path_no AS INT) AS path_no",
)


def derive_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each remaining candidate's fixed amount, line rate, cart rate and target price."""
    return _get_competing_candidates(spark, source).selectExpr(
        "cart_id",
        *CANDIDATE_COLUMNS,
        "line_count",
        *money_columns("fixed_amount"),
        f"{to_rate('percent_rate')} AS percent_rate",
        f"{to_rate('total_rate')} AS total_rate",
        *money_columns("exact_price"),
    )


def split_household_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return fixed amounts after splitting code-based household discounts across students."""
    return paths.split_household_codes(
        _get_competing_candidates(spark, source)
    ).selectExpr(
        "cart_id", *CANDIDATE_COLUMNS, "student_count", *money_columns("fixed_amount")
    )


def assign_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each candidate to the stacked discount path, a standalone path, or both."""

    def build_paths(batch: CartBatch) -> DataFrame:
        return paths.assign_paths(batch.contest.rivals.where("is_lead"), batch.layout)

    return build_stage(spark, source, build_paths, *HISTORY_TABLES).selectExpr(
        "cart_id",
        "CAST(candidate_no AS INT) AS candidate_no",
        "is_clone",
        "CAST(path_no AS INT) AS path_no",
        *CANDIDATE_COLUMNS,
    )


def sequence_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cart's discount steps, numbered in order of application."""
    steps = build_stage(
        spark, source, lambda batch: batch.contest.steps, *HISTORY_TABLES
    )
    return steps.where("is_lead").selectExpr(
        "cart_id",
        "CAST(step_no AS INT) AS step_no",
        "CAST(path_no AS INT) AS path_no",
        "is_clone",
        *CANDIDATE_COLUMNS,
        f"step_no <= {paths.LAST_APPLIED_STEP} AS within_limit",
    )


def proration_gate(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each cart's fixed amounts are prorated across lines or applied to each line."""
    inputs = read_inputs(spark, source)
    first_steps = build_stage(spark, inputs, lambda batch: batch.contest.steps).where(
        "step_no = 1 AND is_lead"
    )
    return (
        inputs.carts.select("cart_id")
        .join(first_steps, "cart_id", "left")
        .selectExpr(
            "cart_id",
            "coalesce(fixed_links, 0) AS fixed_links",
            "is_prorated IS TRUE AS is_prorated",
        )
    )


def prorate_fixed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each link's share of its step's fixed amount, before the rounding adjustment."""

    def build_prorated_shares(batch: CartBatch) -> DataFrame:
        return allocation.prorate_fixed(batch.contest.steps, batch.layout)

    return explode_copies(build_stage(spark, source, build_prorated_shares)).selectExpr(
        *_STEP_LINK_COLUMNS,
        "discount_id",
        *money_columns("price", "fixed_amount"),
        "is_spread",
        *money_columns("share"),
    )


def settle_remainder(spark: SparkSession, source: Source) -> DataFrame:
    """Return each link's final share and the rounding remainder allocated to it."""
    adjustment_expr = "IF(copy_no = copies, adjustment, 0)"
    return explode_copies(
        build_stage(spark, source, lambda batch: batch.contest.shares)
    ).selectExpr(
        *_STEP_LINK_COLUMNS,
        "discount_id",
        *money_columns("price"),
        f"{to_money(f'share + {adjustment_expr}')} AS share",
        f"{to_money(adjustment_expr)} AS adjustment",
    )


def apply_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger of discount amounts per step and line, for winning and losing paths."""
    applied = build_stage(spark, source, lambda batch: batch.contest.ledger).where(
        "is_applied"
    )
    amount_expr = (
        f"IF(copy_no = {ledger.LAST_COPY}, {ledger.LAST_COPY_AMOUNT}, copy_amount)"
    )
    return explode_copies(applied, ledger.FIRST_COPY, ledger.LAST_COPY).selectExpr(
        *_STEP_LINK_COLUMNS,
        *CANDIDATE_COLUMNS,
        "product_id",
        "student_id",
        "account_id",
        f"{to_money(amount_expr)} AS amount",
    )


def keep_best_line(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line selected for each once-per-day step and the number of links dropped."""

    def select_best_line(batch: CartBatch) -> DataFrame:
        return ledger.keep_best_line(batch.contest.ledger, batch.layout)

    return build_stage(spark, source, select_best_line).selectExpr(
        "cart_id",
        "CAST(step_no AS INT) AS step_no",
        "CAST(path_no AS INT) AS path_no",
        "discount_id",
        "line_id",
        "student_id",
        *money_columns("amount"),
        "dropped_links",
    )


def _get_competing_candidates(spark: SparkSession, source: Source) -> DataFrame:
    candidates = build_stage(
        spark, source, lambda batch: batch.contest.rivals, *HISTORY_TABLES
    )
    return candidates.where("is_lead")
