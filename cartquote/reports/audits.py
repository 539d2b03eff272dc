"""Data quality checks for the inputs, the discount rules and the resulting quotes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.functions.text import canonicalize, normalize_text
from cartquote.operators.eligibility import (
    IS_ACTIVE_DISCOUNT,
    IS_USABLE_CODE,
    DISCOUNT_KINDS,
)
from cartquote.operators.ledger import HIGHEST_COPY_AMOUNT, LOWEST_COPY_AMOUNT
from cartquote.operators.paths import LAST_APPLIED_STEP
from cartquote.plans.pricing import DiscountPipeline, Pricing
from cartquote.plans.scratch import scratch_path
from cartquote.sources import files
from cartquote.sources.inputs import Inputs, Source, read_inputs

_AUDITED_TABLES = (
    "carts",
    "cart_lines",
    "cart_codes",
    "products",
    "discount_products",
    "invoices",
    "invoice_items",
)

_RULE_PROBLEMS = {
    "no_minimum": "coalesce(min_count, 0) < 1",
    "code_flag_unset": "needs_code IS NULL",
    "no_coverage": "covered_products IS NULL",
    "repeated_coverage": "coverage_rows > covered_products",
    "no_usable_code": "needs_code AND usable_codes IS NULL",
    "unknown_kind": "kind IS NULL",
    "null_value": "discount_value IS NULL",
    "surcharge": "discount_value > 0 AND kind != 'Exact'",
    "rate_too_large": "discount_value < -1 AND kind IN ('Percent', 'TotalPercent')",
}

_IS_GRANTED = "is_chosen AND is_applied"

# Anomalies that can be detected from a single row of the ranked ledger.
_ROW_ANOMALIES = {
    "surcharge": f"{_IS_GRANTED} AND {HIGHEST_COPY_AMOUNT} > 0",
    "null_value": f"{_IS_GRANTED} AND {LOWEST_COPY_AMOUNT} < 0 AND value IS NULL",
    "empty_path_won": "IF(stack_wins, stack_total IS NULL, is_chosen AND path_total IS NULL)",
    "zero_price_sum": "spread_base = 0",
    "too_many_steps": f"step_no > {LAST_APPLIED_STEP}",
}


def audit_inputs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the broken references and duplicate rows that would silently change prices.

    Violating rows are written as JSON strings, with the check name and the number of rows each
    represents, to the new directory ``output``, which defaults to a scratch directory.
    """
    checks = _build_input_checks(read_inputs(spark, source, *_AUDITED_TABLES))
    violations = files.write_table(
        union_all(
            with_columns(failed_df, check_name=f"'{name}'")
            for name, (_, failed_df) in checks.items()
        ),
        output or scratch_path(spark, "offending_rows"),
    )
    row_counts = [
        table.selectExpr(f"'{name}' AS check_name", "count(*) AS rows_checked")
        for name, (table, _) in checks.items()
    ]
    return (
        union_all([*row_counts, violations])
        .groupBy("check_name")
        .agg(
            *named_columns(
                rows_checked="sum(rows_checked)",
                rows_failed="coalesce(sum(row_count), 0)",
            )
        )
    )


def audit_discount_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Find active discounts that can never apply or that grant or charge implausible amounts."""
    inputs = read_inputs(
        spark, source, "discounts", "discount_products", "discount_codes"
    )
    coverage = (
        inputs.discount_products.where("product_id IS NOT NULL")
        .groupBy("discount_id")
        .agg(
            *named_columns(
                coverage_rows="count(*)", covered_products="count(DISTINCT product_id)"
            )
        )
    )
    code_counts = (
        inputs.discount_codes.where(f"{IS_USABLE_CODE} AND rtrim(code) != ''")
        .groupBy("discount_id")
        .agg(*named_columns(usable_codes="count(*)"))
    )
    rules = (
        with_columns(
            inputs.discounts.where(IS_ACTIVE_DISCOUNT),
            kind=canonicalize("kind", DISCOUNT_KINDS),
        )
        .join(coverage, "discount_id", "left")
        .join(code_counts, "discount_id", "left")
    )
    return rules.selectExpr(
        "discount_id", f"{_explode_true_conditions(_RULE_PROBLEMS)} AS problem"
    )


def pricing_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Find quotes affected by edge cases in the pricing rules, one row per cart and anomaly."""
    ranked = Pricing(read_inputs(spark, source)).each(
        lambda batch: DiscountPipeline(
            batch.offers, batch.layout, keep=["value", "spread_base"]
        ).ranked
    )
    line_flags = ranked.groupBy("cart_id", "line_id", "price").agg(
        *named_columns(
            granted=f"try_sum(IF({_IS_GRANTED}, amount, NULL))",
            **{name: f"any({condition})" for name, condition in _ROW_ANOMALIES.items()},
        )
    )
    conditions = {"negative_net": "price >= 0 AND granted < -price"} | {
        n: n for n in _ROW_ANOMALIES
    }
    cart_flags = line_flags.groupBy("cart_id").agg(
        *named_columns(
            **{name: f"any({condition})" for name, condition in conditions.items()}
        )
    )
    return cart_flags.selectExpr(
        "cart_id", f"{_explode_true_conditions({n: n for n in conditions})} AS anomaly"
    )


def _explode_true_conditions(conditions: Mapping[str, str]) -> str:
    """Build a SQL generator expression that emits the name of each true condition."""
    name_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"explode(array_compact(array({name_exprs})))"


def _build_input_checks(inputs: Inputs) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Map each check name to the table it validates and the violations it finds."""
    carts = inputs.carts
    lines = inputs.cart_lines
    codes = inputs.cart_codes
    coverage = inputs.discount_products
    items = inputs.invoice_items
    return {
        "cart_no_household": (
            carts,
            _to_violations(carts.where("household_id IS NULL")),
        ),
        "cart_no_lines": (
            carts,
            _find_orphans(carts, lines.select("cart_id").distinct(), "cart_id"),
        ),
        "line_no_cart": (lines, _find_orphans(lines, carts, "cart_id")),
        "line_no_product": (lines, _find_orphans(lines, inputs.products, "product_id")),
        "line_no_student": (lines, _to_violations(lines.where("student_id IS NULL"))),
        "code_no_cart": (codes, _find_orphans(codes, carts, "cart_id")),
        "code_repeated": (codes, _find_duplicate_codes(codes)),
        "coverage_repeated": (coverage, _find_duplicates(coverage.dropna())),
        "item_no_invoice": (items, _find_orphans(items, inputs.invoices, "invoice_id")),
    }


def _to_violations(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{_as_json(df)} AS offending_row", "1L AS row_count")


def _find_orphans(df: DataFrame, parent_df: DataFrame, join_key: str) -> DataFrame:
    return _to_violations(df.join(parent_df, join_key, "left_anti"))


def _find_duplicates(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(df.columns)
        .agg(*named_columns(row_count="count(*) - 1"))
        .where("row_count > 0")
        .selectExpr(f"{_as_json(df)} AS offending_row", "row_count")
    )


def _find_duplicate_codes(codes: DataFrame) -> DataFrame:
    """Return each cart's duplicate codes as entered, except one row of the spelling that sorts first."""
    first_spelling = f"min(code) OVER (PARTITION BY cart_id, {normalize_text('code')})"
    spelling_counts = codes.where("rtrim(code) != ''").groupBy(codes.columns).count()
    return spelling_counts.selectExpr(
        f"{_as_json(codes)} AS offending_row",
        f"count - INT(code = {first_spelling}) AS row_count",
    ).where("row_count > 0")


def _as_json(df: DataFrame) -> str:
    return f"to_json(struct({', '.join(df.columns)}), map('ignoreNullFields', 'false'))"
