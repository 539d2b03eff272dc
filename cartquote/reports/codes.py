"""Reports on coupon code validity, outstanding liability and sharing between households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import grand_total, to_money, total_cents
from cartquote.functions.text import normalize_text
from cartquote.operators.eligibility import IS_USABLE_CODE
from cartquote.plans.joins import build_lookup_table
from cartquote.plans.pricing import Pricing, filter_inputs_by_cart
from cartquote.reports.discounts import FACE_VALUE
from cartquote.sources.inputs import Source, read_inputs


def code_entry_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each code entered in a cart is usable and, if not, why."""
    inputs = read_inputs(spark, source, "cart_codes", "discount_codes")
    entries = inputs.cart_codes.groupBy(
        "cart_id", *named_columns(plain_code=f"coalesce({normalize_text('code')}, '')")
    ).agg(*named_columns(entry_count="count(*)"))
    catalog = build_lookup_table(
        with_columns(
            inputs.discount_codes.where("discount_id IS NOT NULL"),
            plain_code=normalize_text("code"),
        ),
        ["plain_code"],
        is_usable=f"count_if({IS_USABLE_CODE}) > 0",
        is_applied="count_if(is_applied) > 0",
        is_issued="count_if(is_issued) > 0",
    )
    return entries.join(catalog, "plain_code", "left").selectExpr(
        "cart_id",
        "plain_code",
        "entry_count",
        """CASE
            WHEN plain_code = '' THEN 'blank'
            WHEN is_usable IS NULL THEN 'unknown'
            WHEN is_usable THEN 'valid'
            WHEN is_applied THEN 'already_applied'
            WHEN NOT is_issued THEN 'not_issued'
            ELSE 'state_unset'
        END AS outcome""",
    )


def outstanding_code_liability(spark: SparkSession, source: Source) -> DataFrame:
    """Count used and usable codes per code-based discount and total the usable codes' face value."""
    inputs = read_inputs(spark, source, "discounts", "discount_codes")
    count_exprs = {
        "code_count": "count(*)",
        "usable_codes": "count_if(is_usable)",
        "used_codes": "count_if(is_applied AND NOT is_usable)",
    }
    code_counts = (
        inputs.discount_codes.groupBy(
            "discount_id", *named_columns(plain_code=normalize_text("code"))
        )
        .agg(
            *named_columns(
                is_usable=f"count_if({IS_USABLE_CODE}) > 0",
                is_applied="any(is_applied)",
            )
        )
        .where("plain_code != ''")
        .groupBy("discount_id")
        .agg(*named_columns(**count_exprs))
    )
    return (
        inputs.discounts.where("needs_code")
        .join(code_counts, "discount_id", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "discount_id",
            *count_exprs,
            f"{to_money(f'try_multiply(usable_codes, {FACE_VALUE})')} AS face_total",
        )
    )


def shared_code_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes that granted a discount to multiple households and the cost of uses after the first."""
    inputs = read_inputs(spark, source)
    code_uses = (
        Pricing(filter_inputs_by_cart(inputs, inputs.cart_codes))
        .granted.where("code != ''")
        .groupBy("cart_id", "household_id", "as_of", "discount_id", "code")
        .agg(*named_columns(amount=total_cents("amount")))
    )
    return (
        code_uses.groupBy("discount_id", "code")
        .agg(
            *named_columns(
                household_count="count(DISTINCT household_id)",
                cart_count="count(*)",
                first_use="min(struct(as_of, cart_id, amount))",
                total=grand_total("amount"),
            )
        )
        .where("household_count > 1")
        .selectExpr(
            "discount_id",
            "code",
            "household_count",
            "cart_count",
            "first_use.cart_id AS first_cart_id",
            f"{to_money('total')} AS discount_total",
            f"{to_money('try_subtract(total, first_use.amount)')} AS later_total",
        )
    )
