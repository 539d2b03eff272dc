"""Point-in-time cart features and conversion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.operators.carts import look_up_products
from cartquote.operators.pruning import filter_valid_invoices
from cartquote.sources.inputs import Inputs

# A cart converts if its household is invoiced on the same day or up to this many days later.
CONVERSION_DAYS = 7

FEATURES = {
    "pays_in_full": "DOUBLE(pay_in_full IS TRUE)",
    "payment_unstated": "DOUBLE(pay_in_full IS NULL)",
    "adds_deposit": "DOUBLE(additional_deposit IS TRUE)",
    "has_no_price": "DOUBLE(list_total <= 0)",
    "log_list_total": "log1p(greatest(list_total, 0) / 100)",
    "log_lines": "log1p(lines)",
    "has_code": "DOUBLE(codes > 0)",
    "log_codes": "log1p(codes)",
    # Use ratios, because raw counts would grow over time and inflate later scores.
    "familiarity": "days_asked / (days_asked + 3)",
    "billed_share": "least(days_billed / (days_asked + 3), 1)",
    "log_asked_last_week": "log1p(asked_last_week)",
    "log_billed_last_week": "log1p(billed_last_week)",
}


def build_cart_examples(inputs: Inputs) -> DataFrame:
    """Build ``FEATURES``, list total and ``converted`` for carts with a household and timestamp.

    To avoid leakage, features use no data from the cart's day or later, except the cart itself.
    """
    carts = with_columns(
        inputs.carts.dropna(subset=["household_id", "as_of"]),
        cart_day="CAST(as_of AS DATE)",
    )
    cart_aggregates = (
        union_all(
            [look_up_products(inputs.cart_lines, inputs.products), inputs.cart_codes]
        )
        .groupBy("cart_id")
        .agg(
            *named_columns(
                lines="count(line_id)",
                list_total="try_sum(price)",
                codes="count_if(rtrim(code) != '')",
            )
        )
    )
    return (
        carts.join(
            _build_daily_household_features(carts, inputs.invoices),
            ["household_id", "cart_day"],
        )
        .join(cart_aggregates, "cart_id", "left")
        .fillna(0, ["lines", "list_total", "codes"])
        .select(
            "cart_id",
            "household_id",
            "cart_day",
            "list_total",
            "converted",
            *named_columns(**FEATURES),
        )
    )


def with_labels(examples: DataFrame) -> DataFrame:
    """Add a numeric ``label`` and one synthetic example per class with all-zero features.

    The two synthetic rows act as a weak prior, so a model can be fitted to any history, even an
    empty one.
    """
    synthetic_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "DOUBLE(id) AS label", *(f"0D AS {feature}" for feature in FEATURES)
    )
    return union_all(
        [with_columns(examples, label="DOUBLE(converted)"), synthetic_examples]
    )


def _build_daily_household_features(carts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute past activity counts and ``converted``, with at most one row per household per day."""
    events = union_all(
        [
            carts.selectExpr("household_id", "cart_day", "true AS is_cart"),
            filter_valid_invoices(invoices).selectExpr(
                "customer_id AS household_id",
                "issued_date AS cart_day",
                "false AS is_cart",
            ),
        ]
    )
    daily_activity = events.groupBy("household_id", "cart_day").agg(
        *named_columns(asked="any(is_cart)", billed="any(NOT is_cart)")
    )

    def count_days(flag_col: str, frame_start: str, frame_end: str) -> str:
        return f"""count_if({flag_col}) OVER (
            PARTITION BY household_id ORDER BY cart_day RANGE BETWEEN {frame_start} AND {frame_end})"""

    return with_columns(
        daily_activity,
        days_asked=count_days("asked", "UNBOUNDED PRECEDING", "1 PRECEDING"),
        days_billed=count_days("billed", "UNBOUNDED PRECEDING", "1 PRECEDING"),
        asked_last_week=count_days("asked", "7 PRECEDING", "1 PRECEDING"),
        billed_last_week=count_days("billed", "7 PRECEDING", "1 PRECEDING"),
        converted=count_days("billed", "CURRENT ROW", f"{CONVERSION_DAYS} FOLLOWING")
        + " > 0",
    )
