"""Build discount rows, net lines, deposits and the final quote from the granted discounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.functions.money import to_money
from cartquote.operators.carts import look_up_products
from cartquote.plans.joins import broadcast_if_small, is_broadcastable
from cartquote.plans.layouts import Layout
from cartquote.sources.schemas import QUOTE_SCHEMA

_QUOTE_ORDER = (
    "amount",
    "is_deposit",
    "product_id",
    "student_id",
    "account_id",
    "waiver_code",
)

AMOUNT_OVERFLOWS = (
    "is_overflow OR price IS NOT NULL AND (amount IS NULL OR path_total IS NULL)"
)

# Each ledger row yields two postings: one to its discount row and one to its line.
POSTINGS = """stack(2,
    false, NULL, discount_id, code, account_id,
    true, line_id, product_id, '', NULL
) AS (is_line, line_id, product_id, code, account_id)"""

_REMAINING_BALANCE = "try_add(net_price, IF(additional_deposit, deposit, 0))"
DEPOSITS = {
    "deposit_due": f"""CASE
        WHEN deposit IS NULL THEN 0
        WHEN {_REMAINING_BALANCE} < deposit THEN greatest({_REMAINING_BALANCE}, 0)
        ELSE deposit END""",
    "deposit_account_id": "coalesce(deposit_account_id, product_account_id)",
}
DEPOSIT_LABEL = "concat(coalesce(description, ''), ' Deposit')"

# Quote columns, excluding the description.
QUOTE_COLUMNS = (
    "cart_id",
    "product_id",
    "code AS waiver_code",
    f"coalesce({to_money('IF(is_line, deposit_due, amount)')}, 0) AS amount",
    "is_line AS is_deposit",
    "IF(is_line, deposit_account_id, account_id) AS account_id",
    "coalesce(student_id, 0) AS student_id",
    f"is_overflow OR amount IS NOT NULL AND {to_money('amount')} IS NULL AS is_overflow",
)


def aggregate_discounts(granted: DataFrame) -> DataFrame:
    """Sum the granted amounts per cart, discount, code, account and student."""
    return granted.groupBy(
        "cart_id", "discount_id", "code", "account_id", "student_id"
    ).agg(*named_columns(amount="try_sum(amount)"))


def post_amounts(
    carts: DataFrame,
    lines: DataFrame,
    ranked: DataFrame,
    layout: Layout,
    lines_only: bool = False,
) -> DataFrame:
    """Sum the granted amounts per line (``is_line``) and per discount row, and join the cart.

    Posting every amount twice computes both aggregates in one pass over the ledger. The lines are
    co-partitioned with the ledger to avoid shuffling it. Every cart line gets a row. Discount
    rows use the discount ID as ``product_id``. ``is_overflow`` flags a line with an overflow on
    any path, since that can affect path selection. With ``lines_only`` there are no discount
    rows, and every amount is posted once.
    """
    all_lines = with_columns(layout.gather(lines), is_line="true", code="''")
    if lines_only:
        postings = _build_postings(ranked, "true AS is_line", "line_id", "product_id")
        totals = with_columns(
            _sum_postings(postings, all_lines, layout),
            code="''",
            account_id="BIGINT(NULL)",
        )
    else:
        totals = _sum_postings(
            _build_postings(ranked, POSTINGS).where("is_chosen OR is_line"),
            all_lines,
            layout,
        )
    return totals.join(carts, "cart_id")


def _build_postings(ranked: DataFrame, *key_exprs: str) -> DataFrame:
    """Select a ledger's granted amounts and overflows as postings keyed by ``key_exprs``."""
    return (
        with_columns(ranked, is_overflow=AMOUNT_OVERFLOWS)
        .where("is_applied AND (is_chosen OR is_overflow)")
        .selectExpr(
            "cart_id",
            "student_id",
            "IF(is_chosen, amount, NULL) AS amount",
            "is_overflow",
            "is_chosen",
            *key_exprs,
        )
    )


def _sum_postings(
    postings: DataFrame, partitioned_lines: DataFrame, layout: Layout
) -> DataFrame:
    # Spark skips this second shuffle when it detects that both inputs are already co-partitioned.
    return (
        layout.gather(union_all([postings, partitioned_lines]))
        .groupBy(postings.drop("amount", "is_overflow", "is_chosen").columns)
        .agg(
            *named_columns(
                amount="try_sum(amount)", is_overflow="any(is_overflow) IS TRUE"
            )
        )
    )


def net_lines(postings: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``discount_amount`` and ``net_price`` (may be negative); drop unknown-product lines."""
    return with_columns(
        look_up_products(postings, products).where("is_known OR NOT is_line"),
        discount_amount="coalesce(amount, 0)",
        net_price="try_add(price, coalesce(amount, 0))",
    )


def with_deposits(lines: DataFrame) -> DataFrame:
    """Add ``deposit_due`` and the receiving ``deposit_account_id`` to net lines.

    A deposit is capped at the remaining balance, unless the cart charges it on top of the price.
    """
    return with_columns(lines, **DEPOSITS)


def get_deposit_labels(products: DataFrame) -> DataFrame:
    """Return the deposit row description for each product."""
    return products.selectExpr("product_id", f"{DEPOSIT_LABEL} AS product_desc")


def assemble_quote(
    entries: DataFrame,
    products: DataFrame,
    discounts: DataFrame,
    layout: Layout,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each cart's discount and deposit rows with ``cart_day``, by descending amount.

    ``is_overflow`` flags rows whose amount is invalid due to overflow. Descriptions can be long,
    so they are joined last. ``extra_cols`` are passed through.
    """
    rows = entries.selectExpr(*QUOTE_COLUMNS, "cart_day", *extra_cols)
    labels = with_columns(get_deposit_labels(products), is_deposit="true").union(
        discounts.selectExpr("discount_id", "coalesce(description, '')", "false")
    )
    labelled = rows.join(
        broadcast_if_small(labels, products, discounts), ["product_id", "is_deposit"]
    )
    if not is_broadcastable(labels, products, discounts):
        labelled = layout.gather(labelled)
    ordered = layout.sort(labelled, _QUOTE_ORDER, descending=["amount"])
    return ordered.selectExpr(
        *QUOTE_SCHEMA.names, "cart_day", "is_overflow", *extra_cols
    )


def find_overflowed_carts(quotes: DataFrame) -> DataFrame:
    """Return the distinct ``cart_id`` values of rows flagged ``is_overflow``."""
    return quotes.where("is_overflow").select("cart_id").distinct()
