"""Build the discount ledger by applying each path's steps in order.

This is the only sequential part of pricing: each step depends on the line and cart balances left
by earlier steps. Dependent links are folded with Spark's array functions; the rest use plain
column arithmetic. A cart that is too large to collect into an array is first reduced to one
representative per group of equivalent lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import RATE_SCALE, rounded_fraction
from cartquote.operators.fold import (
    applied_amount_exprs,
    requested_amount_expr,
    link_outcomes_expr,
)
from cartquote.plans.joins import attach
from cartquote.plans.layouts import Layout, DistributedLayout
from cartquote.plans.scratch import materialize

_CART_COLUMNS = ("household_id", "as_of", "cart_day", "cart_total")

# The first two columns are the sort key for a cart's links.
_LINK_COLUMNS = (
    "step_no",
    "line_id",
    "path_no",
    "copies",
    "price",
    "ask",
    "adjustment",
    "total_rate",
    "line_count",
    "is_exact",
    "best_line_only",
)

LABEL_COLUMNS = (
    "is_lead",
    "discount_id",
    "entity_type",
    "entity_id",
    "code",
    "product_id",
    "student_id",
    "account_id",
    "is_overflow",
    "ask_alone",
)

_RESULT_COLUMNS = ("is_applied", "amount", "copy_amount")

# An exclusive path has one step, so its links are independent unless it must pick one line.
_IS_FOLDED = "copies > 0 AND (path_no = 0 OR best_line_only)"

_PERCENT_AMOUNT = rounded_fraction("percent_rate", "price", str(RATE_SCALE))
REQUESTED_AMOUNT_COLUMNS = {
    "ask": f"IF(exact_price IS NULL, share + {_PERCENT_AMOUNT}, exact_price - price)",
    "is_exact": "exact_price IS NOT NULL",
    "best_line_only": "(once_per_day AND kind NOT IN ('FixedPerSession', 'TotalPercent')) IS TRUE",
    "account_id": "coalesce(discount_account_id, product_account_id)",
}
STANDALONE_REQUESTED_AMOUNT = requested_amount_expr("cart_total")

# True when the requested amount is null only because of a 64-bit overflow.
REQUESTED_AMOUNT_OVERFLOWS = (
    "ask_alone IS NULL AND price IS NOT NULL AND value IS NOT NULL"
)

# A cart's links are collected, folded, then exploded back into rows with any results.
LINK_LISTS = {
    "folded": f"sort_array(collect_list(IF({_IS_FOLDED}, link, NULL)))",
    "passing": f"collect_list(IF({_IS_FOLDED}, NULL, link))",
}
FOLD = f"{link_outcomes_expr('folded', 'cart_total')} AS done"
LINK_RESULTS = """inline_outer(
    arrays_zip(concat(folded, passing), done.is_applied, done.amount, done.copy_amount)
) AS (link, is_applied, amount, copy_amount)"""

# Results for all links: taken from the fold, or computed directly for links that bypass it.
_IS_STANDALONE = f"copies > 0 AND NOT ({_IS_FOLDED})"
OUTCOMES = {"is_applied": f"{_IS_STANDALONE} OR is_applied IS TRUE"} | {
    name: f"IF({_IS_STANDALONE}, {value}, {name})"
    for name, value in applied_amount_exprs("ask_alone", "price").items()
}

# A ledger row represents copies FIRST_COPY through LAST_COPY. The last copy has its own amount;
# all others have ``copy_amount``.
FIRST_COPY = "IF(best_line_only AND amount < copy_amount, copies, 1)"
LAST_COPY = f"IF(best_line_only, {FIRST_COPY}, copies)"
LAST_COPY_AMOUNT = """IF(best_line_only, amount,
    try_subtract(amount, try_multiply(copy_amount, copies - 1)))"""

_OTHER_COPY_AMOUNT = "IF(copies > 1 AND NOT best_line_only, copy_amount, NULL)"
LOWEST_COPY_AMOUNT = f"least({LAST_COPY_AMOUNT}, {_OTHER_COPY_AMOUNT})"
HIGHEST_COPY_AMOUNT = f"greatest({LAST_COPY_AMOUNT}, {_OTHER_COPY_AMOUNT})"


def apply_discounts(
    shares: DataFrame,
    layout: Layout,
    extra_cols: Sequence[str] = (),
    exclude_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ledger of discount amounts per path, step and line.

    ``is_applied`` flags the rows that take effect; the others only record that their step exists.
    ``amount`` is the total over the row's applied copies, and ``copy_amount`` the amount of one
    copy without the rounding adjustment. ``extra_cols`` are passed through, as are the label
    columns not in ``exclude_cols``.
    """
    label_cols = [
        *(column for column in LABEL_COLUMNS if column not in exclude_cols),
        *extra_cols,
    ]
    links = _prepare_links(shares.where("copies > 0 OR is_lead"), layout, label_cols)
    if isinstance(layout, DistributedLayout):
        folded = _fold_line_groups(links, layout)
    else:
        folded = _fold_links(
            with_columns(links, stands_for="1L"), layout.key, label_cols
        )
    return with_columns(folded, **OUTCOMES).drop("ask_alone")


def get_stackable_links(shares: DataFrame, layout: Layout) -> DataFrame:
    """Return the path 0 links with their requested amounts, few enough to collect per cart.

    Each link represents ``stands_for`` lines that get the same amounts under any step order.
    """
    links = _prepare_links(
        shares.where("path_no = 0 AND copies > 0"), layout, ["discount_id"]
    )
    if isinstance(layout, DistributedLayout):
        return (
            _with_line_groups(links, layout)
            .where("stand_in = line_id")
            .drop("stand_in")
        )
    return with_columns(links, stands_for="1L")


def keep_best_line(ledger: DataFrame, layout: Layout) -> DataFrame:
    """Return the applied row of each once-per-day step, with its ``dropped_links`` count."""
    counted = layout.with_totals(
        ledger.where("best_line_only"), ["step_no"], links="sum(copies)"
    )
    return with_columns(counted.where("is_applied"), dropped_links="links - 1").drop(
        "links"
    )


def _prepare_links(
    shares: DataFrame, layout: Layout, label_cols: Sequence[str]
) -> DataFrame:
    links = with_columns(
        with_columns(
            with_columns(shares, **REQUESTED_AMOUNT_COLUMNS),
            ask_alone=STANDALONE_REQUESTED_AMOUNT,
        ),
        is_overflow=REQUESTED_AMOUNT_OVERFLOWS,
    )
    return links.selectExpr(*layout.key, *_CART_COLUMNS, *_LINK_COLUMNS, *label_cols)


def link_struct_expr(label_cols: Sequence[str]) -> str:
    """Build SQL for the ``link`` struct collected by :data:`LINK_LISTS`.

    It is a separate column because Spark would interpret it field by field inside an aggregate.
    """
    return f"struct({', '.join([*_LINK_COLUMNS, 'stands_for', *label_cols])})"


def _fold_links(
    links: DataFrame, group_key: Sequence[str], label_cols: Sequence[str]
) -> DataFrame:
    """Add the result columns, which are null for links that bypass the fold.

    Each link is weighted by ``stands_for`` in the cart's running total.
    """
    return (
        with_columns(links, link=link_struct_expr(label_cols))
        .groupBy(*group_key)
        .agg(
            *named_columns(
                **LINK_LISTS, **{column: f"first({column})" for column in _CART_COLUMNS}
            )
        )
        .selectExpr("*", FOLD)
        .selectExpr(*group_key, *_CART_COLUMNS, LINK_RESULTS)
        .selectExpr(
            *group_key,
            *_CART_COLUMNS,
            *(f"link.{column}" for column in [*_LINK_COLUMNS, *label_cols]),
            *_RESULT_COLUMNS,
        )
    )


def _fold_line_groups(links: DataFrame, layout: Layout) -> DataFrame:
    """Add the result columns for carts of any size by folding one representative line per group."""
    links = materialize(_with_line_groups(links, layout))
    path_key = [*layout.key, "path"]
    representatives = with_columns(
        links.where(f"{_IS_FOLDED} AND stand_in = line_id"), path="path_no"
    )
    join_key = [*layout.key, "step_no", "stand_in"]
    outcomes = materialize(
        _fold_links(representatives, path_key, ["stand_in"]).select(
            *join_key, *_RESULT_COLUMNS
        )
    )
    return attach(links, outcomes, join_key).drop("stand_in", "stands_for")


def _with_line_groups(links: DataFrame, layout: Layout) -> DataFrame:
    """Add each folded link's representative line (``stand_in``) and its weight (``stands_for``).

    Lines with the same price and requested amounts in the same steps get the same results. The
    number of such groups depends on the catalog and the applied steps, not on the line count.
    Only a once-per-day step distinguishes lines in a group, and it prefers the lowest line ID, so
    a group with N such steps first splits off its N lowest lines to be folded individually.
    """
    line_key = [*layout.key, "path_no", "line_id"]
    group_key = ["path_no", "history"]
    lines = (
        links.where(_IS_FOLDED)
        .groupBy(line_key)
        .agg(
            *named_columns(
                history="sort_array(collect_list(struct(step_no, copies, price, ask, adjustment)))",
                singled_out="count_if(best_line_only)",
            )
        )
    )
    lines = layout.with_running_total(lines, group_key, ["line_id"], "place", "1")
    lines = layout.with_totals(
        lines, group_key, pool_size="count(*)", last_line="max(line_id)"
    )
    lines = lines.selectExpr(
        *line_key,
        "IF(place <= singled_out, line_id, last_line) AS stand_in",
        "IF(place <= singled_out, 1, pool_size - singled_out) AS stands_for",
    )
    return attach(links, lines, line_key)
