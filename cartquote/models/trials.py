"""Measure each discount's conversion uplift from randomized holdout trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import total_cents
from cartquote.models.features import CONVERSION_DAYS
from cartquote.models.verdicts import verdict
from cartquote.plans.pricing import Pricing, get_normalized_carts, filter_inputs_by_cart
from cartquote.plans.scratch import materialize
from cartquote.reports.billing import billed_carts
from cartquote.sources.inputs import ALL_TABLES, Source, read_inputs


def measure_trial_uplift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effect of each discount in ``discount_trials`` on the share of carts billed.

    ``uplift`` is the rate in the treatment group (discount offered) minus the rate in the control
    group (discount withheld). Assignment is random, so this is the discount's causal effect.
    ``break_even_uplift`` is the uplift at which incremental sales just cover the discounts given to
    those who would have booked anyway, and ``verdict`` compares the 95% confidence interval with
    it: 'pays', 'costs' or 'unclear'.

    Trials are deduplicated. Unrecorded trials are excluded, as are carts that are missing or still
    in their conversion window at run time. Estimates are null unless both groups are present.
    """
    inputs = read_inputs(spark, source, *ALL_TABLES, "invoice_carts", "discount_trials")
    carts = get_normalized_carts(inputs)
    matured_carts = carts.where(
        carts.cart_day + CONVERSION_DAYS < inputs.run_time.date()
    )
    trials = (
        inputs.discount_trials.dropna()
        .distinct()
        .join(matured_carts, "cart_id", "left_semi")
    )
    trials = materialize(trials)
    cart_totals = (
        Pricing(filter_inputs_by_cart(inputs, trials))
        .entries.join(trials, "cart_id")
        .groupBy("cart_id")
        .agg(
            *named_columns(
                net_total=total_cents("IF(is_line, net_price, NULL)"),
                given=total_cents(
                    "IF(NOT is_line AND product_id = discount_id, amount, NULL)"
                ),
            )
        )
    )
    discount_stats = (
        trials.join(
            with_columns(billed_carts(inputs), is_billed="true"), "cart_id", "left"
        )
        .join(cart_totals, "cart_id", "left")
        .groupBy("discount_id")
        .agg(
            *named_columns(
                offered_carts="count_if(NOT is_withheld)",
                offered_billed="count_if(NOT is_withheld AND is_billed)",
                withheld_carts="count_if(is_withheld)",
                withheld_billed="count_if(is_withheld AND is_billed)",
                net_total="sum(DOUBLE(net_total))",
                given="-sum(DOUBLE(given))",
            )
        )
    )
    rates = with_columns(
        discount_stats,
        offered_rate="try_divide(offered_billed, offered_carts)",
        withheld_rate="try_divide(withheld_billed, withheld_carts)",
    )
    estimates = rates.selectExpr(
        "discount_id",
        "offered_carts + withheld_carts AS cart_count",
        "withheld_carts",
        "offered_rate",
        "withheld_rate",
        "offered_rate - withheld_rate AS uplift",
        f"sqrt({_agresti_caffo_variance('offered')} + {_agresti_caffo_variance('withheld')}) AS standard_error",
        "IF(net_total > 0, withheld_rate * given / net_total, NULL) AS break_even_uplift",
    )
    min_group_size_expr = "least(withheld_carts, cart_count - withheld_carts)"
    return with_columns(estimates, verdict=verdict(f"{min_group_size_expr} - 1"))


def _agresti_caffo_variance(group: str) -> str:
    """Return SQL for the Agresti-Caffo variance of a group's rate, nonzero even at 0% or 100%."""
    rate_expr = f"({group}_billed + 1) / ({group}_carts + 2)"
    return f"IF({group}_carts > 0, {rate_expr} * (1 - {rate_expr}) / ({group}_carts + 2), NULL)"
