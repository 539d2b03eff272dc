"""Abandoned-cart reminders for households that requested a quote but did not book."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.money import money_columns, total_cents
from cartquote.operators.quote import assemble_quote
from cartquote.plans.joins import broadcast_if_small
from cartquote.plans.layouts import DistributedLayout
from cartquote.plans.lookups import Lookups
from cartquote.plans.pricing import Pricing, get_batch_inputs
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.reports.billing import billed_carts
from cartquote.sources import files
from cartquote.sources.inputs import ALL_TABLES, Inputs, Source, read_inputs
from cartquote.sources.schemas import QUOTE_SCHEMA
from cartquote.streaming.sessions import join_sessions, to_single_cart_sessions


def abandoned_cart_reminders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    delay: timedelta = timedelta(days=7),
) -> DataFrame:
    """Build a reminder with an updated quote for each session that ended without an invoice.

    The reminder covers the session's last cart, provided it contains a catalog product, and is due
    ``delay`` after the cart's timestamp. The cart is repriced as of the reminder time, so discounts
    may have expired or become available again. ``valid_until`` is the earliest expiry among the
    discounts in the updated quote.

    The reminders and their quote rows are written to ``reminders`` and ``quotes`` in the new folder
    ``output`` (a scratch folder by default).
    """
    inputs = read_inputs(spark, source, *ALL_TABLES, "invoice_carts")
    output = output or scratch_path(spark, "reminders")
    with scratch_scope():
        lookups = Lookups.of(inputs).stored()
        original_inputs = get_batch_inputs(
            inputs, materialize(_find_abandoned_carts(inputs))
        )
        reminder_inputs = original_inputs.replace(
            carts=original_inputs.carts.withColumn(
                "as_of", original_inputs.carts.as_of + delay
            )
        )
        repriced_df = materialize(Pricing(reminder_inputs, lookups).entries)
        quotes_df = assemble_quote(
            repriced_df, inputs.products, inputs.discounts, DistributedLayout()
        )
        quotes_df.select(QUOTE_SCHEMA.names).write.parquet(f"{output}/quotes")

        expiries_df = inputs.discounts.selectExpr(
            "discount_id AS product_id", "expires_at"
        )
        reminders_df = (
            repriced_df.join(
                broadcast_if_small(expiries_df, inputs.discounts), "product_id", "left"
            )
            .groupBy("cart_id", "household_id", *named_columns(remind_at="as_of"))
            .agg(
                *named_columns(
                    fresh_net=total_cents("IF(is_line, net_price, NULL)"),
                    fresh_deposit=total_cents("IF(is_line, deposit_due, NULL)"),
                    valid_until="min(IF(is_line, NULL, expires_at))",
                )
            )
        )
        original_lines_df = Pricing(original_inputs, lookups).lines
        original_totals_df = original_lines_df.groupBy("cart_id").agg(
            *named_columns(quoted_net=total_cents("net_price"))
        )
        comparison_df = reminders_df.join(original_totals_df, "cart_id")
        amount_columns = money_columns("quoted_net", "fresh_net", "fresh_deposit")
        return files.write_table(
            comparison_df.selectExpr(
                "cart_id", "household_id", "remind_at", *amount_columns, "valid_until"
            ),
            f"{output}/reminders",
        )


def _find_abandoned_carts(inputs: Inputs) -> DataFrame:
    """Return the last cart of each session that has no billed carts."""
    flagged_carts_df = inputs.carts.join(
        with_columns(billed_carts(inputs), billed="1L"), "cart_id", "left"
    )
    sessions_df = join_sessions(
        to_single_cart_sessions(flagged_carts_df, billed_count="coalesce(billed, 0)")
    )
    abandoned_ids_df = sessions_df.where("billed_count = 0").selectExpr(
        "last_cart_id AS cart_id"
    )
    return inputs.carts.join(abandoned_ids_df, "cart_id", "left_semi")
