"""Simulate sequential pricing, where a limited discount used by one cart is unavailable to later carts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.columns import with_columns, named_columns, union_all
from cartquote.functions.money import money_columns, total_cents
from cartquote.functions.text import normalize_text
from cartquote.operators import eligibility
from cartquote.plans.joins import attach, make_key_filter, build_lookup_table
from cartquote.plans.layouts import Layout
from cartquote.plans.pricing import DiscountPipeline, Pricing, filter_inputs_by_cart
from cartquote.plans.scratch import materialize, scratch_path, scratch_scope
from cartquote.sources.inputs import Inputs, Source, read_inputs
from cartquote.sources.stores import BatchLog, latest_rows

# Identifies a cart's request for one claim. A null claim represents all of its other discounts.
_CLAIM_REQUEST_COLUMNS = ("cart_id", "as_of", "claim")

_CODE_CLAIM = "IF(code != '', struct(discount_id, code), NULL)"

_HOLDER = "IF(entity_type = 'Student', entity_id, household_id)"
_DAILY_CLAIM = f"""IF(once_per_day AND {_HOLDER} IS NOT NULL,
    struct(discount_id, cart_day, {_HOLDER} AS holder_id), NULL)"""


@dataclass(frozen=True)
class Settlement:
    """The granted ``amount`` per cart and claim, with a null claim for all other discounts."""

    independent: DataFrame
    settled: DataFrame


def redeem_codes_once(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign each code to the first cart granted its discount and return the carts and amounts.

    A copy of ``discount_codes`` with these codes marked as applied is written to the new directory
    ``output``, which defaults to a scratch directory. Codes entered but not granted remain available.
    """
    inputs = read_inputs(spark, source)
    codes = inputs.discount_codes
    inputs_with_codes = filter_inputs_by_cart(
        inputs, eligibility.resolve_valid_codes(inputs.cart_codes, codes)
    )
    redemptions = (
        settle_in_order(inputs_with_codes, _CODE_CLAIM)
        .settled.where("claim IS NOT NULL")
        .selectExpr("claim.*", "cart_id", *money_columns("amount"))
    )
    joined_codes = with_columns(codes, plain_code=normalize_text("code")).join(
        redemptions.selectExpr(
            "discount_id", f"{normalize_text('code')} AS plain_code", "cart_id"
        ),
        ["discount_id", "plain_code"],
        "left",
    )
    updated_codes = with_columns(
        joined_codes, is_applied="cart_id IS NOT NULL OR is_applied"
    ).select(codes.columns)
    updated_codes.write.parquet(output or scratch_path(spark, "discount_codes"))
    return redemptions


def enforce_daily_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Return carts whose discount total changes when earlier carts consume once-per-day discounts."""
    inputs = read_inputs(spark, source)
    settlement = settle_in_order(
        filter_inputs_by_cart(inputs, _find_carts_sharing_daily_limit(inputs)),
        _DAILY_CLAIM,
    )
    amounts = union_all(
        [
            settlement.independent.selectExpr("cart_id", "amount AS independent"),
            settlement.settled.selectExpr("cart_id", "amount AS settled"),
        ]
    )
    return (
        amounts.groupBy("cart_id")
        .agg(
            *named_columns(
                independent_discount=total_cents("independent"),
                settled_discount=total_cents("settled"),
            )
        )
        .where("independent_discount != settled_discount")
        .selectExpr(
            "cart_id", *money_columns("independent_discount", "settled_discount")
        )
    )


def settle_in_order(inputs: Inputs, claim_expr: str) -> Settlement:
    """Price carts in timestamp and ID order so that each claim is granted only once.

    ``claim_expr`` identifies the resource an offer would consume, or evaluates to null. All carts
    are first priced as if every claim were available. Each iteration then closes a claim to carts
    after the first one granted it, and reprices only carts with a request that closed or reopened.
    A cart depends only on earlier carts, so this converges to the sequential result, in as many
    iterations as the longest chain of carts displacing one another to a different offer. Each
    iteration writes only the carts it prices.
    """
    batches = [
        (
            materialize(with_columns(batch.contending_offers, claim=claim_expr)),
            batch.layout,
        )
        for batch in Pricing(inputs).batches
    ]
    requests = union_all(
        offers.select(*_CLAIM_REQUEST_COLUMNS) for offers, _ in batches
    )
    first_pass = _evaluate_claim_requests(
        with_columns(requests, is_closed="false", is_won="false"),
        batches,
        claim_expr,
        0,
    )
    path = scratch_path(inputs.spark, "claims")
    log = BatchLog(
        inputs.spark,
        path,
        first_pass.schema,
        "cart_id",
        latest_rows(*_CLAIM_REQUEST_COLUMNS),
    )
    independent = priced_requests = log.append(0, first_pass)
    for version in count(1):
        with scratch_scope():
            changed_requests = materialize(_find_changed_requests(log, priced_requests))
            if changed_requests.isEmpty():
                return Settlement(
                    independent.where("is_won"), log.read().where("is_won")
                )
            filter_changed_carts = make_key_filter(changed_requests, "cart_id")
            requests = attach(
                log.read(filter_changed_carts), changed_requests, ["cart_id", "claim"]
            )
            requests = materialize(
                with_columns(requests, is_closed="coalesce(closes, is_closed)")
            )
            closed_requests = requests.where("is_closed")
            available_batches = [
                (
                    filter_changed_carts(offers).join(
                        closed_requests, ["cart_id", "claim"], "left_anti"
                    ),
                    layout,
                )
                for offers, layout in batches
            ]
            priced_requests = log.append(
                version,
                _evaluate_claim_requests(
                    requests, available_batches, claim_expr, version
                ),
            )


def _evaluate_claim_requests(
    requests: DataFrame,
    batches: list[tuple[DataFrame, Layout]],
    claim_expr: str,
    version: int,
) -> DataFrame:
    """Price the offers and flag requests that are granted (``is_won``) or changed outcome (``is_news``)."""
    granted_dfs = (
        DiscountPipeline.rerun(
            layout.gather(offers), layout, keep=["once_per_day"]
        ).granted.selectExpr(
            "cart_id", "as_of", f"{claim_expr} AS claim", "amount", "true AS wins"
        )
        for offers, layout in batches
    )
    return (
        union_all(
            [
                requests.select(*_CLAIM_REQUEST_COLUMNS, "is_closed", "is_won"),
                *granted_dfs,
            ]
        )
        .groupBy(*_CLAIM_REQUEST_COLUMNS)
        .agg(
            *named_columns(
                version=str(version),
                is_closed="any(is_closed)",
                is_won="count(wins) > 0",
                is_news="any(is_won) != (count(wins) > 0)",
                amount=total_cents("amount"),
            )
        )
    )


def _find_changed_requests(log: BatchLog, priced_requests: DataFrame) -> DataFrame:
    """Find the requests to close or reopen for claims that were just granted or revoked."""
    changed_outcomes = priced_requests.where("is_news AND claim IS NOT NULL")
    changed_claims = build_lookup_table(changed_outcomes, ["claim"], carts="count(*)")
    requests = log.read(lambda df: df.join(changed_claims, "claim", "left_semi"))
    sort_key = "struct(as_of, cart_id)"
    first_grants = build_lookup_table(
        requests.where("is_won"), ["claim"], first_turn=f"min({sort_key})"
    )
    return (
        with_columns(
            requests.join(first_grants, "claim", "left"),
            closes=f"({sort_key} > first_turn) IS TRUE",
        )
        .where("closes != is_closed")
        .select("cart_id", "claim", "closes")
    )


def _find_carts_sharing_daily_limit(inputs: Inputs) -> DataFrame:
    """Find carts that qualify for the same once-per-day discount, day and holder as another cart."""
    daily_limit_inputs = inputs.replace(
        discounts=inputs.discounts.where("once_per_day")
    )
    candidates = eligibility.filter_candidates(
        Pricing(daily_limit_inputs).each(lambda batch: batch.offers)
    )
    requests = materialize(
        candidates.where("is_lead")
        .selectExpr("cart_id", f"{_DAILY_CLAIM} AS claim")
        .dropna()
    )
    claims = build_lookup_table(
        requests, ["claim"], is_shared="min(cart_id) != max(cart_id)"
    )
    return requests.join(claims.where("is_shared"), "claim", "left_semi")
