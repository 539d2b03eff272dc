"""Registry of the queries that need only a source, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartquote.jobs import purge, reminders
from cartquote.models import conversion, forecast, recommend, trials
from cartquote.reports import (
    audits,
    bundles,
    code_support,
    codes,
    households,
    tracing,
)
from cartquote.scenarios import settlement
from cartquote.stages import carts, eligibility, steps
from cartquote.warehouse import tables

_FUNCTIONS = (
    reminders.abandoned_cart_reminders,
    purge.purge_lapsed_households,
    tables.sql_quote_warehouse,
    carts.load_inputs,
    carts.normalize_carts,
    carts.price_lines,
    carts.cart_totals,
    eligibility.active_discounts,
    eligibility.match_products,
    eligibility.resolve_scope,
    eligibility.filter_attributes,
    eligibility.valid_codes,
    eligibility.auto_candidates,
    eligibility.code_candidates,
    eligibility.candidate_lines,
    eligibility.exclude_redeemed,
    eligibility.prune_kind_conflicts,
    eligibility.cap_session_lines,
    steps.derive_terms,
    steps.assign_paths,
    steps.split_household_codes,
    steps.sequence_steps,
    steps.proration_gate,
    steps.prorate_fixed,
    steps.settle_remainder,
    steps.apply_discounts,
    steps.keep_best_line,
    audits.audit_inputs,
    audits.audit_discount_rules,
    audits.pricing_anomalies,
    tracing.match_invoices_to_carts,
    codes.code_entry_outcomes,
    codes.outstanding_code_liability,
    codes.shared_code_exposure,
    code_support.concurrent_code_sittings,
    code_support.suggest_code_corrections,
    households.lost_discounts,
    households.linked_households,
    bundles.frequent_product_bundles,
    settlement.redeem_codes_once,
    settlement.enforce_daily_limits,
    conversion.predict_cart_conversion,
    recommend.recommend_products,
    forecast.forecast_daily_savings,
    trials.measure_trial_uplift,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _FUNCTIONS
}
