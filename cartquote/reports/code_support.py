"""Support reports on mistyped codes and codes held concurrently by multiple households."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cartquote.functions.clock import interval_literal
from cartquote.functions.columns import with_columns, named_columns
from cartquote.functions.text import normalize_text
from cartquote.operators.eligibility import get_usable_codes, resolve_valid_codes
from cartquote.plans.scratch import materialize
from cartquote.plans.spelling import edit_distance_join
from cartquote.plans.temporal import as_of_join, with_conflicts
from cartquote.sources.inputs import Inputs, Source, read_inputs
from cartquote.streaming.sessions import join_sessions, to_single_cart_sessions


def suggest_code_corrections(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest usable code for each entered code that is not in the catalog.

    Normalized codes are compared by Levenshtein distance. ``nearest_count`` is the number of usable
    codes at the minimum ``edit_distance``, and ``suggested_code`` is the first of them in code point
    order. If none is within ``max_distance``, the count is 0 and the other two columns are null.
    ``entry_count`` is the number of times the code was entered.
    """
    inputs = read_inputs(spark, source, "cart_codes", "discount_codes")
    catalog = inputs.discount_codes.where("discount_id IS NOT NULL")
    # Spark would push an anti join below the aggregation, where a public code is still a hot key.
    unknown_codes = materialize(
        inputs.cart_codes.groupBy(*named_columns(plain_code=normalize_text("code")))
        .agg(*named_columns(entry_count="count(*)"))
        .where("plain_code != ''")
        .join(
            _distinct_normalized_codes(catalog).selectExpr("*", "true AS is_listed"),
            "plain_code",
            "left",
        )
        .where("is_listed IS NULL")
        .drop("is_listed")
    )
    usable_codes = materialize(
        _distinct_normalized_codes(get_usable_codes(catalog)).toDF("usable_code")
    )
    nearest_matches = (
        edit_distance_join(
            unknown_codes.select("plain_code"), usable_codes, max_distance
        )
        .groupBy("plain_code", "edit_distance")
        .agg(*named_columns(suggested_code="min(usable_code)", codes="count(*)"))
        .groupBy("plain_code")
        .agg(*named_columns(best="min(struct(edit_distance, suggested_code, codes))"))
    )
    return unknown_codes.join(nearest_matches, "plain_code", "left").selectExpr(
        *unknown_codes.columns,
        "best.suggested_code",
        "best.edit_distance",
        "coalesce(best.codes, 0) AS nearest_count",
    )


def concurrent_code_sittings(
    spark: SparkSession, source: Source, grace: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find sessions during which another household had the same usable code in a cart.

    A session holds each valid code in its carts from its start until ``grace`` after its end. A hold
    conflicts with other households' overlapping holds on the same code, endpoints included.
    ``first_rival_cart_id`` is the first cart of the earliest conflicting session. Conflicts are
    counted exactly without a pairwise join, so the cost of a public code scales with its hold count.
    """
    inputs = read_inputs(spark, source, "carts", "cart_codes", "discount_codes")
    code_holds = with_columns(
        _codes_by_session(inputs), held_until=f"session_end + {interval_literal(grace)}"
    )
    conflict_counts = with_conflicts(
        materialize(code_holds.drop("session_end")),
        ["plain_code"],
        owner="household_id",
        span=("session_start", "held_until"),
        label="first_cart_id",
        bin_width=timedelta(days=1) + grace,
    )
    return conflict_counts.where("rival_count > 0").selectExpr(
        "plain_code",
        "household_id",
        "session_start",
        "rival_count",
        "first_rival AS first_rival_cart_id",
    )


def _distinct_normalized_codes(codes: DataFrame) -> DataFrame:
    return codes.select(*named_columns(plain_code=normalize_text("code"))).distinct()


def _codes_by_session(inputs: Inputs) -> DataFrame:
    """Return one row per session and valid code, as-of joining carts to their household's sessions."""
    codes = resolve_valid_codes(inputs.cart_codes, inputs.discount_codes)
    entries = codes.join(inputs.carts, "cart_id").selectExpr(
        "household_id", "as_of", f"{normalize_text('code')} AS plain_code"
    )
    sessions = materialize(
        join_sessions(to_single_cart_sessions(inputs.carts)).drop("last_cart_id")
    )
    entries = materialize(entries.dropna())
    session_entries = as_of_join(
        entries, sessions, ["household_id"], "as_of", "session_start"
    )
    return session_entries.drop("as_of").distinct()
