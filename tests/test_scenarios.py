"""Test settlement and search against sequential pricing and brute-force references."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from math import inf
from random import Random

import pytest
from cartquote.scenarios.settlement import enforce_daily_limits, redeem_codes_once
from tests.by_hand import ReferencePricer, normalize_text, sum_savings, get_pricing_time
from tests.comparison import to_row_counter, create_spread_layout_session
from tests.tables import NOON, Tables

CHAIN_LENGTH = 20


def sort_carts_by_time(tables):
    return sorted(tables.carts, key=lambda cart: (get_pricing_time(cart), cart.cart_id))


def redeem_sequentially(tables) -> dict[tuple, tuple]:
    redeemed = {}
    for cart in sort_carts_by_time(tables):
        pricer = ReferencePricer(
            tables, cart, lambda offer: (offer.rule.discount_id, offer.code) in redeemed
        )
        entries_by_code = defaultdict(list)
        for entry in pricer.granted():
            if entry.offer.code:
                entries_by_code[entry.offer.rule.discount_id, entry.offer.code].append(
                    entry
                )
        redeemed |= {
            key: (cart.cart_id, sum_savings(entries))
            for key, entries in entries_by_code.items()
        }
    return redeemed


def test_code_is_redeemed_by_first_cart_granted_its_discount(
    spark, odd_tables, odd_folder, tmp_path
):
    redeemed = redeem_sequentially(odd_tables)
    result_df = redeem_codes_once(spark, odd_folder, str(tmp_path / "codes"))

    assert len(redeemed) > 10
    assert to_row_counter(result_df) == Counter(
        (*key, *redemption) for key, redemption in redeemed.items()
    )
    used_codes = {(discount_id, normalize_text(code)) for discount_id, code in redeemed}
    assert to_row_counter(spark.read.parquet(str(tmp_path / "codes"))) == Counter(
        (
            r.discount_id,
            r.code,
            r.is_issued,
            (r.discount_id, normalize_text(r.code)) in used_codes or r.is_applied,
        )
        for r in odd_tables.discount_codes
    )


@pytest.mark.parametrize("spread", [False, True])
def test_cart_falls_back_to_next_unredeemed_code(spark, tmp_path, spread):
    tables = Tables()
    camp = tables.product(100)
    for i in range(3):
        tables.discount("Fixed", i - 50, [camp], codes=[f"C{i}"], is_stackable=False)
    second_cart = tables.cart([(camp, 1)], ["C0", "C1"])
    first_cart = tables.cart([(camp, 1)], ["C0"], as_of=NOON - timedelta(hours=1))
    third_cart = tables.cart([(camp, 1)], ["C1", "C2", "unknown"])

    session = create_spread_layout_session(spark, above=3) if spread else spark
    result = redeem_codes_once(session, tables.write(tmp_path)).collect()
    assert {row.code: row.cart_id for row in result} == {
        "C0": first_cart,
        "C1": second_cart,
        "C2": third_cart,
    }


def test_daily_limit_applies_to_later_cart_in_spread_layout(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100)
    tables.discount("Percent", -0.1, [camp], once_per_day=True)
    _ = tables.cart([(camp, 1)])
    later_cart = tables.cart([(camp, 1), (camp, 2)])

    result_df = enforce_daily_limits(
        create_spread_layout_session(spark, above=1), tables.write(tmp_path)
    )
    assert to_row_counter(result_df) == {(later_cart, -10, 0): 1}


def test_daily_limits_are_enforced_across_same_day_carts(spark, odd_tables, odd_folder):
    used_keys, expected = set(), Counter()
    for cart in sort_carts_by_time(odd_tables):

        def get_limit_key(offer, cart=cart):
            holder_id = (
                offer.entity[1] if offer.entity[0] == "Student" else cart.household_id
            )
            if offer.rule.once_per_day and holder_id is not None:
                return offer.rule.discount_id, get_pricing_time(cart).date(), holder_id
            return None

        independent_savings = sum_savings(ReferencePricer(odd_tables, cart).granted())
        granted = ReferencePricer(
            odd_tables, cart, lambda offer: get_limit_key(offer) in used_keys
        ).granted()
        used_keys |= {get_limit_key(entry.offer) for entry in granted} - {None}
        if sum_savings(granted) != independent_savings:
            expected[cart.cart_id, independent_savings, sum_savings(granted)] += 1

    assert len(expected) > 10
    assert to_row_counter(enforce_daily_limits(spark, odd_folder)) == expected


def compute_stack_savings(pricer, discount_ids):
    stack = [step for step in pricer.steps if step.path == 0]
    return sum_savings(
        pricer.apply(
            s
            for discount_id in discount_ids
            for s in stack
            if s.rule.discount_id == discount_id
        )
    )


def compute_exclusive_savings(pricer):
    best_savings = defaultdict(dict)
    for step in pricer.steps:
        if step.path:
            scope, entity_id = step.entity
            best_savings[scope][entity_id] = min(
                best_savings[scope].get(entity_id, 0), sum_savings(pricer.apply([step]))
            )
    return min((sum(savings.values()) for savings in best_savings.values()), default=0)
