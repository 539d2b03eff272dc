"""Tests that check money and time expressions against exact arithmetic."""

from __future__ import annotations

import random
from datetime import datetime
from fractions import Fraction
from itertools import product

from cartquote.functions.clock import slot_start, time_literal
from cartquote.functions.money import rounded_fraction, rounded_quotient


def round_to_int64(value: Fraction) -> int | None:
    rounded = int(value + Fraction(1 if value > 0 else -1, 2))
    return rounded if -(2**63) <= rounded < 2**63 else None


def test_fractions_round_half_away_from_zero_at_all_magnitudes(spark):
    rng = random.Random(0)

    def generate_operand():
        return rng.choice([-1, 1]) * rng.randrange(1, 10 ** rng.randint(1, 18))

    cases = list(product(range(-5, 6), (-3, 0, 1), (-4, -3, 1, 2)))
    cases += [
        (generate_operand(), generate_operand(), generate_operand())
        for _ in range(3000)
    ]
    result_df = spark.createDataFrame(cases, "a BIGINT, b BIGINT, d BIGINT").selectExpr(
        "*", rounded_fraction("a", "b", "d"), rounded_quotient("a", "abs(d)")
    )
    for a, b, d, fraction, quotient in result_df.collect():
        assert fraction == round_to_int64(Fraction(a * b, d))
        assert quotient == round_to_int64(Fraction(a, abs(d)))


def test_slot_start_ignores_session_time_zone_dst_gap(spark):
    timestamp = time_literal(datetime(2025, 3, 9, 2, 59, 59, 999_999))
    slots = (
        spark.range(1)
        .selectExpr(slot_start(timestamp, 60), slot_start(timestamp, 30))
        .first()
    )
    assert tuple(slots) == (datetime(2025, 3, 9, 2), datetime(2025, 3, 9, 2, 30))
