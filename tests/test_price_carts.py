"""End-to-end tests for the pricing job: invariants, output files and carts of any size."""

from __future__ import annotations

import copy
import random

import pyarrow.parquet as pq
import pytest
from cartquote.queries import QUERIES
from tests.comparison import (
    assert_tables_equal,
    to_row_counter,
    submit_concurrently,
    create_spread_layout_session,
)
from tests.tables import Tables


def test_large_cart_applies_only_first_999_discount_steps(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100)
    for _ in range(3):
        tables.discount("Percent", -0.1, [camp], discount_scope="PerCamper")
    tables.cart([(camp, student) for student in range(1, 10_001)])

    ledger_df = QUERIES["apply_discounts"](spark, tables.write(tmp_path))
    assert to_row_counter(ledger_df.select("student_id", "amount")) == {
        (n, -10): 1 for n in range(1, 1000)
    }


SPREAD_QUERIES = [
    "cap_session_lines",
    "apply_discounts",
    "keep_best_line",
    "pricing_anomalies",
]


@pytest.fixture(scope="module")
def mixed_layout_results(spark, odd_folder):
    session = create_spread_layout_session(spark, above=3)
    return submit_concurrently(
        lambda name: QUERIES[name](session, odd_folder).toArrow(), SPREAD_QUERIES
    )


@pytest.mark.parametrize("name", SPREAD_QUERIES)
def test_distributed_layout_for_large_carts_preserves_results(
    name, mixed_layout_results, odd_expected
):
    assert_tables_equal(mixed_layout_results[name].result(), odd_expected[name])
