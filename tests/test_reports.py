"""Tests for reports that have no SQL equivalent, and for report output files."""

from __future__ import annotations

import csv
import json
import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from cartquote.reports import audits, bundles, households
from tests.comparison import to_row_counter
from tests.tables import Tables


def test_linked_households_finds_chain_and_hub_components(spark, tmp_path):
    household_ids = list(range(1, 400))
    random.Random(0).shuffle(household_ids)
    chain = household_ids[:200]
    hub = household_ids[200:350]
    isolated = household_ids[350:]
    tables = Tables()
    for student, pair in enumerate(pairwise(chain), start=1):
        for household in pair:
            tables.cart([(None, student), (None, student)], household_id=household)
    for household in hub:
        tables.cart([(None, 0)], household_id=household)
    for household in isolated:
        tables.cart([(None, None)] * (household % 2), household_id=household)
    tables.cart([(None, 0), (None, 1)], household_id=None)

    components = [chain, hub, *([household] for household in isolated)]
    assert to_row_counter(
        households.linked_households(spark, tables.write(tmp_path))
    ) == Counter(
        (household, min(component), len(component))
        for component in components
        for household in component
    )


def test_bundles_match_brute_force_subset_counts(spark, odd_tables, odd_folder):
    baskets = defaultdict(set)
    for line in odd_tables.cart_lines:
        if line.product_id is not None:
            baskets[line.cart_id].add(line.product_id)
    subset_counts = Counter(
        ",".join(map(str, subset))
        for basket in baskets.values()
        for size in (2, 3, 4)
        for subset in combinations(sorted(basket), size)
    )

    actual = bundles.frequent_product_bundles(spark, odd_folder, min_carts=6).collect()
    assert {row.bundle_size for row in actual} == {2, 3, 4}
    assert {row.bundle: row.cart_count for row in actual} == {
        bundle: cart_count
        for bundle, cart_count in subset_counts.items()
        if cart_count >= 6
    }


def test_input_audit_output_matches_summary_counts(spark, odd_folder, tmp_path):
    output = str(tmp_path / "offenders")
    summary = audits.audit_inputs(spark, odd_folder, output).collect()

    violations = spark.read.parquet(output).collect()
    for check in summary:
        written_count = sum(
            row.row_count for row in violations if row.check_name == check.check_name
        )
        assert written_count == check.rows_failed > 0
    (orphan_row,) = [
        row.offending_row for row in violations if row.check_name == "code_no_cart"
    ]
    assert json.loads(orphan_row) == {"cart_id": 1, "code": "SPRING"}
