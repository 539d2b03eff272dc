"""Tests for jobs that persist data: backfill, repricing, current quotes, reminders and ingestion."""

from __future__ import annotations

import copy
import json
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from cartquote import Inputs
from cartquote.jobs.current_quotes import CurrentQuotes
from cartquote.jobs.ingest import ingest_requests
from cartquote.jobs.reminders import abandoned_cart_reminders
from tests.by_hand import compute_reference_quotes, get_pricing_time
from tests.comparison import to_row_counter, count_written_rows
from tests.stops import SimulatedCrash, crash_at_commit
from tests.tables import NOON, Tables


def read_stored_quotes(store):
    return to_row_counter(store.quotes().drop("cart_day"))


def test_unbilled_session_gets_reminder_with_repriced_quote(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100, deposit=30)
    tables.discount("Percent", -0.2, [camp], expires_at=NOON + timedelta(1))
    unexpired_discount = tables.discount(
        "Percent", -0.1, [camp], expires_at=NOON + timedelta(30)
    )
    earlier = NOON - timedelta(minutes=30)
    voided_cart = tables.cart([], as_of=earlier)
    latest_cart = tables.cart([(camp, 1)])
    billed_cart = tables.cart([], household_id=8, as_of=earlier)
    tables.cart([(camp, 2)], household_id=8)
    tables.cart([(None, 3)], household_id=9)
    tables.add(
        "invoice_carts", invoice_id=tables.invoice([], voided_id=1), cart_id=voided_cart
    )
    tables.add(
        "invoice_carts",
        invoice_id=tables.invoice([], issued_date=None),
        cart_id=billed_cart,
    )

    reminders_df = abandoned_cart_reminders(
        spark, tables.write(tmp_path), str(tmp_path / "out")
    )

    due_at = NOON + timedelta(7)
    expires_at = NOON + timedelta(30)
    assert to_row_counter(reminders_df) == {
        (latest_cart, 7, due_at, 70, 90, 30, expires_at): 1
    }
    quotes = spark.read.parquet(str(tmp_path / "out" / "quotes")).collect()
    assert [(row.product_id, row.amount) for row in quotes] == [
        (camp, 30),
        (unexpired_discount, -10),
    ]


def test_merge_writes_rows_proportional_to_batch_size(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100)
    cart_ids = [tables.cart([(camp, 1)], household_id=i % 2000) for i in range(2100)]
    inputs = Inputs.from_folder(spark, tables.write(tmp_path / "in"))
    table = CurrentQuotes(spark, str(tmp_path / "store"))

    for op in ("<", ">="):
        table.merge(
            inputs.replace(carts=inputs.carts.where(f"cart_id {op} {cart_ids[2000]}"))
        )
    assert count_written_rows(tmp_path / "store") == 2 * 2100
    assert sorted(row.cart_id for row in table.read().collect()) == cart_ids[100:]


def test_current_quotes_merge_is_atomic_and_idempotent(
    spark, odd_tables, odd_folder, tmp_path
):
    inputs = Inputs.from_folder(spark, odd_folder)
    pay_in_full_batch, remaining_batch = (
        inputs.replace(carts=inputs.carts.where(f"pay_in_full {predicate}"))
        for predicate in ("IS TRUE", "IS NOT TRUE")
    )
    table = CurrentQuotes(spark, str(tmp_path))
    table.merge(pay_in_full_batch)
    rows_before_crash = to_row_counter(table.read())
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        table.merge(remaining_batch)
    assert to_row_counter(table.read()) == rows_before_crash

    table.merge(remaining_batch)
    table.merge(pay_in_full_batch)

    sorted_carts = sorted(
        odd_tables.carts, key=lambda cart: (get_pricing_time(cart), cart.cart_id)
    )
    latest_carts = {
        cart.household_id: cart
        for cart in sorted_carts
        if cart.household_id is not None
    }
    cart_metadata = {
        cart.cart_id: (cart.household_id, get_pricing_time(cart))
        for cart in latest_carts.values()
    }
    assert to_row_counter(table.read()) == Counter(
        (*cart_metadata[row[0]], *row)
        for row in compute_reference_quotes(odd_tables).elements()
        if row[0] in cart_metadata
    )


def test_empty_latest_cart_supersedes_older_carts(spark, tmp_path):
    tables = Tables()
    older_cart = tables.cart([(tables.product(100), 1)], as_of=NOON.replace(hour=9))
    empty_cart = tables.cart([])
    inputs = Inputs.from_folder(spark, tables.write(tmp_path / "in"))
    table = CurrentQuotes(spark, str(tmp_path / "store"))

    row_counts = []
    for cart_id in (older_cart, empty_cart, older_cart):
        table.merge(inputs.replace(carts=inputs.carts.where(f"cart_id = {cart_id}")))
        row_counts.append(table.read().count())
    assert row_counts == [1, 0, 0]


def test_ingest_preserves_values_and_quarantines_invalid_requests(spark, tmp_path):
    # All requests, including the malformed ones, are synthetic test data.
    codes = [None, "", ' É"\n\t🏕 ', "x", "x"]
    valid_request = {
        "cart_id": 1,
        "household_id": None,
        "pay_in_full": True,
        "as_of": "2025-03-09T02:30:00.000001",
        "lines": [{"line_id": 1, "product_id": None, "student_id": 2**62}],
        "codes": codes,
    }
    rejected = {
        json.dumps({"cart_id": 3}): "missing_lines",
        json.dumps({"cart_id": 4, "lines": []}): "missing_codes",
        json.dumps(valid_request)[:90]: "unreadable",
        json.dumps(valid_request | {"as_of": "soon"}): "unreadable",
        json.dumps(valid_request | {"cart_id": None}): "unreadable",
    }
    accepted = [
        json.dumps(valid_request),
        json.dumps({"cart_id": 2, "lines": [], "codes": []}),
    ]
    (tmp_path / "requests.json").write_text("\n".join([*accepted, *rejected]))

    status_df = ingest_requests(spark, str(tmp_path / "requests.json"), str(tmp_path))

    def read_output(name):
        return to_row_counter(spark.read.parquet(str(tmp_path / f"{name}.parquet")))

    as_of = datetime(2025, 3, 9, 2, 30, 0, 1)
    assert to_row_counter(status_df) == {
        (1, "accepted", None, as_of, 1, 5, 9): 1,
        (2, "accepted", None, None, 0, 0, 0): 1,
        (3, "missing_lines", None, None, None, None, None): 1,
        (4, "missing_codes", None, None, 0, None, None): 1,
        (None, "unreadable", None, None, None, None, None): 3,
    }
    assert read_output("carts") == Counter(
        [(1, None, None, True, as_of), (2, None, None, None, None)]
    )
    assert read_output("cart_lines") == Counter([(1, 1, None, 2**62)])
    assert read_output("cart_codes") == Counter((1, code) for code in codes)
    assert read_output("quarantine") == Counter(
        (reason, text) for text, reason in rejected.items()
    )
