"""Tests for catalog history, purging lapsed households and stored quote timestamps."""

from __future__ import annotations

from collections import Counter
from copy import deepcopy
from datetime import date, datetime, timedelta

import pytest

from cartquote import InputError
from cartquote.cli import main
from cartquote.jobs.catalog_history import CatalogHistory
from cartquote.jobs.purge import purge_lapsed_households
from cartquote.sources.inputs import DEFAULT_RUN_TIME
from tests.by_hand import compute_reference_quotes
from tests.comparison import to_row_counter
from tests.stops import SimulatedCrash, crash_at_commit
from tests.tables import NOON, Tables


def test_replay_prices_carts_with_point_in_time_catalog(
    spark, odd_tables, odd_folder, tmp_path
):
    updated_tables = deepcopy(odd_tables)
    updated_tables.products, updated_tables.discounts = (
        updated_tables.products[2:],
        updated_tables.discounts[10:],
    )
    for product in updated_tables.products[::2]:
        product.price, product.description = (
            product.price and product.price + 7,
            "Dearer",
        )
    for discount in updated_tables.discounts[::2]:
        discount.once_per_day, discount.description = (
            not discount.once_per_day,
            "Renamed",
        )
    updated_tables.discount_products += updated_tables.discount_products[::5]
    snapshots = {
        datetime.min: odd_tables,
        datetime(2025, 3, 9, 2, 30): updated_tables,
        NOON: odd_tables,
    }

    history = CatalogHistory(spark, str(tmp_path / "history"))
    expected = Counter()
    pricing_times = {
        cart.cart_id: cart.as_of or DEFAULT_RUN_TIME for cart in odd_tables.carts
    }
    for version, (valid_from, tables) in enumerate(snapshots.items(), 1):
        assert (
            history.load(tables.write(tmp_path / str(version)), valid_from) == version
        )
        for row, count in compute_reference_quotes(tables).items():
            if (
                sum(
                    snapshot_time <= pricing_times[row[0]]
                    for snapshot_time in snapshots
                )
                == version
            ):
                expected[*row, pricing_times[row[0]], version, False] = count

    assert main(["replay", odd_folder, history.path, str(tmp_path / "out")]) == 0
    assert (
        to_row_counter(spark.read.parquet(str(tmp_path / "out" / "quotes"))) == expected
    )
    assert {row[-2] for row in expected} == {1, 2, 3}


def test_history_records_only_changes_and_rejects_rewrites(spark, tmp_path):
    tables = Tables()
    unchanged_id, repriced_id, relisted_id = (
        tables.product(price) for price in (10, 20, 30)
    )
    first_snapshot = tables.write(tmp_path / "first")
    tables.products.pop()
    tables.products[1].price += 5
    second_snapshot = tables.write(tmp_path / "second")
    next_day = NOON + timedelta(days=1)
    history = CatalogHistory(spark, str(tmp_path / "history"))

    assert main(["snapshot", first_snapshot, history.path]) == 0
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        history.load(second_snapshot, NOON)
    loads = [
        (second_snapshot, NOON),
        (first_snapshot, next_day),
        (second_snapshot, NOON),
    ]
    assert [history.load(*load) for load in loads] == [2, 3, 2]
    with pytest.raises(InputError, match="products"):
        history.load(first_snapshot, NOON)
    history_df = history.table("products").select(
        "product_id", "price", "valid_from", "valid_to"
    )
    assert sorted(map(tuple, map(dict.values, history_df.toArrow().to_pylist()))) == [
        (unchanged_id, 10, datetime.min, None),
        (repriced_id, 20, datetime.min, NOON),
        (repriced_id, 20, next_day, None),
        (repriced_id, 25, NOON, next_day),
        (relisted_id, 30, datetime.min, NOON),
        (relisted_id, 30, next_day, None),
    ]


def test_purge_removes_only_lapsed_households_and_is_idempotent(spark, tmp_path):
    tables = Tables()
    before_cutoff = datetime(2024, 12, 31, 23, 59)
    lapsed_cart = tables.cart(
        [(1, 50), (1, 51), (1, None)], ["CODE"], household_id=1, as_of=before_cutoff
    )
    retained_carts = [
        tables.cart([], household_id=household, as_of=before_cutoff)
        for household in (None, 2, 3, 4, 50)
    ]
    retained_carts += [tables.cart([(1, 51)], household_id=2, as_of=None)]
    retained_carts += [tables.cart([], household_id=50, as_of=datetime(2025, 1, 1))]
    tables.invoice([], customer_id=3, issued_date=None)
    tables.invoice([], customer_id=4, voided_id=1)
    invoice_parties = [
        (1, 1, "household "),
        (9, 50, "STUDENT"),
        (9, 50, "Household"),
        (9, 1, "Student"),
    ]
    for customer, person, person_type in invoice_parties:
        party_fields = {
            "customer_id": customer,
            "person_id": person,
            "person_type": person_type,
        }
        invoice_id = tables.invoice(
            [], issued_date=before_cutoff.date(), **party_fields
        )
        tables.add(
            "invoice_carts",
            invoice_id=invoice_id,
            cart_id={1: lapsed_cart}.get(customer),
        )
    for student in (50, 50, 51, 52, None):
        tables.add("student_attributes", student_id=student, attribute_id=1)
    purged_folder = str(tmp_path / "first")
    cutoff = date(2025, 1, 1)

    assert (
        main(
            [
                "purge",
                tables.write(tmp_path / "in"),
                purged_folder,
                "--cutoff",
                str(cutoff),
            ]
        )
        == 0
    )

    def read_column(table, column):
        df = spark.read.parquet(f"{purged_folder}/{table}.parquet")
        return [row[column] for row in df.orderBy(df.columns[0]).collect()]

    assert (
        read_column("carts", "cart_id") == retained_carts
        and read_column("cart_codes", "code") == []
    )
    assert read_column("student_attributes", "student_id") == [None, 51, 52]
    assert read_column("invoices", "customer_id") == [3, 4, None, 9, 9, 9]
    assert read_column("invoices", "person_id") == [None, None, None, None, 50, 1]
    rerun_summary = purge_lapsed_households(
        spark, purged_folder, cutoff=cutoff
    ).collect()
    assert len(rerun_summary) == 7 and {row[2:] for row in rerun_summary} == {(0, 0)}
