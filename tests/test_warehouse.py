"""Tests for warehouse tables and the SQL pricing function."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from cartquote import InputError
from cartquote.cli import main
from cartquote.sources.inputs import ALL_TABLES
from cartquote.sources.schemas import QUOTE_SCHEMA
from cartquote.warehouse.statement import REQUEST_VIEWS
from cartquote.warehouse.tables import Warehouse
from tests.by_hand import compute_reference_quotes
from tests.comparison import to_row_counter
from tests.tables import NOON, Tables, generate_random_tables

PRICE_QUOTES_CALL = "price_quotes(TIMESTAMP_NTZ '2026-01-01 00:00:00')"


@pytest.fixture(scope="module")
def tables():
    return generate_random_tables(seed=21)


@pytest.fixture(scope="module")
def warehouse(spark, tables, tmp_path_factory):
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("warehouse")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse = Warehouse(session, str(folder / "it's stored"), "bookings")
    for num_buckets in (2, 5):
        warehouse.load(tables.write(folder / "in"), num_buckets)
    for table, view in REQUEST_VIEWS.items():
        session.sql(f"CREATE TEMPORARY VIEW {view} AS SELECT * FROM bookings.{table}")
    return warehouse


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reload_does_not_duplicate_rows(warehouse, tables):
    for name in ALL_TABLES:
        expected = Counter(tuple(vars(row).values()) for row in getattr(tables, name))
        assert to_row_counter(warehouse.spark.table(f"bookings.{name}")) == expected
    assert len(warehouse.unused_folders()) == 1


def test_bucketed_cart_tables_join_without_shuffle(warehouse):
    joined_df = warehouse.spark.sql(
        """SELECT cart_id, count(*) FROM bookings.carts JOIN bookings.cart_lines USING (cart_id)
        LEFT JOIN bookings.cart_codes USING (cart_id) GROUP BY cart_id"""
    )
    assert get_executed_plan(joined_df).count(
        "SortMergeJoin"
    ) == 2 and "Exchange" not in get_executed_plan(joined_df)


def test_price_quotes_matches_reference_and_runs_in_jvm(warehouse, tables):
    quotes_df = warehouse.spark.sql(
        f"SELECT {', '.join(QUOTE_SCHEMA.names)} FROM {PRICE_QUOTES_CALL}"
    )
    assert not any(
        node in get_executed_plan(quotes_df)
        for node in ("Python", "Arrow", "Cartesian", "Loop")
    )
    assert to_row_counter(quotes_df) == compute_reference_quotes(tables)


def test_price_quotes_resolves_request_views_at_call_time(spark, tmp_path):
    tables = Tables()
    camp = tables.product(100, deposit=30)
    expiring_discount = tables.discount("Fixed", -10, [camp], expires_at=NOON)
    coupon_discount = tables.discount("Percent", -0.5, [camp], codes=["HALF"])
    warehouse = Warehouse(spark.newSession(), str(tmp_path / "warehouse"), "checkout")
    warehouse.load(tables.write(tmp_path / "in"))
    sql = warehouse.spark.sql

    def create_request_view(view, columns):
        sql(f"CREATE OR REPLACE TEMPORARY VIEW request_{view} AS SELECT {columns}")

    def collect_amounts(quotes_df):
        return sorted(quotes_df.select("product_id", "amount", "priced_at").collect())

    null_columns = "NULL additional_deposit, NULL pay_in_full, NULL as_of"
    create_request_view("carts", f"1 cart_id, 7 household_id, {null_columns}")
    create_request_view(
        "lines", f"1 cart_id, 1 line_id, {camp} product_id, 3 student_id, 'extra' price"
    )
    with pytest.raises(AnalysisException, match="request_codes"):
        sql(f"SELECT * FROM {PRICE_QUOTES_CALL}")
    create_request_view("codes", "1 cart_id, 'half' code LIMIT 0")
    expected_stored = [
        (camp, Decimal(30), NOON),
        (expiring_discount, Decimal(-10), NOON),
    ]
    assert collect_amounts(warehouse.store_quotes("first", NOON)) == expected_stored

    create_request_view("codes", "1 cart_id, 'half' code")
    repriced_df = sql(
        f"SELECT * FROM {PRICE_QUOTES_CALL} JOIN request_carts USING (cart_id) WHERE NOT is_deposit"
    )
    assert collect_amounts(repriced_df) == [
        (coupon_discount, Decimal(-50), datetime(2026, 1, 1))
    ]
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        warehouse.store_quotes("first", datetime(2026, 1, 1))

    # Use a different database name to simulate a new application's empty catalog.
    copy_sql = (
        "CREATE TABLE reopened.second USING parquet AS SELECT * FROM reopened.first"
    )
    assert main(["sql", warehouse.path, copy_sql, "--database", "reopened"]) == 0
    assert collect_amounts(spark.table("reopened.second")) == expected_stored


def test_warehouse_does_not_overwrite_tables_it_does_not_own(spark, tmp_path):
    spark.sql(f"CREATE DATABASE theirs LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("theirs.carts")
    with pytest.raises(InputError, match="no inputs"):
        Warehouse(spark, str(tmp_path / "ours"), "theirs").attach()
    folder = Tables().write(tmp_path / "in")
    assert main(["load", folder, str(tmp_path / "ours"), "--database", "theirs"]) == 1
    assert spark.table("theirs.carts").count() == 3
