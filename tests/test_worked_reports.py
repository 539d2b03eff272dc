"""Test each report on a small shop dataset against manually calculated results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from cartquote.queries import QUERIES
from cartquote.reports import audits
from tests.comparison import to_row_counter
from tests.tables import NOON, Tables

SHOP = Tables()
CAMP = SHOP.product(100, deposit=30)
CARE = SHOP.product(40, deposit=40)
HAT = SHOP.product(5)
SIBLING_DISCOUNT = SHOP.discount(
    "Percent", -0.1, [CAMP], attributes=[1], discount_scope="PerCamper"
)
COUPON_DISCOUNT = SHOP.discount("Fixed", -30, [CAMP, CARE], codes=["SPRING"])
PAY_IN_FULL_DISCOUNT = SHOP.discount(
    "Percent", -0.5, [CAMP], is_stackable=False, needs_pay_in_full=True
)
DAILY_DISCOUNT = SHOP.discount(
    "Fixed", -50, [CARE, CARE], once_per_day=True, account_id=4900
)
BULK_DISCOUNT = SHOP.discount("Fixed", -5, [CAMP, HAT], min_count=3)
EXPIRED_DISCOUNT = SHOP.discount("Percent", -2, [CARE], expires_at=NOON - timedelta(1))
SHOP.add(
    "discount_codes",
    discount_id=COUPON_DISCOUNT,
    code="USED",
    is_issued=True,
    is_applied=True,
)
SHOP.add(
    "discount_codes",
    discount_id=COUPON_DISCOUNT,
    code="draft",
    is_issued=False,
    is_applied=False,
)
for student, attribute in [(1, 1), (1, 2), (1, 2), (2, 2)]:
    SHOP.add("student_attributes", student_id=student, attribute_id=attribute)

LATER_TIME = NOON.replace(month=4)
DAY = NOON.date()
LATER_DAY = LATER_TIME.date()
MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
# Student 1 gets 10 off. The coupon is halved for two students, then allocated at 7.50 each.
A = SHOP.cart([(CAMP, 1), (CAMP, 2)], ["spring ", "nope"])
# The daily discount is capped at the price, so no deposit is due.
CART_B = SHOP.cart([(CARE, 1)], ["used"], as_of=NOON + timedelta(hours=1))
# The 50% pay-in-full discount applies because it saves more than the coupon.
C = SHOP.cart([(CAMP, 3)], ["SPRING"], household_id=8, pay_in_full=True)
# The daily discount has already been invoiced, so only the coupon applies.
CART_D = SHOP.cart([(CARE, 4)], ["Spring"], household_id=9, as_of=LATER_TIME)
CART_E = SHOP.cart([], [None, " ", "draft"], as_of=LATER_TIME)
INVOICES = [
    SHOP.invoice([DAILY_DISCOUNT], customer_id=9, issued_date=LATER_DAY)
    for _ in range(2)
]
SHOP.invoice([COUPON_DISCOUNT, COUPON_DISCOUNT], customer_id=7)


def test_each_anomaly_is_reported_for_the_affected_cart(spark, tmp_path):
    tables = Tables()
    cases = {
        "negative_net": ("Percent", -0.6, 100, 2, [1]),
        "surcharge": ("Exact", 120, 100, 1, [1]),
        "null_value": ("Percent", None, 100, 1, [1]),
        "empty_path_won": ("Percent", -0.1, 100, 1, [None]),
        "zero_price_sum": ("Fixed", -10, 0, 1, [1, 1]),
        "too_many_steps": ("Percent", -0.1, 100, 1, range(500)),
    }
    expected = Counter()
    for anomaly, (
        discount_type,
        value,
        price,
        listing_count,
        students,
    ) in cases.items():
        product = tables.product(price)
        tables.discount(
            discount_type, value, [product] * listing_count, discount_scope="PerCamper"
        )
        expected[tables.cart([(product, student) for student in students]), anomaly] = 1
    folder = tables.write(tmp_path)

    assert to_row_counter(audits.pricing_anomalies(spark, folder)) == expected
    duplicates_df = QUERIES["apply_discounts"](spark, folder).where(
        "amount = -60 AND path_no = 0"
    )
    assert sorted(row.copy_no for row in duplicates_df.collect()) == [1, 2]


def test_audit_reports_duplicate_codes_as_entered(spark, tmp_path):
    tables = Tables()
    tables.cart(
        [(tables.product(1), 1)],
        ["SPRING ", "Spring", "Spring", "fall", "fall", "", ""],
    )
    audits.audit_inputs(spark, tables.write(tmp_path), str(tmp_path / "out"))

    audit_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    counts_by_code = {
        json.loads(row.offending_row)["code"]: row.row_count for row in audit_rows
    }
    assert counts_by_code == {"Spring": 2, "fall": 1}
