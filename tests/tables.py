"""Builders for small input tables. All IDs, names and coupon codes are synthetic test data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from cartquote.sources.schemas import INPUT_SCHEMAS

NOON = datetime(2025, 3, 10, 12)


class Tables:
    """Test data builder that stores each table's rows in an attribute named after the table."""

    def __init__(self) -> None:
        self._ids = iter(range(1000, 10**9))
        for name in INPUT_SCHEMAS:
            setattr(self, name, [])

    def add(self, table: str, **values) -> SimpleNamespace:
        """Add a row; unspecified columns default to null."""
        row = dict.fromkeys(INPUT_SCHEMAS[table].names)
        for name, value in values.items():
            is_decimal = isinstance(INPUT_SCHEMAS[table][name].dataType, DecimalType)
            row[name] = (
                Decimal(str(value)) if is_decimal and value is not None else value
            )
        getattr(self, table).append(SimpleNamespace(**row))
        return getattr(self, table)[-1]

    def product(self, price, **values) -> int:
        values = {"account_id": 4000} | values
        return self.add(
            "products", product_id=next(self._ids), price=price, **values
        ).product_id

    def discount(self, kind, value, covers, codes=(), attributes=(), **values) -> int:
        """Add a discount, by default active, stackable, per household and with ``min_count=1``."""
        discount_id = next(self._ids)
        defaults = {
            "product_type": "Discount",
            "discount_scope": "PerFamily",
            "min_count": 1,
            "discount_order": discount_id,
            "is_active": True,
            "is_stackable": True,
            "needs_code": bool(codes),
        }
        terms = defaults | values
        self.add(
            "discounts",
            discount_id=discount_id,
            kind=kind,
            discount_value=value,
            **terms,
        )
        for product_id in covers:
            self.add(
                "discount_products", discount_id=discount_id, product_id=product_id
            )
        for attribute_id in attributes:
            self.add(
                "discount_attributes",
                discount_id=discount_id,
                attribute_id=attribute_id,
            )
        for code in codes:
            code_status = {"is_issued": True, "is_applied": False}
            self.add(
                "discount_codes", discount_id=discount_id, code=code, **code_status
            )
        return discount_id

    def cart(self, lines, codes=(), **values) -> int:
        """Add a cart with lines given as ``(product_id, student_id)`` pairs."""
        cart_id = next(self._ids)
        self.add(
            "carts", cart_id=cart_id, **({"household_id": 7, "as_of": NOON} | values)
        )
        for line_number, (product_id, student_id) in enumerate(lines, start=1):
            booking = {"product_id": product_id, "student_id": student_id}
            self.add("cart_lines", cart_id=cart_id, line_id=2 * line_number, **booking)
        for code in codes:
            self.add("cart_codes", cart_id=cart_id, code=code)
        return cart_id

    def invoice(self, items, **values) -> int:
        invoice_id = next(self._ids)
        self.add(
            "invoices", invoice_id=invoice_id, **({"issued_date": NOON.date()} | values)
        )
        for product_id in items:
            self.add("invoice_items", invoice_id=invoice_id, product_id=product_id)
        return invoice_id

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet and return the folder path for use as an input source."""
        for name in INPUT_SCHEMAS:
            write_rows(name, getattr(self, name), folder / f"{name}.parquet")
        return str(folder)


def write_rows(table: str, rows: list[SimpleNamespace], path: Path) -> None:
    """Write rows of an input table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(INPUT_SCHEMAS[table])
    pq.write_table(pa.Table.from_pylist([vars(row) for row in rows], schema), path)


_VALUES_BY_KIND = {
    "Fixed": [-30, -0.04, -24.995, -100, 12, None],
    "fixedpersession ": [-50, -70.01, None],
    "PERCENT": [-0.1, -0.0725, -0.55, -10, 0.2, None],
    "TotalPercent": [-0.05, -0.015, -0.4],
    "Exact": [9, 79.005, None],
    "Points": [-20],
    None: [-20],
}
_CODES = ["SPRING", "Été-5", "pals", "K-1", "K-2", "K-3"]
_INVALID_CODES = [None, "", "  ", " pals", "pals\t", "ete-5", "nope"]


def generate_random_tables(seed: int, num_carts: int = 400) -> Tables:
    """Generate tables that frequently exercise every rule and every kind of dirty data."""
    rng = random.Random(seed)
    tables = Tables()
    products = _add_random_products(tables, rng)
    discounts = [_add_random_discount(tables, rng, products) for _ in range(60)]
    households = [None, 0, *range(1, 15)]
    # 2025-03-09 covers the DST gap in New York, when clocks skip from 02:00 to 03:00.
    days = [
        datetime(*day)
        for day in ((2024, 12, 31), (2025, 3, 9), (2025, 3, 10), (2025, 8, 2))
    ]

    def get_student_ids(household):
        return [None, *(3 * (household or 0) + n for n in (0, 0, 1, 1, 2))]

    for _ in range(60):
        student_fields = {"student_id": rng.choice([None, *range(45)])}
        tables.add(
            "student_attributes",
            attribute_id=rng.choice([None, 1, 2, 3]),
            **student_fields,
        )
    for _ in range(num_carts):
        household = rng.choice(households)
        as_of = rng.choice(days) + timedelta(
            minutes=rng.choice([0, 720, *range(90, 240, 10)])
        )
        num_lines = rng.choice([0, 1, 1, 2, 2, 3, 4, 6, 14])
        entered_codes = rng.choices(
            _CODES * 3 + _INVALID_CODES, k=rng.choice([0, 0, 1, 2, 5])
        )
        tables.cart(
            [
                (rng.choice(products), rng.choice(get_student_ids(household)))
                for _ in range(num_lines)
            ],
            [
                code and rng.choice([code, code.upper(), code + " "])
                for code in entered_codes
            ],
            household_id=household,
            as_of=rng.choice([as_of] * 20 + [None, as_of + timedelta(microseconds=1)]),
            pay_in_full=rng.choice([True, False, None]),
            additional_deposit=rng.choice([True, False, None]),
        )
    for _ in range(90):
        household = rng.choice(households)
        tables.invoice(
            rng.choices([None, *products, *discounts], k=rng.choice([0, 5, 20])),
            customer_id=rng.choice([household, None]),
            person_id=rng.choice([household, *get_student_ids(household)]),
            person_type=rng.choice(
                ["Student", "student ", "HOUSEHOLD", "Customer", None]
            ),
            issued_date=rng.choice([None, *(day.date() for day in days)]),
            voided_id=rng.choice([None, None, None, 1]),
        )
    tables.add("cart_lines", cart_id=1, line_id=1, product_id=products[0], student_id=1)
    tables.add("cart_codes", cart_id=1, code=_CODES[0])
    tables.add("invoice_items", product_id=discounts[0])
    tables.add("discount_products", product_id=products[0])
    tables.add("discount_products", discount_id=2, product_id=products[0])
    cart_ids = [1, *(cart.cart_id for cart in tables.carts)]
    for invoice_id in [1, *(invoice.invoice_id for invoice in tables.invoices)]:
        tables.add(
            "invoice_carts",
            invoice_id=invoice_id,
            cart_id=rng.choice([None, *cart_ids]),
        )
    for cart_id in cart_ids:
        trial_discount_id = rng.choice([None, 2, discounts[0], *discounts[1:3] * 5])
        trial = {
            "discount_id": trial_discount_id,
            "is_withheld": rng.choice([None, *[True, False] * 5]),
        }
        for _ in range(rng.choice([1, 1, 2])):
            tables.add("discount_trials", cart_id=cart_id, **trial)
    return tables


def _add_random_products(tables: Tables, rng: random.Random) -> list[int | None]:
    prices = [
        100,
        100,
        200,
        33.33,
        19.99,
        5,
        0.03,
        0,
        0,
        -29,
        29,
        None,
        392,
        52,
        75.5,
        640,
    ]
    product_ids = [
        tables.product(
            price,
            description=rng.choice([None, "", 'Camp "A"\n🏕 ']),
            account_id=rng.choice([4000, 4001, None]),
            deposit=rng.choice([None, 0, 30, 150]),
            deposit_account_id=rng.choice([None, 2100]),
        )
        for price in prices
    ]
    return [*product_ids, 3, None]


def _add_random_discount(
    tables: Tables, rng: random.Random, products: list[int | None]
) -> int:
    kind = rng.choices(list(_VALUES_BY_KIND), weights=[6, 3, 5, 2, 2, 1, 1])[0]
    codes = rng.choices(_CODES, k=rng.choice([0, 0, 3]))
    discount_id = tables.discount(
        kind,
        rng.choice(_VALUES_BY_KIND[kind]),
        covers=rng.choices(products, k=rng.choice([0, 1, 2, 2, 3, 4]) + 2 * len(codes)),
        codes=[rng.choice([code, code.lower()]) for code in codes],
        attributes=rng.choices([None, 1, 2], k=rng.choice([0, 0, 0, 0, 1, 2])),
        description=rng.choice([None, "Offer "]),
        product_type=rng.choice(["Discount", "discount "] * 10 + ["Fee", None]),
        discount_scope=rng.choice(
            ["PerCamper", "PERFAMILY "] * 3 + [" PerCamper", None]
        ),
        min_count=rng.choice([1] * 12 + [2, 2, 2, 2, 3, 3, 0, None]),
        discount_order=rng.choice([None, 1, 2, 2, 3]),
        account_id=rng.choice([None, 4900]),
        expires_at=rng.choice([None, None, None, NOON, NOON - timedelta(days=20)]),
        is_active=rng.choice([True] * 20 + [False, None]),
        is_stackable=rng.choice([True, True, True, True, False, None]),
        needs_code=rng.choice([bool(codes)] * 20 + [None]),
        needs_pay_in_full=rng.choice([True, False, False, False, None]),
        once_per_day=rng.choice([True, False, None]),
    )
    tables.add(
        "discount_codes",
        discount_id=rng.choice([discount_id, discount_id, None]),
        code=rng.choice(_CODES + _INVALID_CODES[:4]),
        is_issued=rng.choice([True, False, None]),
        is_applied=rng.choice([True, None]),
    )
    return discount_id
