"""Schema definitions for the input tables and the quote output."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = COUNT = CENTS = LongType()
RANK = IntegerType()
FLAG = BooleanType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRICING_SCHEMAS: dict[str, StructType] = {
    "carts": schema_of(
        cart_id=ID,
        household_id=ID,
        additional_deposit=FLAG,
        pay_in_full=FLAG,
        as_of=TIME,
    ),
    "cart_lines": schema_of(cart_id=ID, line_id=ID, product_id=ID, student_id=ID),
    "cart_codes": schema_of(cart_id=ID, code=TEXT),
    "products": schema_of(
        product_id=ID,
        description=TEXT,
        price=AMOUNT,
        account_id=ID,
        deposit=AMOUNT,
        deposit_account_id=ID,
    ),
    "discounts": schema_of(
        discount_id=ID,
        description=TEXT,
        product_type=TEXT,
        kind=TEXT,
        discount_value=DecimalType(18, 4),
        discount_scope=TEXT,
        min_count=IntegerType(),
        discount_order=IntegerType(),
        account_id=ID,
        expires_at=TIME,
        is_active=FLAG,
        is_stackable=FLAG,
        needs_code=FLAG,
        needs_pay_in_full=FLAG,
        once_per_day=FLAG,
    ),
    "discount_products": schema_of(discount_id=ID, product_id=ID),
    "discount_attributes": schema_of(discount_id=ID, attribute_id=ID),
    "student_attributes": schema_of(student_id=ID, attribute_id=ID),
    "discount_codes": schema_of(
        discount_id=ID, code=TEXT, is_issued=FLAG, is_applied=FLAG
    ),
    "invoices": schema_of(
        invoice_id=ID,
        customer_id=ID,
        person_id=ID,
        person_type=TEXT,
        issued_date=DAY,
        voided_id=ID,
    ),
    "invoice_items": schema_of(invoice_id=ID, product_id=ID),
}

INPUT_SCHEMAS = PRICING_SCHEMAS | {
    "invoice_carts": schema_of(invoice_id=ID, cart_id=ID),
    "discount_trials": schema_of(cart_id=ID, discount_id=ID, is_withheld=FLAG),
}

QUOTE_SCHEMA = schema_of(
    cart_id=ID,
    product_id=ID,
    product_desc=TEXT,
    waiver_code=TEXT,
    amount=AMOUNT,
    is_deposit=FLAG,
    account_id=ID,
    student_id=ID,
)

# Storage schema for quotes. Adds a flag for rows whose amount is invalid due to overflow.
CHECKED_QUOTE_SCHEMA = StructType([*QUOTE_SCHEMA, *schema_of(is_overflow=FLAG)])
