"""Exact money arithmetic.

Amounts are ``decimal(18,2)`` in inputs and outputs, and integer cents in intermediate steps.
Spark's decimal division rounds to six places before a cast can round to cents. This double rounding
can be off by a cent near a half-cent boundary, whereas integer division rounds only once.

A value that overflows its type becomes null, so a single outlier cart cannot fail a batch.
"""

MONEY = "DECIMAL(18,2)"

# Discount values and rates have four decimal places and are stored as integer ten-thousandths.
RATE_SCALE = 10_000


def to_cents(amount: str) -> str:
    """Convert a decimal amount to integer cents."""
    return f"CAST(({amount}) * 100 AS BIGINT)"


def to_money(cents: str) -> str:
    """Convert integer cents to a decimal amount."""
    return f"try_cast(({cents}) * 0.01 AS {MONEY})"


def money_columns(*names: str) -> list[str]:
    """Convert columns from integer cents to decimal amounts, preserving their names."""
    return [f"{to_money(name)} AS {name}" for name in names]


def to_rate(scaled_rate: str) -> str:
    """Convert integer ten-thousandths to a decimal rate."""
    return f"CAST(({scaled_rate}) * 0.0001 AS DECIMAL(18,4))"


def total_cents(cents: str) -> str:
    """Sum the non-null cents in a group, returning 0 if there are none and null on overflow."""
    return f"IF(count({cents}) = 0, 0, try_sum({cents}))"


def grand_total(cents: str) -> str:
    """Sum the subtotals in a group, returning null if the sum or any subtotal overflowed."""
    return f"IF(count({cents}) = count(*), try_sum({cents}), NULL)"


def total_money(cents: str) -> str:
    """Aggregate with :func:`total_cents` and convert the result to a decimal amount."""
    return to_money(total_cents(cents))


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Compute ``dividend / divisor`` for a positive divisor, rounding half away from zero."""
    return f"((({dividend}) + IF(({dividend}) < 0, -1, 1) * (({divisor}) div 2)) div ({divisor}))"


def rounded_fraction(amount: str, numerator: str, denominator: str) -> str:
    """Compute ``amount * numerator / denominator``, rounding half away from zero.

    The denominator must be nonzero. Falls back to decimal arithmetic only on 64-bit overflow.
    """
    amount = f"({amount})"
    numerator = f"({numerator})"
    denominator = f"({denominator})"
    rounding_offset = (
        f"IF(({amount} < 0) = ({numerator} < 0), 1, -1) * abs({denominator} div 2)"
    )
    bigint_dividend = f"try_add(try_multiply({amount}, {numerator}), {rounding_offset})"
    decimal_dividend = (
        f"(CAST({amount} AS DECIMAL(19,0)) * {numerator} + {rounding_offset})"
    )
    return f"""coalesce(
        {bigint_dividend} div {denominator},
        try_cast(try_divide({decimal_dividend} - {decimal_dividend} % {denominator}, {denominator}) AS BIGINT))"""
