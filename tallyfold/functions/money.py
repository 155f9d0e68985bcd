"""Exact monetary arithmetic. Values are rounded only once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

REVENUE_TYPE = DecimalType(28, 2)

_PRICE_OVERFLOW_THRESHOLD = 99_999_999.995


def to_cents(price_col: str) -> Column:
    """Convert floating-point prices to integer cents. NaN, infinity and values that overflow decimal(10,2) become null.

    Rounding follows the decimal representation, so 1.005 gives 101 even though its binary value is slightly lower.
    Dividing two integers yields the same double as parsing the half-cent boundary, so comparing against that quotient
    is exact and avoids the string conversion that a cast to decimal performs.
    """
    abs_price = f"abs(`{price_col}`)"
    floor_cents = f"bigint({abs_price} * 100)"
    rounded_cents = (
        f"{floor_cents} + bigint({abs_price} >= ({floor_cents} * 2 + 1) / 200)"
    )
    return F.expr(
        f"CASE WHEN {abs_price} < {_PRICE_OVERFLOW_THRESHOLD} THEN ({rounded_cents}) * bigint(sign(`{price_col}`)) END"
    )


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal(10,2) price."""
    return unscaled_to_decimal(cents, 10, 2)


def unscaled_to_decimal(unscaled: Column, precision: int, scale: int) -> Column:
    """Convert an unscaled integer to decimal(precision, scale), returning null on overflow."""
    return (
        unscaled.cast(DecimalType(19, 0)) * F.lit(Decimal(1).scaleb(-scale))
    ).try_cast(DecimalType(precision, scale))


def truncated_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient of two integers or decimals truncated towards zero, or null if the divisor is 0."""
    return F.when(divisor != 0, F.call_function("div", dividend, divisor))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to the nearest integer, or null if the divisor is 0."""
    doubled_quotient = truncated_quotient(dividend * 2, divisor)
    return doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))


def rounded_ratio(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Return the ratio of two monetary amounts or counts as decimal(precision, scale), or null if the divisor is 0.

    Decimal division followed by `round` would round twice, which can be off by a cent for large divisors.
    """
    return unscaled_to_decimal(
        rounded_quotient(dividend.cast(REVENUE_TYPE) * 10**scale, divisor),
        precision,
        scale,
    )


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part.cast("double") * 100, total)
