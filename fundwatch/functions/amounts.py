"""Exact decimal arithmetic and string formatting for quantities and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    substr,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import DecimalType

from fundwatch.rules import CURRENCY_PREFIX

DECIMALS = 8
PRICE_TYPE = DecimalType(18, DECIMALS)
AMOUNT_TYPE = DecimalType(24, DECIMALS)
TOTAL_TYPE = DecimalType(38, DECIMALS)


def zero_if_null(amount: Column) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, ignoring nulls and returning zero if there are no values.

    Spark reduces the scale when adding two decimals at the result's precision, so combine
    amounts before aggregating rather than after.
    """
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def sum_amounts_if(condition: Column, amount: Column) -> Column:
    """Apply ``sum_amounts`` to the rows that match the condition."""
    return sum_amounts(when(condition, amount))


def is_value_within_tolerance(
    units: Column,
    price: Column,
    booked_value: Column,
    tolerance: Column,
    divisor: int = 1,
) -> Column:
    """Check ``|booked_value - units * price| <= tolerance / divisor`` using exact arithmetic.

    Multiplying a total by a price directly keeps only six decimal places. To avoid precision loss,
    values are scaled by 10^8 and compared as integers, falling back to doubles only on overflow.
    """
    scale_factor = lit(10**DECIMALS)
    market_value = try_multiply(_to_scaled_integer(units), _to_scaled_integer(price))
    abs_diff = F.abs(
        try_subtract(
            try_multiply(_to_scaled_integer(booked_value), scale_factor), market_value
        )
    )
    exact_check = try_multiply(abs_diff, lit(divisor)) <= try_multiply(
        _to_scaled_integer(tolerance), scale_factor
    )
    approx_check = (
        F.abs(booked_value - units.cast("double") * price) * divisor <= tolerance
    )
    return coalesce(exact_check, approx_check)


def _to_scaled_integer(amount: Column) -> Column:
    return try_multiply(amount.cast(TOTAL_TYPE), lit(10**DECIMALS)).cast(
        DecimalType(38, 0)
    )


def format_decimal(amount: Column) -> Column:
    """Format a decimal in plain notation. Outside ANSI mode, ``cast`` would render zero as 0E-8."""
    return amount.try_cast("string")


def format_currency(price: Column) -> Column:
    """Format a price for reports, rounded to eight decimal places, e.g. ``R$ -1234.50000000``."""
    return concat(lit(CURRENCY_PREFIX), format_decimal(price.cast(PRICE_TYPE)))


def parse_currency(text: Column) -> Column:
    """Parse a string produced by ``format_currency`` back into a price."""
    return substr(text, lit(len(CURRENCY_PREFIX) + 1)).cast(PRICE_TYPE)
