"""Exact arithmetic on coin amounts and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    signum,
    try_divide,
    when,
)

from ledgerloom.schemas import TOTAL_TYPE, WIDE_INTEGER_TYPE

UNITS_PER_COIN = 100_000_000

# A share must be strictly greater than this percentage to count as a controlling majority.
MAJORITY_PERCENT = 51


def column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def units(amount: Column | str) -> Column:
    """Convert an amount to integer base units of 10^-8 coins, which multiply without losing decimal places."""
    return (column(amount).cast(TOTAL_TYPE) * UNITS_PER_COIN).cast(WIDE_INTEGER_TYPE)


def units_to_coins(base_units: Column | str) -> Column:
    """Convert base units to coins as `TOTAL_TYPE`; the inverse of `units`."""
    return (column(base_units).cast("decimal(26,0)") * expr("0.00000001")).cast(
        TOTAL_TYPE
    )


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of the amounts, or 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def sum_amounts(amounts: Column) -> Column:
    """Return the exact sum of an array of amounts, or null if any element is null."""
    return aggregate(
        amounts,
        lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + amount).cast(TOTAL_TYPE),
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded double, or null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def is_majority(amount: Column | str, total_amount: Column | str) -> Column:
    """Return whether an amount is strictly more than 51% of a positive total, using exact arithmetic."""
    return (column(total_amount) > 0) & (
        column(amount) * 100 > column(total_amount) * MAJORITY_PERCENT
    )


def floor_to_multiple(value: Column | str, step: Column | int) -> Column:
    """Round a value towards negative infinity to a multiple of `step`, which must be positive."""
    return column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Integer-divide by a positive divisor, rounding towards negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integer-valued decimals, rounding half-even to two places. Return null if the denominator is 0.

    Dividing first would break ties such as 0.175 by their binary representation. Instead, the ratio in
    hundredths is split into an even quotient and a remainder below 2, and only integers are compared.
    """
    divisor = F.abs(denominator)
    scaled_numerator = numerator * when(denominator < 0, -100).otherwise(100)
    remainder = pmod(scaled_numerator, divisor * 2)
    even_quotient = call_function("div", scaled_numerator - remainder, divisor)
    increment = (
        when(remainder * 2 <= divisor, 0)
        .when(remainder * 2 < divisor * 3, 1)
        .otherwise(2)
    )
    return when(denominator != 0, (even_quotient + increment) / 100)


def magnitude_bucket(amount: Column | str, resolution: int) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in the amount.

    Amounts in the same bucket have a relative difference of at most about 1/resolution, and the
    full range of totals spans no more than 120 * resolution buckets.
    """
    base_units = column(amount).cast("double") * UNITS_PER_COIN
    return floor(signum(base_units) * log1p(F.abs(base_units)) * resolution)
