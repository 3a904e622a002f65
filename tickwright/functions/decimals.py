"""Exact decimal arithmetic on prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(20, 8)
AMOUNT_SUM = DecimalType(30, 8)


def _divide_half_up(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round half-up to ``scale`` decimal places, avoiding double rounding.

    Spark first rounds a quotient to its result scale, which can turn a value just below a tie into
    a tie. Subtracting the remainder prevents this but is slow, so callers use it only as a fallback.
    """
    remainder = F.try_mod(dividend, divisor * Decimal(1).scaleb(-scale - 1))
    return F.round(F.try_divide(dividend - remainder, divisor), scale)


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half-up to eight decimals, or null if ``count`` is zero."""
    # Spark's quotient has eight extra decimal places, enough for counts of up to eight digits.
    fast_quotient = F.try_divide(total.cast(AMOUNT_SUM), count)
    exact_quotient = _divide_half_up(
        total.cast(DecimalType(36, 8)), count, AMOUNT.scale
    )
    return F.when(count < 10**8, fast_quotient.cast(AMOUNT)).otherwise(
        exact_quotient.cast(AMOUNT)
    )


def exact_mean(amount_col: str) -> Column:
    """Return an aggregate for the mean of non-null amounts, rounded half-up to eight decimals."""
    return mean_amount(F.sum(amount_col), F.count(amount_col))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change to two decimals (ties away from zero); null if ``previous`` is 0."""
    basis_points = relative_change(current, previous) * 10_000
    rounded = F.rint(basis_points)
    is_safe_to_round = F.abs(basis_points - rounded) + F.abs(basis_points) * 1e-12 < 0.5
    exact_pct = _divide_half_up((current - previous) * 100, previous, 2)
    return F.when(is_safe_to_round, rounded.cast("long") / 100).otherwise(
        exact_pct.cast("double")
    )


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1`` as a double.

    Subtracts before casting to preserve precision for small changes.
    """
    return F.try_divide((current - previous).cast("double"), previous.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def format_dollars(price: Column) -> Column:
    """Format a price as ``$1,234.50`` or ``-$0.25``, rounded half-up to cents."""
    rounded = F.round(price, 2)
    return F.concat(
        F.when(rounded < 0, "-$").otherwise("$"), F.format_number(F.abs(rounded), 2)
    )
