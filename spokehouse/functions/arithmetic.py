"""Exact decimal division that avoids double rounding, even for large operands."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(numerator: Column | str, denominator: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", numerator, F.lit(denominator))


def from_unscaled(unscaled: Column, scale: int) -> Column:
    """Convert an unscaled integer to the decimal ``unscaled * 10 ** -scale``."""
    return unscaled * F.lit(Decimal(1).scaleb(-scale))


def safe_divide(
    numerator: Column | str,
    denominator: Column | str,
    precision: int = 10,
    scale: int = 2,
) -> Column:
    """Divide and round half away from zero. Return null on division by zero or overflow.

    Decimal division already rounds its result, so rounding again can give the wrong last digit. Truncating the
    quotient to ``scale + 1`` digits before the final cast avoids this double rounding.
    """
    scaled_numerator = _to_column(numerator) * F.lit(10 ** (scale + 1)).cast("long")
    divisor = _to_column(denominator)
    unscaled = F.when(divisor != 0, integer_divide(scaled_numerator, divisor))
    return from_unscaled(unscaled, scale + 1).try_cast(f"decimal({precision},{scale})")


def percent(part: Column | str, total: Column | str, precision: int = 5) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0."""
    return safe_divide(_to_column(part) * 100, total, precision)
