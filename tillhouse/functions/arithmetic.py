"""Exact money arithmetic and null-safe ratios."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(24,2)"

Operand = Column | str


def _to_column(value: Operand) -> Column:
    return F.col(value) if isinstance(value, str) else value


def money(amount: Operand) -> Column:
    """Cast an amount to two decimal places, rounding half away from zero."""
    return _to_column(amount).cast(MONEY)


def total(amount: Operand) -> Column:
    """Sum an amount, returning null if there are no non-null values."""
    return money(F.sum(amount))


def sum_or_zero(amount: Operand) -> Column:
    return money(F.coalesce(F.sum(amount), F.lit(0)))


def hundredths(amount: Column) -> Column:
    """Convert a decimal with scale 2 and precision up to 14 to integer cents or basis points.

    At this precision the floating-point error is far below 0.005, so the result is exact.
    """
    return F.floor(amount.cast("double") * 100 + 0.5)


def from_hundredths(value: Column, decimal_type: str) -> Column:
    """Convert integer hundredths to ``decimal_type``. The inverse of :func:`hundredths`."""
    return (value.cast("decimal(14,0)") * Decimal("0.01")).cast(decimal_type)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero."""
    return F.call_function("div", dividend, divisor)


def percent_of(amount: Column, percentage: Column) -> Column:
    """Return ``percentage`` percent of ``amount``, multiplying to avoid inexact division."""
    return amount * percentage * F.lit(Decimal("0.01"))


def rounded_ratio(numerator: Operand, denominator: Operand, places: int = 2) -> Column:
    """Return the exact quotient rounded half away from zero, or null if the divisor is zero.

    Spark rounds a decimal quotient to six places, so rounding it again can be off by one in the
    last place. Truncating to ``places + 1`` decimal places avoids this double rounding.
    """
    scale_factor = 10 ** (places + 1)
    dividend = _to_column(numerator).cast("decimal(28,4)") * scale_factor
    divisor = _to_column(denominator).cast("decimal(28,4)")
    truncated = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    return (truncated / scale_factor).cast(f"decimal(24,{places})")


def rounded_percent(part: Operand, whole: Operand) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimal places."""
    return rounded_ratio(_to_column(part) * 100, whole)


def rounded_mean(value: Operand) -> Column:
    """Aggregate: return the exact mean of the non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), F.count(value))


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient, or null if the divisor is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Operand, whole: Operand) -> Column:
    return 100 * ratio(part, whole)


def mean(value: Operand) -> Column:
    """Aggregate: return the unrounded mean. Spark's ``avg`` of a decimal keeps only six places."""
    return ratio(F.sum(value), F.count(value))


def variance(value: Operand) -> Column:
    """Aggregate: return the population variance, or null for fewer than two distinct values.

    Merging partial aggregates across partitions can give a constant a small non-zero variance.
    """
    return F.when(F.min(value) < F.max(value), F.var_pop(value))
