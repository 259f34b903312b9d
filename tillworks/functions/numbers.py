"""Rounding and exact money arithmetic.

Amounts are summed as integer cents stored in doubles. Doubles represent integers exactly up to 2**53, so the sum
is independent of row order and partitioning for any total that a double can represent to the cent, and a single
extreme amount cannot fail a job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from tillworks.functions.columns import ColumnOrName, to_column


def rounded(value: ColumnOrName, places: int = 2) -> Column:
    """Scale, round half to even, and scale back. ``round`` and ``bround`` use the decimal representation instead."""
    return rint(to_column(value) * 10**places) / 10**places


def round_to_integer(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties to even."""
    return rint(value).try_cast("bigint")


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to a whole number of cents."""
    return rint(to_column(amount) * 100)


def sum_money(amount: ColumnOrName) -> Column:
    """Return an aggregate expression that sums amounts exactly to the cent."""
    return F.sum(to_cents(amount)) / 100


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Return the exact mean of integers, rounded half to even, or null if ``count`` is zero."""
    return rint(try_divide(total * 10.0**places, count)) / 10**places


def rounded_mean_money(total_cents: Column, count: Column, places: int = 2) -> Column:
    """Return the exact mean amount, rounded half to even to at most two decimals, or null if ``count`` is zero."""
    return rint(try_divide(total_cents, count * 10 ** (2 - places))) / 10**places


def integer_stddev(sample_variance: Column, count: Column) -> Column:
    """Return the sample standard deviation of integers, corrected for floating-point summation error.

    The sample variance of integers times ``n * (n - 1)`` is an integer. Rounding that product ensures that a
    standard deviation exactly halfway between two rounded values rounds the same way on every run.
    """
    scale = count * (count - 1)
    return sqrt(try_divide(rint(sample_variance * scale), scale))


def not_negative(value: ColumnOrName) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return when(to_column(value) <= 0, 0.0).otherwise(to_column(value))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``. A null becomes ``upper``."""
    return greatest(lit(lower), least(value, lit(upper)))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return zero_if_null(try_divide(numerator, denominator))
