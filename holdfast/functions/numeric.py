"""Arithmetic helpers that safely handle null, non-finite and zero operands."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE_TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Accept a Column or a column name, as the built-in functions do, and return a Column."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted to allow dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, returning null for null, NaN or infinite values."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def snap_to_zero(value: Column | str, tolerance: float = NOISE_TOLERANCE) -> Column:
    """Round near-zero values to zero so floating-point error is not mistaken for a signal."""
    number = as_column(value)
    return F.when(F.abs(number) < tolerance, 0.0).otherwise(number)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_binary_label(value: Column | str) -> Column:
    """Check whether a label or prediction is exactly 0 or 1. Null input returns null."""
    return as_column(value).isin(0, 1)
