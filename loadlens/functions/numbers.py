"""Column helpers for handling floating-point values safely."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    isnotnull,
    lit,
    log1p,
    nanvl,
    signum,
    size,
    try_divide,
    when,
)

# Differences this small are treated as floating-point rounding error.
EPSILON = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), col(value) if isinstance(value, str) else value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return nanvl(value, lit(None).cast("double"))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or null if the divisor is within ``EPSILON`` of zero."""
    return when(F.abs(divisor) > EPSILON, dividend / divisor)


def array_sum(values: Column) -> Column:
    """Return the sum of a null-free array as a double, or null if the array is empty."""
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return when(size(values) > 0, total)


def array_mean(values: Column) -> Column:
    """Return the mean of a null-free array, or null if the array is empty."""
    return try_divide(array_sum(values), size(values))


def magnitude_bucket(value: Column | str) -> Column:
    """Map a finite value to an order-preserving log-scale bucket of about 0.1% relative width."""
    return floor(signum(value) * log1p(F.abs(value)) * 1024)
