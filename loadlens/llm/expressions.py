"""Column expression helpers for working with the words or segments of a single text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for each element in any array function that references it.
    """
    return transform(array(value), func)[0]


def running_totals(numbers: Column) -> Column:
    """Return an array's inclusive prefix sums, doubling the stride for O(n log n), not O(n^2)."""
    exponents = sequence(lit(0), log2(greatest(size(numbers), lit(1))).cast("int"))
    strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return aggregate(
        strides,
        numbers,
        lambda sums, stride: transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        ),
    )
