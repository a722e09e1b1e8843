"""Joins with key skew on one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_COALESCE_UPPER_BOUND = 2**30


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a lookup table that has one row per key.

    Spark broadcasts ``per_key`` if it is small enough, and otherwise splits skewed partitions over
    many tasks. Skew join optimisation only applies if the join doesn't share its shuffles with an
    aggregation on the same key directly before or after it. A no-op coalesce clears the known
    output partitioning, which prevents that sharing.
    """
    return _clear_partitioning(
        _clear_partitioning(rows).join(_clear_partitioning(per_key), list(keys), how)
    )


def _clear_partitioning(rows: DataFrame) -> DataFrame:
    return rows.coalesce(_COALESCE_UPPER_BOUND)
