"""The Pareto frontier (skyline) of two objectives, computed without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct

from loadlens.functions.numbers import magnitude_bucket
from loadlens.operators.ordered import MIN, with_running_aggregate


def mark_pareto_optimal(
    points: DataFrame,
    output_col: str,
    *,
    keys: Sequence[str],
    cost: Column,
    gain: Column,
) -> DataFrame:
    """Add ``output_col``: whether no other point in the group costs no more and gains no less.

    Equal points don't dominate each other. Sorted by ascending cost, a point is dominated if and
    only if the best preceding point is better, so a single running minimum is enough.
    """
    score = struct("_shortfall", "_cost")
    with_running_best = with_running_aggregate(
        points.withColumns({"_cost": cost, "_shortfall": -gain}),
        "_best_before",
        MIN,
        score,
        keys=keys,
        order=["_cost", "_shortfall"],
        block=magnitude_bucket("_cost"),
    )
    is_optimal = isnull("_best_before") | (score <= col("_best_before"))
    return with_running_best.withColumn(output_col, is_optimal).drop(
        "_cost", "_shortfall", "_best_before"
    )
