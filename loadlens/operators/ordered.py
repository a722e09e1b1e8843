"""Ordered computations over groups of any size.

A window partitioned by a group's key sorts the whole group in one task. These operators split each
group into ordered *blocks*, such as ten-minute ranges, and sort the blocks in parallel. Only one
summary row per block is combined across the group, and the results are exact.

The ``block`` expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Combiner:
    """An associative reduction, as an aggregate and as a binary function. Both ignore nulls."""

    rows: Callable[[Column | str], Column]
    pair: Callable[[Column, Column], Column]


SUM = Combiner(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = Combiner(F.min, least)
MAX = Combiner(F.max, greatest)

StepMeasure = tuple[Combiner, Callable[[Column, Column], Column]]
RowMeasure = tuple[Combiner, Column]


def count_steps(predicate: Callable[[Column, Column], Column]) -> StepMeasure:
    """Count the steps for which ``predicate(prev, curr)`` is true; 0 if there are none."""
    return SUM, lambda prev, curr: when(predicate(prev, curr), 1).otherwise(0)


def count_rows(condition: Column) -> RowMeasure:
    """Count the rows for which ``condition`` is true; 0 if there are none."""
    return SUM, when(condition, 1).otherwise(0)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    combiner: Combiner,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``output_col``: ``value`` aggregated over the group's preceding rows, or null if none."""
    return with_running_totals(
        df, {output_col: (combiner, value)}, keys=keys, order=order, block=block
    )


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, RowMeasure],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add several :func:`with_running_aggregate` columns in a single pass.

    Each block gets one carry-over row with the totals of the preceding blocks. That row sorts
    first because its ``order`` columns are null, so they must be non-null in the input rows.
    """
    preceding = (Window.unboundedPreceding, -1)
    across_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding)
    within_block = (
        Window.partitionBy("_block", *keys).orderBy(*order).rowsBetween(*preceding)
    )
    value_cols = {f"_value_{name}": value for name, (_, value) in totals.items()}
    aggregates = {
        col_name: combiner.rows(col_name)
        for col_name, (combiner, _) in zip(value_cols, totals.values())
    }

    block_rows = df.withColumns({"_block": block, **value_cols})
    # If both branches need the same columns, Spark computes their common input only once.
    other_cols = (
        first(col_name).alias(col_name)
        for col_name in df.columns
        if col_name not in (*keys, *order)
    )
    carry_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(
            *(agg.alias(col_name) for col_name, agg in aggregates.items()), *other_cols
        )
        .withColumns(
            {col_name: agg.over(across_blocks) for col_name, agg in aggregates.items()}
        )
        .withColumn("_carried", lit(True))
    )
    running_cols = {
        name: agg.over(within_block) for name, agg in zip(totals, aggregates.values())
    }
    return (
        block_rows.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(isnull("_carried"))
        .drop("_block", "_carried", *value_cols)
    )


def with_previous_row(
    df: DataFrame,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``previous``: a struct of the ``order`` and ``columns`` of the group's preceding row."""
    row = struct(*order, *columns)
    return with_running_aggregate(
        df, "previous", MAX, row, keys=keys, order=order, block=block
    )


def summarise_steps(
    df: DataFrame,
    *,
    keys: Sequence[str],
    point: Column,
    block: Column,
    steps: Mapping[str, StepMeasure],
    totals: Mapping[str, RowMeasure] | None = None,
) -> DataFrame:
    """Aggregate each group to one row of measures over its consecutive points, in a single pass.

    ``point`` is a struct whose leading fields are the sort key; null values don't count as points.
    ``steps`` are computed between consecutive points, ``totals`` over all rows. The result also
    includes the group's ``first`` and ``last`` point.
    """
    totals = totals or {}
    prev, curr = col("_before"), col("_after")

    within_block = Window.partitionBy("_block", *keys).orderBy(curr)
    block_summaries = (
        df.withColumns({"_block": block, "_after": point})
        .repartition("_block", *keys)
        .withColumn("_before", lag(curr).over(within_block))
        .groupBy("_block", *keys)
        .agg(
            F.min(curr).alias("first"),
            F.max(curr).alias("last"),
            *(
                combiner.rows(step(prev, curr)).alias(name)
                for name, (combiner, step) in steps.items()
            ),
            *(
                combiner.rows(value).alias(name)
                for name, (combiner, value) in totals.items()
            ),
        )
    )

    # Add the boundary steps, from each block's last point to the next block's first.
    across_blocks = Window.partitionBy(*keys).orderBy("first")
    return (
        block_summaries.withColumns(
            {"_before": lag("last").over(across_blocks), "_after": col("first")}
        )
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(
                combiner.rows(combiner.pair(col(name), step(prev, curr))).alias(name)
                for name, (combiner, step) in steps.items()
            ),
            *(
                combiner.rows(name).alias(name)
                for name, (combiner, _) in totals.items()
            ),
        )
    )
