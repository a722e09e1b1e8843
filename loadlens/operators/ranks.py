"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, isnotnull, when

from loadlens.functions.numbers import magnitude_bucket

Rank = Callable[[Column], Column]


def nearest_rank(percent: int) -> Rank:
    """Return the rank function for a nearest-rank (non-interpolated) percentile."""
    return lambda size: ceil(size * percent / 100)


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Rank]
) -> DataFrame:
    """Select values by their 1-based ascending rank within each group.

    ``ranks`` maps an output column to a function of the group's number of non-null values, which
    is returned as ``size``. Values must be finite and keys non-null.

    ``percentile`` would hold a group's distinct values in one buffer. Instead, a histogram locates
    the bucket that contains each rank, and only those buckets are sorted.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
        .withColumn("_band", magnitude_bucket(value_col))
    )

    group_window = Window.partitionBy(*keys)
    positions = {name: rank(col("size")) for name, rank in ranks.items()}
    count_below = col("_below")
    bucket_size = col("_inside")
    target_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_copies").alias("_inside"))
        .withColumns(
            {
                "size": F.sum(bucket_size).over(group_window),
                "_below": F.sum(bucket_size).over(group_window.orderBy("_band"))
                - bucket_size,
            }
        )
        .filter(
            exists(
                array(*positions.values()),
                lambda pos: (pos - count_below).between(1, bucket_size),
            )
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        value_counts.join(target_buckets, [*keys, "_band"])
        .withColumn("_reached", count_below + F.sum("_copies").over(bucket_window))
        .groupBy(*keys, "size")
        .agg(
            *(
                F.min(when(col("_reached") >= position, col(value_col))).alias(name)
                for name, position in positions.items()
            )
        )
    )
