"""Quantile sketches stored as DataFrame rows: histograms with logarithmic buckets.

Sketches are merged by summing their counts. Merging is lossless and order-independent, so the same
data always yields the same quantiles regardless of partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

# Quantiles are overestimated by at most 2 percent. Values up to MIN_VALUE share one bucket, so
# about 1,600 buckets cover everything below 2^32.
BUCKET_GROWTH_FACTOR = 1.02
MIN_VALUE = 1e-4


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each group's ``count`` per ``bucket`` of a non-negative value, ignoring nulls."""
    bucket = ceil(log(greatest(value, lit(MIN_VALUE))) / math.log(BUCKET_GROWTH_FACTOR))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained sketches, or sketches from several loads, into one per ``keys`` group."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per entry in ``probabilities``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    quantile_cols = (
        F.pow(
            BUCKET_GROWTH_FACTOR, F.min(when(col("covered") >= prob, col("bucket")))
        ).alias(name)
        for name, prob in probabilities.items()
    )
    cumulative = merge(sketches, keys).withColumn("covered", cdf)
    return cumulative.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_cols)
