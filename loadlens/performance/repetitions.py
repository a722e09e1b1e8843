"""The main load test summary: a sequence's latency and GPU utilisation across repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, stddev_samp


def mean_and_stddev(value: Column | str, prefix: str) -> list[Column]:
    """Return ``PREFIX_mean`` and ``PREFIX_std`` (sample standard deviation, null for one value)."""
    return [
        avg(value).alias(f"{prefix}_mean"),
        stddev_samp(value).alias(f"{prefix}_std"),
    ]


def summarise_repetitions(
    repetitions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Average ``avg_latency_ms`` and ``gpu_util_percent``, weighting each repetition equally."""
    return repetitions.groupBy(*keys).agg(
        count("*").alias("repetitions"),
        *mean_and_stddev("avg_latency_ms", "avg_latency_ms"),
        *mean_and_stddev("gpu_util_percent", "gpu_util_percent"),
        *extra_aggs,
    )
