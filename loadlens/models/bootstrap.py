"""Bootstrap confidence intervals for mean latency, scalable to any number of jobs.

Each resample draws exactly n of a configuration's n jobs, with replacement. Jobs are hashed into
shards of bounded size. Each shard derives its draw count per resample from a shared seed, samples
locally and emits a partial sum. A Poisson bootstrap would be simpler but is inaccurate for small n.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    posexplode_outer,
    sort_array,
    xxhash64,
)

from loadlens.domain import CONFIGURATION_KEY
from loadlens.execution import materialize, get_shuffle_partitions
from loadlens.operators.joins import look_up

RESAMPLES = 2000
JOBS_PER_SHARD = 20_000


def mean_confidence_intervals(
    performance: DataFrame,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    jobs_per_shard: int = JOBS_PER_SHARD,
) -> DataFrame:
    """Compute a deterministic percentile interval for each configuration with at least two jobs."""
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    num_partitions = get_shuffle_partitions(performance.sparkSession)
    shards = _shard_latencies(performance, jobs_per_shard).repartition(
        num_partitions, *CONFIGURATION_KEY, "shard"
    )
    resample_udf = pandas_udf(_resampled_sums, "array<double>")
    sums = resample_udf(
        "latencies", "offset", "jobs", xxhash64(*CONFIGURATION_KEY), lit(resamples)
    )
    summary_aggs = [
        F.max(name).alias(name) for name in ("jobs", "latency_ms", "fastest", "slowest")
    ]
    tail_count = int(resamples * (1 - confidence) / 2)

    def clamp_to_observed_range(value: Column) -> Column:
        return least(greatest(value, "fastest"), "slowest")

    return (
        shards.select("*", posexplode_outer(sums).alias("resample", "total"))
        .groupBy(*CONFIGURATION_KEY, "resample")
        .agg(
            *summary_aggs,
            (_exact_sum("total").cast("double") / F.max("jobs")).alias("mean"),
        )
        .groupBy(*CONFIGURATION_KEY)
        .agg(*summary_aggs, sort_array(collect_list("mean")).alias("means"))
        .select(
            *CONFIGURATION_KEY,
            "jobs",
            clamp_to_observed_range(col("latency_ms")).alias("latency_ms"),
            clamp_to_observed_range(col("means")[tail_count]).alias("low_ms"),
            clamp_to_observed_range(col("means")[resamples - 1 - tail_count]).alias(
                "high_ms"
            ),
        )
    )


def _shard_latencies(performance: DataFrame, jobs_per_shard: int) -> DataFrame:
    """Return each shard's sorted ``latencies`` and its job ``offset`` within the configuration."""
    job_latencies = materialize(
        performance.select(*CONFIGURATION_KEY, "job_id", "latency_ms")
    )
    job_counts = job_latencies.groupBy(*CONFIGURATION_KEY).agg(count("*").alias("jobs"))
    shard = pmod(xxhash64("job_id"), ceil(col("jobs") / jobs_per_shard))
    by_shard = (
        look_up(job_latencies, job_counts.where(col("jobs") >= 2), CONFIGURATION_KEY)
        .withColumn("shard", shard)
        .groupBy(*CONFIGURATION_KEY, "shard")
    )

    # Run the window functions on one narrow row per shard, then join in the latency arrays.
    running_window = Window.partitionBy(*CONFIGURATION_KEY).orderBy("shard")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum(_exact_sum("latency_ms")).over(full_window)
    shard_stats = by_shard.agg(
        (F.sum(count("*")).over(running_window) - count("*")).alias("offset"),
        F.max("jobs").alias("jobs"),
        (total.cast("double") / F.max("jobs")).alias("latency_ms"),
        F.min(F.min("latency_ms")).over(full_window).alias("fastest"),
        F.max(F.max("latency_ms")).over(full_window).alias("slowest"),
    )
    latency_arrays = by_shard.agg(
        sort_array(collect_list("latency_ms")).alias("latencies")
    )
    return latency_arrays.join(shard_stats, [*CONFIGURATION_KEY, "shard"])


def _exact_sum(column_name: str) -> Column:
    """Sum as decimals so that, unlike with doubles, the result is independent of row order."""
    return F.sum(col(column_name).cast("decimal(38,15)"))


def _resampled_sums(
    latencies: pd.Series,
    offset: pd.Series,
    jobs: pd.Series,
    seed: pd.Series,
    resamples: pd.Series,
) -> pd.Series:
    return pd.Series(list(map(_shard_sums, latencies, offset, jobs, seed, resamples)))


def _shard_sums(
    values: np.ndarray, offset: int, jobs: int, seed: int, resamples: int
) -> np.ndarray:
    """Compute one shard's partial sum for each resample, in batches of about a million draws."""
    seed %= 2**64
    draw_counts = count_draws_below(offset + len(values), jobs, seed, resamples)
    draw_counts -= count_draws_below(offset, jobs, seed, resamples)
    rng = np.random.default_rng([seed, offset, offset])
    sums = []
    for counts in np.array_split(draw_counts, 1 + draw_counts.sum() // 1_000_000):
        samples = rng.choice(values, counts.sum())
        sums.append(
            np.bincount(np.repeat(np.arange(len(counts)), counts), samples, len(counts))
        )
    return np.concatenate(sums)


def count_draws_below(
    position: int, size: int, seed: int, resamples: int
) -> np.ndarray:
    """Count the draws from the first ``position`` items in each resample of ``size`` items.

    The index range is bisected repeatedly, and each step splits its draws binomially with a seed
    specific to that range. Any two shards therefore agree on every split they both evaluate.
    """
    draws_below = np.zeros(resamples, dtype=np.int64)
    draws_in_range = np.full(resamples, size, dtype=np.int64)
    low, high = 0, size
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_draws = rng.binomial(draws_in_range, (middle - low) / (high - low))
        if position < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if position >= high else draws_below
