"""Estimate a job's latency percentiles over all its requests from per-pod percentiles.

Percentiles can't be averaged: one slow pod in ten accounts for the whole slowest 10% of requests.
Cumulative distribution functions (CDFs) can, since all pods send the same number of requests. Each
pod contributes three curves. The *estimate* interpolates linearly between percentiles. The *floor*
and the *ceiling* are step functions that bound the true CDF, whatever the individual latencies.

A pod's curves change only at six *knots*. Their sums over all pods are therefore running totals of
those deltas ordered by latency, and a single pass inverts them for any number of pods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from loadlens.functions.numbers import magnitude_bucket
from loadlens.operators.ordered import SUM, with_running_totals

PERCENTILE_LEVELS = (50, 90, 95, 99)

_KNOT_PERCENTS = (0, *PERCENTILE_LEVELS, 100)

# A segment's coefficients are added at one knot and subtracted at the next. Use decimals, because
# with doubles the rounding error from a steep segment would dominate a flat one.
_SLOPE = "decimal(37, 26)"
_INTERCEPT = "decimal(37, 15)"
_TOTAL_COLUMNS = ("pods", "floor", "ceiling", "slope", "intercept")


def pooled_percentiles(reports: DataFrame) -> DataFrame:
    """Estimate ``latency_ms``, with guaranteed bounds, for each ``job_id`` and ``level``.

    Only ``pods`` whose four percentiles are positive and non-decreasing are included.
    """
    percentiles = [F.col(f"p{level}_latency_us") for level in PERCENTILE_LEVELS]
    is_valid = percentiles[0] > 0
    for lower, higher in zip(percentiles, percentiles[1:]):
        is_valid &= lower <= higher
    deltas = (
        reports.filter(is_valid)
        .select(
            "job_id", inline(_knot_deltas([col.cast("double") for col in percentiles]))
        )
        .groupBy("job_id", "latency")
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )
    running_totals = with_running_totals(
        deltas,
        {f"{name}_before": (SUM, F.col(name)) for name in _TOTAL_COLUMNS},
        keys=["job_id"],
        order=["latency"],
        block=F.floor(magnitude_bucket("latency") / 32),
    )
    return _invert_cdf(
        running_totals.withColumn("level", explode(lit(list(PERCENTILE_LEVELS))))
    )


def _knot_deltas(percentiles: list[Column]) -> Column:
    """Return a pod's delta to each total at each knot. The last segment is extrapolated to 100%."""
    *_, p95, p99 = percentiles
    latencies = [lit(0.0), *percentiles, p99 + (p99 - p95) / 4]
    last_idx = len(latencies) - 1

    def build_segment(idx: int) -> dict[str, Column]:
        next_idx = min(idx + 1, last_idx)
        rise = _KNOT_PERCENTS[next_idx] - _KNOT_PERCENTS[idx]
        run = latencies[next_idx] - latencies[idx]
        # A zero-width segment is added and subtracted at the same latency, so it cancels out.
        slope = zeroifnull(try_divide(lit(float(rise)), run))
        return {
            "pods": lit(1),
            "floor": lit(min(_KNOT_PERCENTS[idx], PERCENTILE_LEVELS[-1])),
            "ceiling": lit(_KNOT_PERCENTS[next_idx]),
            "slope": slope.cast(_SLOPE),
            "intercept": (_KNOT_PERCENTS[idx] - slope * latencies[idx]).cast(
                _INTERCEPT
            ),
        }

    def compute_delta(idx: int) -> Column:
        curr = build_segment(idx)
        prev = build_segment(idx - 1) if idx else None
        deltas = (
            (curr[name] - prev[name] if prev else curr[name]).alias(name)
            for name in curr
        )
        return struct(latencies[idx].alias("latency"), *deltas)

    return array(*map(compute_delta, range(last_idx + 1)))


def _invert_cdf(running_totals: DataFrame) -> DataFrame:
    pods, floor, ceiling, slope, intercept = (
        coalesce(F.col(f"{name}_before") + F.col(name), name).cast("double")
        for name in _TOTAL_COLUMNS
    )
    latency = F.col("latency")
    target = F.col("level") * pods
    rise = target - F.col("intercept_before").cast("double")
    # The CDF reaches the target either on the segment before a knot or in a jump at the knot.
    crossing = least(latency, try_divide(rise, F.col("slope_before").cast("double")))
    estimate = min_by(crossing, when(intercept + slope * latency >= target, latency))
    lower = F.min(when(ceiling > target, latency))
    upper = F.min(when(floor >= target, latency))
    return running_totals.groupBy("job_id", "level").agg(
        F.max(pods).cast("bigint").alias("pods"),
        (least(greatest(estimate, lower), upper) / 1000).alias("latency_ms"),
        (lower / 1000).alias("lower_ms"),
        (upper / 1000).alias("upper_ms"),
    )
