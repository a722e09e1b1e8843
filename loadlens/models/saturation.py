"""Estimate the load at which a test bed's servers saturate and start queuing requests.

The curve is ``max(floor, slope * load)``. Given which loads lie below the knee, the best fit has a
closed form in four sums. Every such split is evaluated, so the result is the exact least-squares fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lead,
    least,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from loadlens.domain import BARE

MIN_DISTINCT_LOADS = 3


def fit_saturation_curves(performance: DataFrame) -> DataFrame:
    """Fit a curve to each namespace's fixed-fleet jobs, using clients per server as the load.

    Jobs are pre-aggregated to one row per distinct load, so only those few rows are sorted.
    """
    load = col("load")
    jobs = col("jobs")
    latency = col("latency_ms")
    is_eligible = (
        (col("mode") == BARE) & (col("n_clients") > 0) & (col("n_servers") > 0)
    )
    load_stats = (
        performance.filter(is_eligible)
        .groupBy("namespace", (col("n_clients") / col("n_servers")).alias("load"))
        .agg(
            count("*").alias("jobs"),
            avg(latency).alias("latency_ms"),
            var_pop(latency).alias("scatter"),
        )
    )

    namespace_window = Window.partitionBy("namespace")
    prefix_window = namespace_window.orderBy(load)
    suffix_window = namespace_window.orderBy(load.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = load_stats.withColumns(
        {
            "flat_n": F.sum(jobs).over(prefix_window),
            "flat_y": F.sum(jobs * latency).over(prefix_window),
            "steep_xx": zeroifnull(F.sum(jobs * load * load).over(suffix_window)),
            "steep_xy": zeroifnull(F.sum(jobs * load * latency).over(suffix_window)),
            "next_load": lead(load).over(prefix_window),
        }
    )

    # Independent fits intersect at the unconstrained knee; clamp it between the split's loads.
    flat_n, flat_y, steep_xx, steep_xy = map(
        col, ("flat_n", "flat_y", "steep_xx", "steep_xy")
    )
    unconstrained_knee = try_divide(flat_y * steep_xx, flat_n * steep_xy)
    knee = col("knee")
    sum_xy = knee * flat_y + steep_xy
    slope = sum_xy / (knee * knee * flat_n + steep_xx)
    fit = struct((slope * sum_xy).alias("explained"), knee, slope.alias("slope"))

    best_fit = col("best")
    residual = latency - best_fit.slope * greatest(best_fit.knee, load)
    return (
        splits.withColumn(
            "knee", greatest(load, least(unconstrained_knee, "next_load"))
        )
        .withColumn("best", F.max(fit).over(namespace_window))
        .groupBy("namespace")
        .agg(
            count("*").alias("loads"),
            F.sum(jobs).alias("jobs"),
            F.max(best_fit.slope * best_fit.knee).alias("floor_ms"),
            F.max(best_fit.slope).alias("slope_ms"),
            F.max(best_fit.knee).alias("knee_load"),
            F.sum(jobs * (col("scatter") + residual * residual)).alias("squared_error"),
        )
        .filter(col("loads") >= MIN_DISTINCT_LOADS)
        .drop("loads")
    )
