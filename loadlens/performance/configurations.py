"""Performance comparisons between launch configurations, aggregated over their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    min_by,
    percentile_approx,
    when,
)

from loadlens.domain import BARE, CONFIGURATION_KEY
from loadlens.operators.joins import look_up
from loadlens.reports.figures import SERVER_STAGES

_LOAD_COLUMNS = ["namespace", "n_clients"]
_PERCENTILES = (50, 90, 95, 99)


def stage_time_shares(jobs: DataFrame, reports: DataFrame) -> DataFrame:
    """Split each configuration's client latency into server stages and time outside the server.

    Sums use exact decimals to avoid overflow and false bottleneck ties caused by rounding.
    """
    stage_cols = [f"{stage}_us" for stage in SERVER_STAGES]
    totals = (
        look_up(reports.dropna(subset=stage_cols), jobs, ["job_id"])
        .groupBy(*CONFIGURATION_KEY)
        .agg(
            count("*").alias("reports"),
            *(
                F.sum(col(name).cast("decimal(20,0)")).alias(name)
                for name in ("avg_latency_us", *stage_cols)
            ),
        )
    )
    total_latency = col("avg_latency_us")
    durations = {stage: col(f"{stage}_us") for stage in SERVER_STAGES}
    durations["outside"] = total_latency - sum(durations.values())
    max_duration = greatest(*durations.values())
    bottleneck = coalesce(
        *(when(duration == max_duration, name) for name, duration in durations.items())
    )
    return totals.select(
        *CONFIGURATION_KEY,
        "reports",
        (total_latency.cast("double") / col("reports") / 1000).alias("latency_ms"),
        *(
            (duration / total_latency.cast("double")).alias(f"{name}_share")
            for name, duration in durations.items()
        ),
        bottleneck.alias("bottleneck"),
    )


def latency_percentiles(jobs: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimate percentiles of the clients' average latencies, with at most 0.1% rank error."""
    estimates = percentile_approx(
        "avg_latency_us", [p / 100 for p in _PERCENTILES], 1000
    )
    return (
        look_up(reports, jobs, ["job_id"])
        .groupBy(*CONFIGURATION_KEY)
        .agg(count("*").alias("reports"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p}_us": col("estimates")[i] for i, p in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def speedups(performance: DataFrame) -> DataFrame:
    """Compare each fixed fleet's throughput with the smallest fleet tested under the same load."""
    servers = col("n_servers")
    throughput = col("throughput_ips")
    fleets = (
        performance.filter((col("mode") == BARE) & (servers > 0) & (throughput > 0))
        .groupBy(*_LOAD_COLUMNS, servers)
        .agg(count("*").alias("jobs"), avg(throughput).alias("throughput_ips"))
    )
    baselines = fleets.groupBy(*_LOAD_COLUMNS).agg(
        F.min(servers).alias("base_servers"),
        min_by(throughput, servers).alias("base_ips"),
    )
    speedup = throughput / col("base_ips")
    return fleets.join(baselines, _LOAD_COLUMNS).select(
        *fleets.columns,
        "base_servers",
        speedup.alias("speedup"),
        (speedup * col("base_servers") / servers).alias("efficiency"),
    )


def min_fleets_meeting_target(performance: DataFrame, target_ms: float) -> DataFrame:
    """Find the smallest fixed fleet whose jobs all met the p99 target, per test bed and load."""
    worst_p99 = col("worst_p99_ms")
    sufficient_size = when(worst_p99 <= target_ms, col("n_servers"))
    return (
        performance.filter((col("mode") == BARE) & worst_p99.isNotNull())
        .groupBy(*_LOAD_COLUMNS, "n_servers")
        .agg(F.max(worst_p99).alias("worst_p99_ms"))
        .groupBy(*_LOAD_COLUMNS)
        .agg(
            count("*").alias("sizes_tested"),
            count(sufficient_size).alias("sizes_sufficient"),
            F.min(sufficient_size).alias("n_servers"),
            min_by(worst_p99, sufficient_size).alias("worst_p99_ms"),
        )
    )
