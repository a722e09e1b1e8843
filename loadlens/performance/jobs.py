"""Per-job performance metrics, computed from client pod reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, floor, zeroifnull

from loadlens.domain import AUTOSCALED, CONFIGURATION_KEY, PHASE_KEY, SEQUENCE_KEY
from loadlens.functions.numbers import finite_or_null, is_finite
from loadlens.operators.joins import look_up
from loadlens.operators.ranks import values_at_ranks
from loadlens.performance.repetitions import mean_and_stddev


def aggregate_reports_by_job(reports: DataFrame) -> DataFrame:
    """Aggregate each job's reports. Clients run concurrently, so their throughputs are summed."""
    return reports.groupBy("job_id").agg(
        count("*").alias("reports"),
        (avg("avg_latency_us") / 1000).alias("latency_ms"),
        F.sum("throughput_ips").alias("throughput_ips"),
        (F.max("p99_latency_us") / 1000).alias("worst_p99_ms"),
        (avg("avg_request_latency_us") / 1000).alias("server_ms"),
    )


def performance_by_job(jobs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the settings, latency, throughput and worst p99 of each known job with a report."""
    settings = jobs.select("job_id", "namespace", *PHASE_KEY, *CONFIGURATION_KEY)
    return settings.join(aggregate_reports_by_job(reports).drop("server_ms"), "job_id")


def performance_by_phase(performance: DataFrame, stats: DataFrame) -> DataFrame:
    """Average each phase's jobs over the repetitions, with GPU utilisation from ``stats``."""
    return (
        performance.join(stats, "job_id", "left")
        .groupBy(*SEQUENCE_KEY, "phase_no")
        .agg(
            count("*").alias("repetitions"),
            *mean_and_stddev("latency_ms", "latency_ms"),
            *mean_and_stddev(finite_or_null("throughput_ips"), "throughput"),
            (avg(finite_or_null("gpu_util_avg")) * 100).alias("gpu_util_percent"),
        )
    )


def latency_by_measurement_point(
    jobs: DataFrame, reports: DataFrame, values: DataFrame
) -> DataFrame:
    """Return each autoscaled job's latency at the client, the proxy and the server.

    ``values`` are decoded reply values. Proxy pods are averaged here, not summed, because a request
    passes through only one of them.
    """
    value = col("value")
    proxy_latency = (
        values.filter(
            (col("measure") == "total_latency") & is_finite(value) & (value > 0)
        )
        .groupBy("job_id")
        .agg(avg(value).alias("proxy_ms"), count("*").alias("proxy_values"))
    )
    return (
        jobs.filter(col("mode") == AUTOSCALED)
        .join(aggregate_reports_by_job(reports), "job_id")
        .join(proxy_latency, "job_id", "left")
        .select(
            "job_id",
            col("latency_ms").alias("client_ms"),
            "proxy_ms",
            "server_ms",
            zeroifnull("proxy_values").alias("proxy_values"),
            (col("latency_ms") - col("proxy_ms")).alias("before_proxy_ms"),
            (col("proxy_ms") - col("server_ms")).alias("behind_proxy_ms"),
        )
    )


def find_stragglers(reports: DataFrame, factor: float) -> DataFrame:
    """Return reports slower than ``factor`` times their job's median, for jobs with 3+ reports."""
    middle_values = values_at_ranks(
        reports,
        ["job_id"],
        "avg_latency_us",
        {
            "lower": lambda size: ceil(size / 2),
            "upper": lambda size: floor(size / 2) + 1,
        },
    )
    medians = middle_values.filter(col("size") >= 3).select(
        "job_id",
        col("size").alias("reports"),
        (col("lower") / 2 + col("upper") / 2).alias("median_latency_us"),
    )
    latency = col("avg_latency_us")
    median = col("median_latency_us")
    return (
        reports.select("job_id", "pod_name", latency)
        .transform(look_up, medians, ["job_id"])
        .filter(latency > factor * median)
        .withColumn("slowdown", latency / median)
    )
