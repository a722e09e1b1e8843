"""Performance: latency and throughput per job, phase and configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.measures.polls import response_stats
from loadlens.measures.replies import decode_replies, reply_values
from loadlens.performance import configurations
from loadlens.performance.jobs import (
    latency_by_measurement_point,
    performance_by_job,
    performance_by_phase,
    find_stragglers,
)
from loadlens.performance.tails import pooled_percentiles
from loadlens.reports.figures import client_reports, extract_log_metrics
from loadlens.sources.tables import read_pod_logs, read_table


def job_performance(spark: SparkSession, source: str) -> DataFrame:
    """Compute each job's mean client latency, total throughput and worst p99."""
    return performance_by_job(*_read_jobs_and_reports(spark, source))


def pooled_tail_latency(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each job's latency percentiles over all its requests, with guaranteed bounds."""
    return pooled_percentiles(extract_log_metrics(read_pod_logs(spark, source)))


def phase_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each phase separately, since the busiest phase dominates a sequence's mean."""
    stats = response_stats(read_table(spark, source, "metric_responses"))
    return performance_by_phase(job_performance(spark, source), stats)


def straggler_pods(spark: SparkSession, source: str, factor: float = 1.5) -> DataFrame:
    """Find clients slower than ``factor`` times the median of their job."""
    return find_stragglers(client_reports(read_pod_logs(spark, source)), factor)


def client_vs_proxy_latency(spark: SparkSession, source: str) -> DataFrame:
    """Break down each autoscaled job's latency into client-to-proxy and proxy-to-server time."""
    values = reply_values(decode_replies(read_table(spark, source, "metric_responses")))
    return latency_by_measurement_point(*_read_jobs_and_reports(spark, source), values)


def latency_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Split each configuration's request time into stages and identify the bottleneck."""
    return configurations.stage_time_shares(*_read_jobs_and_reports(spark, source))


def approx_latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the clients' average latency for each configuration."""
    return configurations.latency_percentiles(*_read_jobs_and_reports(spark, source))


def throughput_scaling(spark: SparkSession, source: str) -> DataFrame:
    """Show how throughput scales with the number of fixed servers."""
    return configurations.speedups(job_performance(spark, source))


def smallest_sufficient_fleet(
    spark: SparkSession, source: str, target_ms: float = 25.0
) -> DataFrame:
    """Find the smallest fixed fleet that kept p99 latency within ``target_ms``."""
    return configurations.min_fleets_meeting_target(
        job_performance(spark, source), target_ms
    )


def _read_jobs_and_reports(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source, "client_jobs"), client_reports(
        read_pod_logs(spark, source)
    )
