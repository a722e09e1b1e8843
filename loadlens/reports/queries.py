"""Queries for client log metrics, completeness, errors and warnings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from loadlens.reports.figures import (
    EXTRA_PATTERNS,
    extract_log_metrics,
    extract_named_metrics,
)
from loadlens.reports.quality import message_counts, run_log_counts
from loadlens.sources.tables import read_pod_logs, read_table


def extract_client_report(spark: SparkSession, source: str) -> DataFrame:
    """Extract the batch size, throughput and latencies from each client log.

    ``source`` contains the ``pod_logs`` table or one ``JOB_ID/POD_NAME.log`` file per pod.
    """
    return extract_log_metrics(read_pod_logs(spark, source))


def extract_custom_patterns(
    spark: SparkSession, source: str, patterns: Mapping[str, str] = EXTRA_PATTERNS
) -> DataFrame:
    """Extract custom metrics from each client log.

    ``patterns`` maps a metric name to a regular expression whose first group captures the value.
    """
    return extract_named_metrics(read_pod_logs(spark, source), patterns)


def report_quality(spark: SparkSession, source: str) -> DataFrame:
    """Count each run's complete, partial and blank logs to assess its data quality."""
    log_metrics = extract_log_metrics(read_pod_logs(spark, source))
    return run_log_counts(read_table(spark, source, "client_jobs"), log_metrics)


def failure_messages(spark: SparkSession, source: str) -> DataFrame:
    """Count the errors and warnings in client logs by message template."""
    return message_counts(read_pod_logs(spark, source))
