"""Extract numeric metrics from the full text of client logs.

Each metric is the number captured by the first match of its pattern in the log. If that number is
invalid, the metric is null. Later matches belong to other reports and are never used as a fallback.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, regexp_extract, struct

from loadlens.functions.numbers import finite_or_null

LOG_KEY = ("job_id", "pod_name")

# Regex patterns for the load tool's report, keyed by metric name.
REPORT_PATTERNS = {
    "batch_size": r"Batch size:\s+(\d+)",
    "throughput_ips": r"Throughput:\s+([\d.]+)\s+infer/sec",
    "avg_latency_us": r"Avg latency:\s+(\d+)\s+usec",
    "p50_latency_us": r"p50 latency:\s+(\d+)\s+usec",
    "p90_latency_us": r"p90 latency:\s+(\d+)\s+usec",
    "p95_latency_us": r"p95 latency:\s+(\d+)\s+usec",
    "p99_latency_us": r"p99 latency:\s+(\d+)\s+usec",
    "avg_request_latency_us": r"Avg request latency:\s+(\d+)\s+usec",
    "overhead_us": r"overhead\s+(\d+)\s+usec",
    "queue_us": r"queue\s+(\d+)\s+usec",
    "compute_input_us": r"compute input\s+(\d+)\s+usec",
    "compute_infer_us": r"compute infer\s+(\d+)\s+usec",
    "compute_output_us": r"compute output\s+(\d+)\s+usec",
}
METRIC_TYPES = {**dict.fromkeys(REPORT_PATTERNS, "bigint"), "throughput_ips": "double"}
REPORT_METRICS = tuple(REPORT_PATTERNS)

# Stages of the server-side latency breakdown; each has a metric named STAGE_us.
SERVER_STAGES = (
    "overhead",
    "queue",
    "compute_input",
    "compute_infer",
    "compute_output",
)

# Other metrics commonly found in the logs, as a starting point for custom patterns.
EXTRA_PATTERNS = {
    "request_count": r"Request count:\s+([\d.]+)",
    "execution_count": r"Execution count:\s+([\d.]+)",
    "spread_us": r"spread\s+([\d.]+)\s+usec",
    "peers": r"for\s+([\d.]+)\s+peers",
}


def extract_log_metrics(logs: DataFrame) -> DataFrame:
    """Return one row per log with the thirteen report metrics, null where missing.

    Deduplication runs after extraction to avoid shuffling the log text.
    """
    metric_columns = (
        _extract_first_number(pattern, METRIC_TYPES[name]).alias(name)
        for name, pattern in REPORT_PATTERNS.items()
    )
    return logs.select(*LOG_KEY, *metric_columns).dropDuplicates(list(LOG_KEY))


def client_reports(logs: DataFrame) -> DataFrame:
    """Return the rows of :func:`extract_log_metrics` that have a positive average latency."""
    return extract_log_metrics(logs).filter(col("avg_latency_us") > 0)


def extract_named_metrics(logs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per log and pattern ``name``, with the first capture group as ``value``.

    Patterns are Java regular expressions, whose digit and whitespace classes match ASCII only.
    """
    if not patterns:
        raise ValueError("at least one pattern is needed")
    metric_structs = (
        struct(
            lit(name).alias("name"),
            _extract_first_number(pattern, "double").alias("value"),
        )
        for name, pattern in patterns.items()
    )
    return logs.select(*LOG_KEY, inline(array(*metric_structs))).dropDuplicates(
        [*LOG_KEY, "name"]
    )


def _extract_first_number(pattern: str, data_type: str) -> Column:
    number = regexp_extract("log_text", pattern, 1).try_cast(data_type)
    return finite_or_null(number) if data_type == "double" else number
