"""Data quality checks for client logs: completeness, errors and warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    zeroifnull,
)

from loadlens.reports.figures import REPORT_METRICS, LOG_KEY

# Matches a full error or warning line. The d flag (UNIX_LINES) makes LF the only line terminator.
_MESSAGE_PATTERN = r"(?dm)^((?:ERROR|WARN): .*?)(?:\r?\n|\z)"


def run_log_counts(jobs: DataFrame, log_metrics: DataFrame) -> DataFrame:
    """Count each run's logs by metric completeness, and its jobs with too few or too many logs."""
    metric_count = col("stated")
    p50, p90, p95, p99 = (
        col(f"p{percentile}_latency_us") for percentile in (50, 90, 95, 99)
    )
    has_all_percentiles = (
        p50.isNotNull() & p90.isNotNull() & p95.isNotNull() & p99.isNotNull()
    )
    aggregations = {
        "logs": count("*"),
        "complete": count_if(metric_count == len(REPORT_METRICS)),
        "partial": count_if(metric_count.between(1, len(REPORT_METRICS) - 1)),
        "blank": count_if(metric_count == 0),
        "disordered": count_if(
            has_all_percentiles & ((p50 > p90) | (p90 > p95) | (p95 > p99))
        ),
    }
    counts_by_job = (
        log_metrics.withColumn(
            "stated", sum(isnotnull(name).cast("int") for name in REPORT_METRICS)
        )
        .groupBy("job_id")
        .agg(*(expression.alias(name) for name, expression in aggregations.items()))
    )
    return (
        jobs.join(counts_by_job, "job_id", "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("jobs"),
            *(F.sum(zeroifnull(name)).alias(name) for name in aggregations),
            count_if(zeroifnull("logs") < col("n_clients")).alias("jobs_short"),
            count_if(zeroifnull("logs") > col("n_clients")).alias("jobs_surplus"),
        )
    )


def message_counts(logs: DataFrame) -> DataFrame:
    """Count error and warning lines by message template, with numbers replaced by ``#``."""
    messages = regexp_extract_all("log_text", lit(_MESSAGE_PATTERN), 1)
    level = substring_index("message", ":", 1)
    template = regexp_replace(substr("message", length(level) + 3), r"\d+", "#")
    return (
        logs.select(
            *LOG_KEY, "fetched_at", posexplode(messages).alias("message_no", "message")
        )
        .groupBy(level.alias("level"), template.alias("wording"))
        .agg(
            count_distinct(*LOG_KEY, "message_no").alias("lines"),
            count_distinct(*LOG_KEY).alias("pods"),
            count_distinct("job_id").alias("jobs"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
