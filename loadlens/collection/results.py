"""Client results: one row for each pod of a finished job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, lit, zeroifnull

from loadlens.cluster.status import get_finished_jobs
from loadlens.collection.tables import RESULTS
from loadlens.domain import CONFIGURATION_KEY, PHASE_KEY, REPETITION_KEY
from loadlens.execution import cached, materialize, run_concurrently
from loadlens.measures.polls import (
    SAMPLE_STATS,
    pivot_measures_by_poll,
    reply_readings,
    sample_stats,
)
from loadlens.measures.replies import decode_replies, rejected_replies
from loadlens.operators.joins import look_up
from loadlens.reports.figures import REPORT_METRICS, LOG_KEY, extract_log_metrics
from loadlens.sinks.output import Output


def client_results(
    jobs: DataFrame, polls: DataFrame, measures: DataFrame, logs: DataFrame
) -> DataFrame:
    """Join the metrics in each log of a finished job with the job's settings and poll statistics.

    Failed pods and logs without a report are retained, with null metrics.
    """
    jobs_with_stats = get_finished_jobs(jobs, polls).join(
        sample_stats(measures), "job_id", "left"
    )
    results = look_up(extract_log_metrics(logs), jobs_with_stats, ["job_id"])
    return results.select(
        *LOG_KEY, *PHASE_KEY, *CONFIGURATION_KEY, *REPORT_METRICS, *SAMPLE_STATS
    )


def find_rejected_logs(jobs: DataFrame, polls: DataFrame, logs: DataFrame) -> DataFrame:
    """Return the logs of unfinished or unknown jobs with a ``reason``, omitting the log text."""
    known_jobs = jobs.select("job_id", lit("unfinished_job").alias("reason"))
    return (
        logs.select(*LOG_KEY, "fetched_at")
        .transform(look_up, get_finished_jobs(jobs, polls), ["job_id"], "left_anti")
        .transform(look_up, known_jobs, ["job_id"], "left")
        .fillna({"reason": "unknown_job"})
    )


def collect_results(
    jobs: DataFrame,
    polls: DataFrame,
    responses: DataFrame,
    logs: DataFrame,
    output: Output,
) -> DataFrame:
    """Upsert client results and return the full stored table.

    Rows changed by late-arriving responses are updated, so all pods of a job stay consistent.
    """
    with cached(reply_readings(decode_replies(responses))) as readings:
        results = client_results(jobs, polls, pivot_measures_by_poll(readings), logs)
        stored_results, *_ = run_concurrently(
            lambda: RESULTS.merge(output, results),
            lambda: output.set_aside("pod_logs", find_rejected_logs(jobs, polls, logs)),
            lambda: output.set_aside("metric_responses", rejected_replies(readings)),
        )
    return stored_results


def resume_results(
    jobs: DataFrame,
    polls: DataFrame,
    responses: DataFrame,
    logs: DataFrame,
    output: Output,
) -> DataFrame:
    """Resume an interrupted collection, and count existing and added rows per repetition."""
    output.finish_replacing(RESULTS.name)
    existing_results = output.read_like(RESULTS.name, jobs.select(*REPETITION_KEY))
    existing_counts = materialize(
        existing_results.groupBy(*REPETITION_KEY).agg(count("*").alias("kept"))
    )
    stored_results = collect_results(jobs, polls, responses, logs, output)
    return (
        stored_results.groupBy(*REPETITION_KEY)
        .agg(
            count_distinct("job_id").alias("jobs"),
            count("*").alias("client_rows"),
            (avg("avg_latency_us") / 1000).alias("avg_latency_ms"),
        )
        .join(existing_counts, list(REPETITION_KEY), "left")
        .select(
            *REPETITION_KEY,
            "jobs",
            "client_rows",
            zeroifnull("kept").alias("kept_rows"),
            (col("client_rows") - zeroifnull("kept")).alias("added_rows"),
            "avg_latency_ms",
        )
    )
