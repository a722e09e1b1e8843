"""Collection jobs that build client results, live metrics and summaries from harness data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.cluster.pods import extract_pod_roles
from loadlens.cluster.status import find_orphan_rows
from loadlens.collection.audits import (
    count_dropped_polls,
    reconcile_measures,
    compute_warm_up_bias,
)
from loadlens.collection.export import export_files, plan_export_files
from loadlens.collection.live import live_rows, recompute_live_rows
from loadlens.collection.results import client_results, collect_results, resume_results
from loadlens.collection.summary import split_jobs_by_plan, summarise_sequences
from loadlens.collection.tables import (
    LIVE,
    RECOMPUTED_LIVE,
    RESULTS,
    run_filter_for_jobs,
)
from loadlens.collection.validity import validate_jobs
from loadlens.domain import LISTING_SLACK_SECONDS
from loadlens.execution import cached, freeing_scratch, materialize, run_concurrently
from loadlens.measures.polls import pivot_measures_by_poll, reply_readings
from loadlens.measures.queries import poll_measures
from loadlens.measures.replies import decode_replies, rejected_replies
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow
from loadlens.plans.phases import planned_phases, write_validated_phases
from loadlens.sinks.output import Output
from loadlens.sources.tables import read_pod_logs, read_table, read_tables


def run_to_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the main pipeline, from run plans to each sequence's latency and GPU utilisation.

    Only jobs that match a valid planned phase are included. Writes ``accepted_phases``,
    ``planned_results``, ``planned_live_metrics`` and ``sequence_summary``. Rejected rows go to
    ``rejected/phases`` and ``rejected/client_jobs``. A rerun overwrites all of these tables.
    """
    sink = Output(spark, output)
    runs, plans = read_tables(spark, source, "load_runs", "run_plans")
    launched_jobs, polls, roles = _read_jobs_polls_and_roles(spark, source)
    jobs, rejected_jobs = split_jobs_by_plan(launched_jobs, planned_phases(runs, plans))
    logs = read_pod_logs(spark, source)

    with cached(poll_measures(spark, source)) as measures:
        results = client_results(jobs, polls, measures, logs)
        live_metrics = live_rows(jobs, polls, roles, measures)
        stored_results, stored_live_metrics, *_ = run_concurrently(
            lambda: sink.replace("planned_results", results, RESULTS.layout),
            lambda: sink.replace("planned_live_metrics", live_metrics, LIVE.layout),
            lambda: write_validated_phases(plans, sink),
            lambda: sink.set_aside("client_jobs", rejected_jobs),
        )
    return sink.replace(
        "sequence_summary", summarise_sequences(stored_results, stored_live_metrics)
    )


def collect_client_results(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store a result row for each client of each finished job.

    Upserts new and changed rows into ``client_results``. Writes ``rejected/pod_logs`` and
    ``rejected/metric_responses``.
    """
    return collect_results(*_read_result_inputs(spark, source), Output(spark, output))


def resume_collection(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Resume an interrupted collection of client results, and count existing and added rows."""
    return resume_results(*_read_result_inputs(spark, source), Output(spark, output))


def collect_live_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the running pod counts and polled measures of each open poll.

    Upserts new and changed rows into ``live_metrics``. Writes ``rejected/job_polls`` and
    ``rejected/metric_responses``.
    """
    sink = Output(spark, output)
    jobs, polls, roles = _read_jobs_polls_and_roles(spark, source)
    responses = read_table(spark, source, "metric_responses")
    with cached(reply_readings(decode_replies(responses))) as readings:
        live_metrics = live_rows(jobs, polls, roles, pivot_measures_by_poll(readings))
        stored_live_metrics, *_ = run_concurrently(
            lambda: LIVE.merge(sink, live_metrics),
            lambda: sink.set_aside("job_polls", find_orphan_rows(polls, jobs)),
            lambda: sink.set_aside("metric_responses", rejected_replies(readings)),
        )
    return stored_live_metrics


def export_run_folders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export a results file and a live metrics file per repetition, and return the manifest.

    Writes the files to ``results/NAMESPACE/RUN/SEQUENCE/`` and the manifest to ``exported_files``.
    """
    sink = Output(spark, output)
    jobs, polls, roles = _read_jobs_polls_and_roles(spark, source)
    files = plan_export_files(read_table(spark, source, "load_runs"), jobs)
    with cached(poll_measures(spark, source)) as measures:
        results = client_results(jobs, polls, measures, read_pod_logs(spark, source))
        live_metrics = live_rows(jobs, polls, roles, measures)
        return sink.replace(
            "exported_files", export_files(files, results, live_metrics, sink)
        )


def live_row_loss(spark: SparkSession, source: str) -> DataFrame:
    """Count the polls dropped from each job's live metrics, and the nulls in each measure."""
    jobs, polls = read_tables(spark, source, "client_jobs", "job_polls")
    return count_dropped_polls(jobs, polls, poll_measures(spark, source))


def reconcile_live_measures(spark: SparkSession, source: str) -> DataFrame:
    """Check each job's polled measures against those recomputed from scraped samples."""
    jobs, polls, metric_samples = read_tables(
        spark, source, "client_jobs", "job_polls", "metric_samples"
    )
    return reconcile_measures(jobs, polls, poll_measures(spark, source), metric_samples)


def warm_up_bias(spark: SparkSession, source: str) -> DataFrame:
    """Compute the bias in each job's polled means caused by the preceding load."""
    jobs, polls = read_tables(spark, source, "client_jobs", "job_polls")
    return compute_warm_up_bias(jobs, polls, poll_measures(spark, source))


def job_validity(
    spark: SparkSession, source: str, max_spread_s: float = 5.0
) -> DataFrame:
    """Check that each job ran as configured and in isolation, and report its first failed check."""
    source_tables = read_tables(
        spark, source, "client_jobs", "job_polls", "pod_snapshots", "barrier_replies"
    )
    return validate_jobs(*source_tables, read_pod_logs(spark, source), max_spread_s)


def _read_jobs_polls_and_roles(spark: SparkSession, source: str) -> list[DataFrame]:
    jobs, polls, snapshots = read_tables(
        spark, source, "client_jobs", "job_polls", "pod_snapshots"
    )
    return [jobs, polls, extract_pod_roles(snapshots)]


def _read_result_inputs(spark: SparkSession, source: str) -> list[DataFrame]:
    source_tables = read_tables(
        spark, source, "client_jobs", "job_polls", "metric_responses"
    )
    return [*source_tables, read_pod_logs(spark, source)]
