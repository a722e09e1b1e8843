"""Validate that jobs ran according to their launch settings, so their metrics are comparable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, when

from loadlens.cluster.interference import count_overlapping_jobs
from loadlens.cluster.pods import server_counts
from loadlens.cluster.status import SUCCEEDED, compute_job_status
from loadlens.cluster.waits import compute_barrier_waits
from loadlens.domain import BARE
from loadlens.functions.clock import seconds_between
from loadlens.reports.figures import client_reports


def validate_jobs(
    jobs: DataFrame,
    polls: DataFrame,
    snapshots: DataFrame,
    barrier_replies: DataFrame,
    logs: DataFrame,
    max_spread_s: float,
) -> DataFrame:
    """Return one row per job with diagnostics and a ``verdict``: the first failed check, or ``ok``.

    * ``not_succeeded``: the job failed, or has no recorded terminal status.
    * ``missing_reports``: fewer clients reported a latency than were launched.
    * ``wrong_fleet``: in bare mode, a pod snapshot's server count differed from ``n_servers``.
    * ``shared_test_bed``: a job from another run overlapped with it in the same namespace.
    * ``ragged_start``: clients left the start barrier more than ``max_spread_s`` apart.

    ``unreleased_pods`` counts pods with no recorded barrier release; their last reply is used as a
    lower bound on their start time. Missing snapshots or barrier replies do not fail a check.
    """
    statuses = compute_job_status(jobs, polls).select("job_id", "status")
    report_counts = (
        client_reports(logs).groupBy("job_id").agg(count("*").alias("reports"))
    )
    last_start = F.max(coalesce("released_at", "last_asked_at"))
    start_spread = seconds_between(F.min("released_at"), last_start).alias(
        "start_spread_s"
    )
    unreleased_count = count_if(isnull("released_at")).alias("unreleased_pods")
    start_stats = (
        compute_barrier_waits(barrier_replies, jobs)
        .groupBy("job_id")
        .agg(start_spread, unreleased_count)
    )

    expected_servers = col("n_servers")
    server_count_mismatch = (col("fewest_servers") != expected_servers) | (
        col("most_servers") != expected_servers
    )
    verdict = (
        when(~col("status").eqNullSafe(SUCCEEDED), "not_succeeded")
        .when(col("reports") < col("n_clients"), "missing_reports")
        .when((col("mode") == BARE) & server_count_mismatch, "wrong_fleet")
        .when(col("rival_jobs") > 0, "shared_test_bed")
        .when(col("start_spread_s") > max_spread_s, "ragged_start")
        .otherwise("ok")
    )
    diagnostic_columns = (
        "reports",
        "fewest_servers",
        "most_servers",
        "rival_jobs",
        "start_spread_s",
    )
    return (
        jobs.join(statuses, "job_id", "left")
        .join(report_counts, "job_id", "left")
        .join(_server_count_ranges(polls, snapshots), "job_id", "left")
        .join(count_overlapping_jobs(jobs, polls), "job_id", "left")
        .join(start_stats, "job_id", "left")
        .fillna(0, ["reports", "rival_jobs", "unreleased_pods"])
        .select(
            "job_id",
            "run_id",
            *diagnostic_columns,
            "unreleased_pods",
            verdict.alias("verdict"),
        )
    )


def _server_count_ranges(polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    servers = col("running_servers")
    return (
        polls.dropDuplicates(["poll_id"])
        .join(server_counts(snapshots), "poll_id")
        .groupBy("job_id")
        .agg(
            F.min(servers).alias("fewest_servers"), F.max(servers).alias("most_servers")
        )
    )
