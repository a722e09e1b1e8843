"""Derive the completion status of load jobs from their status polls.

A poll is *terminal* if exactly ``n_clients`` pods have succeeded, or at least that many have failed.
Any other poll is *open*: the harness goes on to collect measurements for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from loadlens.functions.clock import seconds_between
from loadlens.operators.joins import look_up

SUCCEEDED = "succeeded"


def ending() -> Column:
    """Return a poll's terminal status given its job's ``n_clients``, or null for an open poll."""
    n_clients = col("n_clients")
    return when(zeroifnull("succeeded") == n_clients, SUCCEEDED).when(
        zeroifnull("failed") >= n_clients, "failed"
    )


def get_finished_jobs(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the jobs that have at least one terminal poll."""
    pod_counts = polls.select(
        col("job_id").alias("polled_job"), "succeeded", "failed"
    ).distinct()
    join_condition = (col("job_id") == col("polled_job")) & ending().isNotNull()
    return jobs.join(pod_counts, join_condition, "left_semi")


def open_polls(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the deduplicated open polls of known jobs, with all job columns."""
    job_polls = look_up(polls.dropDuplicates(["poll_id"]), jobs, ["job_id"])
    return job_polls.filter(ending().isNull()).select("poll_id", "ts", *jobs.columns)


def find_orphan_rows(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the rows whose ``job_id`` is not in ``jobs``, with ``reason`` set to ``unknown_job``."""
    known_jobs = jobs.select("job_id", lit(True).alias("_known"))
    orphans = look_up(df, known_jobs, ["job_id"], "left").filter(isnull("_known"))
    return orphans.select(*df.columns, lit("unknown_job").alias("reason"))


def compute_job_status(
    jobs: DataFrame, polls: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each polled job's status from its first terminal poll, or else its last poll.

    Only min and max aggregates are used, so duplicates and row order don't affect the status.
    ``extra_aggs`` are additional aggregates over the job's polls.
    """
    poll = struct(
        "ts",
        "poll_id",
        ending().alias("ending"),
        zeroifnull("succeeded").alias("succeeded"),
        zeroifnull("failed").alias("failed"),
    )
    first_terminal_poll = F.min(when(ending().isNotNull(), poll))
    status_poll = coalesce("_first_ending", "_last")
    return (
        look_up(polls, jobs.select("job_id", "n_clients"), ["job_id"])
        .groupBy("job_id")
        .agg(
            first_terminal_poll.alias("_first_ending"),
            F.max(poll).alias("_last"),
            *extra_aggs,
        )
        .withColumns(
            {
                "status": coalesce(status_poll.ending, lit("incomplete")),
                "succeeded": status_poll.succeeded,
                "failed": status_poll.failed,
                "finished_at": col("_first_ending.ts"),
                "last_poll_at": col("_last.ts"),
            }
        )
        .drop("_first_ending", "_last")
    )


def compute_job_outcomes(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the status, duration and poll count of every job, including those never polled."""
    job_statuses = compute_job_status(
        jobs, polls.dropDuplicates(["poll_id"]), count("*").alias("polls")
    )
    return jobs.join(job_statuses, "job_id", "left").select(
        "job_id",
        coalesce("status", lit("unpolled")).alias("status"),
        zeroifnull("succeeded").alias("succeeded"),
        zeroifnull("failed").alias("failed"),
        "finished_at",
        seconds_between("created_at", "finished_at").alias("duration_s"),
        zeroifnull("polls").alias("polls"),
    )
