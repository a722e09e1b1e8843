"""Wait times before load begins: server readiness and the client start barrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_count,
    try_divide,
    when,
    zeroifnull,
)

from loadlens.cluster.status import compute_job_status
from loadlens.functions.clock import seconds_between
from loadlens.operators.joins import look_up

# The pattern a waiting client counts in the raw pod list. Clients match line by line, so the
# whitespace classes exclude line feeds.
RUNNING_PHASE_PATTERN = r'"phase"[ \t\x0B\f\r]*:[ \t\x0B\f\r]*"Running"'


def compute_server_waits(replica_polls: DataFrame) -> DataFrame:
    """Compute how long the deployment took to reach each desired replica count before a job.

    A drain completes when no replicas remain; scaling completes when at least the desired number
    are available.
    """
    desired = col("wanted")
    available = zeroifnull("available")
    is_ready = when(desired == 0, available == 0).otherwise(available >= desired)
    return (
        replica_polls.distinct()
        .groupBy(
            "job_id",
            "wanted",
            when(desired == 0, "drain").otherwise("scale").alias("step"),
        )
        .agg(
            count("*").alias("readings"),
            F.min("ts").alias("started_at"),
            F.min(when(is_ready, col("ts"))).alias("ready_at"),
            F.max("ts").alias("last_read_at"),
        )
        .withColumn("wait_s", seconds_between("started_at", "ready_at"))
    )


def compute_barrier_waits(barrier_replies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Compute when each client first saw all of its job's clients running and began sending load.

    The raw body is matched the same way as in the client, so a truncated reply can still release
    a pod.
    """
    running_count = zeroifnull(regexp_count("body", lit(RUNNING_PHASE_PATTERN)))
    all_running = col("running") >= col("n_clients")
    return (
        barrier_replies.select(
            "job_id", "pod_name", "ts", running_count.alias("running")
        )
        .distinct()
        .transform(look_up, jobs.select("job_id", "n_clients"), ["job_id"])
        .groupBy("job_id", "pod_name")
        .agg(
            count("*").alias("replies"),
            F.max("running").alias("max_running"),
            F.min("ts").alias("first_asked_at"),
            F.min(when(all_running, col("ts"))).alias("released_at"),
            F.max("ts").alias("last_asked_at"),
        )
        .withColumn("wait_s", seconds_between("first_asked_at", "released_at"))
    )


def with_release_lag(barrier_waits: DataFrame) -> DataFrame:
    """Add ``lag_s``, the seconds between the job's first barrier release and each client's."""
    first_releases = barrier_waits.groupBy("job_id").agg(
        F.min("released_at").alias("first_release")
    )
    return look_up(barrier_waits, first_releases, ["job_id"]).select(
        *barrier_waits.columns,
        seconds_between("first_release", "released_at").alias("lag_s"),
    )


def compute_time_budgets(
    jobs: DataFrame, polls: DataFrame, server_waits: DataFrame, barrier_waits: DataFrame
) -> DataFrame:
    """Sum server waits, barrier waits and job durations per run.

    The waits come from :func:`compute_server_waits` and :func:`compute_barrier_waits`. A job's
    barrier time is the longest wait of its clients, and is included in its duration. Jobs and waits
    with no observed end are measured up to their last poll, so their times are lower bounds.
    ``unended_jobs``, ``unended_server_waits`` and ``unreleased_pods`` count these cases.
    """
    server_wait_s = seconds_between("started_at", coalesce("ready_at", "last_read_at"))
    server_stats = server_waits.groupBy("job_id").agg(
        F.sum(when(col("step") == "drain", server_wait_s)).alias("drain_s"),
        F.sum(when(col("step") == "scale", server_wait_s)).alias("scale_s"),
        count_if(isnull("ready_at")).alias("unended_server_waits"),
    )
    barrier_wait_s = seconds_between(
        "first_asked_at", coalesce("released_at", "last_asked_at")
    )
    barrier_stats = barrier_waits.groupBy("job_id").agg(
        F.max(barrier_wait_s).alias("barrier_s"),
        count_if(isnull("released_at")).alias("unreleased_pods"),
    )

    def sum_columns(*col_names: str) -> list[Column]:
        return [F.sum(zeroifnull(name)).alias(name) for name in col_names]

    end_time = coalesce("finished_at", "last_poll_at")
    preparation_s = col("drain_s") + col("scale_s")
    return (
        jobs.join(compute_job_status(jobs, polls), "job_id", "left")
        .withColumn("job_s", seconds_between("created_at", end_time))
        .join(server_stats, "job_id", "left")
        .join(barrier_stats, "job_id", "left")
        .groupBy("run_id")
        .agg(
            count("*").alias("jobs"),
            *sum_columns("drain_s", "scale_s", "barrier_s", "job_s"),
            count_if(isnull("finished_at")).alias("unended_jobs"),
            *sum_columns("unended_server_waits", "unreleased_pods"),
        )
        .withColumn(
            "preparation_share", try_divide(preparation_s, preparation_s + col("job_s"))
        )
    )
