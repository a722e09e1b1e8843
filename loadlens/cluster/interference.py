"""Detect overlapping jobs and leftover pods that may have affected a job's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, isnull, least, when

from loadlens.cluster.pods import JOB_LABEL, RUNNING
from loadlens.functions.clock import seconds_between
from loadlens.operators.intervals import overlap_counts, overlapping_pairs
from loadlens.operators.joins import look_up


def find_job_overlaps(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Find pairs of jobs from different runs that ran concurrently in the same namespace."""
    return overlapping_pairs(_job_intervals(jobs, polls)).select(
        least("earlier_id", "later_id").alias("job_id"),
        greatest("earlier_id", "later_id").alias("other_job_id"),
        col("scope").alias("namespace"),
        col("start").alias("overlap_start"),
        col("end").alias("overlap_end"),
        seconds_between("start", "end").alias("overlap_s"),
    )


def count_overlapping_jobs(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Count each job's overlaps, as defined by :func:`find_job_overlaps`, in ``rival_jobs``."""
    counts = overlap_counts(_job_intervals(jobs, polls))
    return counts.withColumnsRenamed({"id": "job_id", "overlaps": "rival_jobs"})


def find_leftover_pods(
    jobs: DataFrame, polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find jobs whose pod listings still contained client pods of an earlier job.

    Terminated pods only indicate delayed clean-up; ``running_pods`` were also sending load. Pods
    of unknown jobs are included, and pods of jobs launched later are excluded.
    """
    client_pods = snapshots.select(
        "poll_id", "pod_name", "phase", col("labels")[JOB_LABEL].alias("owner")
    ).dropna(subset="owner")
    job_polls = look_up(polls.dropDuplicates(["poll_id"]), jobs, ["job_id"])
    owner_creation_times = jobs.groupBy(
        "namespace", col("job_name").alias("owner")
    ).agg(F.min("created_at").alias("owner_created_at"))
    running_pod = when(col("phase") == RUNNING, col("pod_name"))
    return (
        look_up(client_pods, job_polls, ["poll_id"])
        .filter(col("owner") != col("job_name"))
        .transform(look_up, owner_creation_times, ["namespace", "owner"], "left")
        .filter(
            isnull("owner_created_at") | (col("owner_created_at") <= col("created_at"))
        )
        .groupBy("job_id")
        .agg(
            count_distinct("pod_name").alias("pods"),
            count_distinct(running_pod).alias("running_pods"),
            F.max("ts").alias("last_seen"),
            F.max(seconds_between("created_at", "ts")).alias("lingered_s"),
        )
    )


def _job_intervals(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each job as an interval from its creation to its last poll."""
    last_polls = polls.groupBy("job_id").agg(F.max("ts").alias("end"))
    return (
        jobs.join(last_polls, "job_id")
        .filter(col("end") > col("created_at"))
        .select(
            col("job_id").alias("id"),
            col("namespace").alias("scope"),
            col("run_id").alias("owner"),
            col("created_at").alias("start"),
            "end",
        )
    )
