"""Autoscaling response and GPU cost, derived from server counts over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when, zeroifnull

from loadlens.cluster.pods import server_counts
from loadlens.cluster.status import SUCCEEDED, compute_job_status
from loadlens.domain import AUTOSCALED, PHASE_KEY, REPETITION_KEY
from loadlens.functions.clock import seconds_between, time_block
from loadlens.operators.joins import look_up
from loadlens.operators.ordered import MIN, SUM, count_steps, summarise_steps


def compute_scaling_reactions(
    jobs: DataFrame, polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute scaling event counts, reaction times and server counts per autoscaled job."""
    autoscaled_jobs = jobs.filter(col("mode") == AUTOSCALED).select(
        "job_id", "created_at"
    )
    servers_per_poll = (
        polls.dropDuplicates(["poll_id"])
        .join(server_counts(snapshots), "poll_id")
        .transform(look_up, autoscaled_jobs, ["job_id"])
    )
    earliest_peak = struct((-col("running_servers")).alias("minus_servers"), "ts")
    return summarise_steps(
        servers_per_poll,
        keys=["job_id", "created_at"],
        point=struct("ts", "poll_id", "running_servers"),
        block=time_block("ts"),
        steps={
            "ups": count_steps(_is_scale_up),
            "downs": count_steps(lambda before, after: _is_scale_up(after, before)),
            "first_up": (
                MIN,
                lambda before, after: when(_is_scale_up(before, after), after.ts),
            ),
        },
        totals={"peak": (MIN, earliest_peak)},
    ).select(
        "job_id",
        col("first.running_servers").alias("first_servers"),
        (-col("peak.minus_servers")).alias("peak_servers"),
        col("last.running_servers").alias("last_servers"),
        "ups",
        "downs",
        seconds_between("created_at", "first_up").alias("first_up_s"),
        seconds_between("created_at", "peak.ts").alias("peak_s"),
    )


def compute_repetition_costs(
    phases: DataFrame, jobs: DataFrame, polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Sum GPU seconds and requests per repetition, over the planned jobs that succeeded.

    Each server has one GPU. Servers listed at a poll count as allocated until the job's next poll.
    """
    gpu_usage = summarise_steps(
        polls.dropDuplicates(["poll_id"]).join(
            server_counts(snapshots), "poll_id", "left"
        ),
        keys=["job_id"],
        point=struct("ts", "poll_id", "running_servers"),
        block=time_block("ts"),
        steps={"gpu_seconds": (SUM, _gpu_seconds)},
    )
    succeeded_jobs = compute_job_status(jobs, polls).filter(col("status") == SUCCEEDED)
    return (
        jobs.join(succeeded_jobs, "job_id", "left_semi")
        .join(gpu_usage, "job_id")
        .join(phases.select(*PHASE_KEY, "request_count"), list(PHASE_KEY))
        .groupBy(*REPETITION_KEY)
        .agg(
            count("*").alias("jobs"),
            F.sum("gpu_seconds").alias("gpu_seconds"),
            F.sum(col("n_clients").cast("bigint") * col("request_count")).alias(
                "requests"
            ),
        )
        .withColumn(
            "gpu_seconds_per_1000", try_divide(col("gpu_seconds") * 1000, "requests")
        )
    )


def _is_scale_up(before: Column, after: Column) -> Column:
    return after.running_servers > before.running_servers


def _gpu_seconds(before: Column, after: Column) -> Column:
    return zeroifnull(before.running_servers * seconds_between(before.ts, after.ts))
