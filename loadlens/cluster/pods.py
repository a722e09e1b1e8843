"""Pod counts per poll and pod lifecycle histories, derived from pod listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from loadlens.functions.clock import seconds_between, time_block
from loadlens.operators.joins import look_up
from loadlens.operators.ordered import MIN, SUM, count_steps, summarise_steps

# Pod labels that identify a job's clients and the inference servers.
JOB_LABEL = "job-name"
COMPONENT_LABEL = "app.kubernetes.io/component"
SERVER_COMPONENT = "triton"

RUNNING = "Running"
PENDING = "Pending"


def extract_pod_roles(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Project each listed pod to its role columns, so that label maps are never shuffled.

    ``client_of`` is the job name of a running client. A server is ``serving`` while it runs and
    ``starting`` while it is pending. Any ``extra_cols`` are appended.
    """
    labels, phase = col("labels"), col("phase")
    is_server = labels[COMPONENT_LABEL].eqNullSafe(SERVER_COMPONENT)
    return snapshots.select(
        "poll_id",
        "pod_name",
        when(phase == RUNNING, labels[JOB_LABEL]).alias("client_of"),
        (is_server & phase.eqNullSafe(RUNNING)).alias("serving"),
        (is_server & phase.eqNullSafe(PENDING)).alias("starting"),
        *extra_cols,
    )


def count_pod_roles(roles: DataFrame) -> DataFrame:
    """Count distinct :func:`extract_pod_roles` rows per listing and ``client_of``, before joins."""
    return (
        roles.distinct()
        .groupBy("poll_id", "client_of")
        .agg(
            count("*").alias("pods"),
            count_if("serving").alias("serving"),
            count_if("starting").alias("starting"),
        )
    )


def count_pods_per_listing(
    roles: DataFrame, jobs: DataFrame, polls: DataFrame
) -> DataFrame:
    """Count each listing's pods by role, given the output of :func:`extract_pod_roles`.

    ``running_clients`` includes only the polled job's own pods, so it is null if the poll or its
    job is unknown.
    """
    job_polls = look_up(polls.dropDuplicates(["poll_id"]), jobs, ["job_id"], "left")
    job_name = col("job_name")
    client_count = when(col("client_of") == job_name, col("pods")).when(
        job_name.isNotNull(), 0
    )
    return (
        count_pod_roles(roles)
        .join(job_polls, "poll_id", "left")
        .groupBy("poll_id", "job_id", "ts")
        .agg(
            F.sum("pods").cast("int").alias("pods"),
            F.sum(client_count).cast("int").alias("running_clients"),
            F.sum("serving").cast("int").alias("running_servers"),
            F.sum("starting").cast("int").alias("starting_servers"),
        )
    )


def server_sightings(snapshots: DataFrame) -> DataFrame:
    """Return distinct running ``server`` pods per listing; other pods collapse to one null row."""
    server = when(col("serving"), col("pod_name"))
    return (
        extract_pod_roles(snapshots)
        .select("poll_id", server.alias("server"))
        .distinct()
    )


def server_counts(snapshots: DataFrame) -> DataFrame:
    """Count ``running_servers`` per listing, for callers that don't need client counts."""
    server_count = count("server").cast("int")
    return (
        server_sightings(snapshots)
        .groupBy("poll_id")
        .agg(server_count.alias("running_servers"))
    )


def build_pod_histories(snapshots: DataFrame) -> DataFrame:
    """Return one row per pod with first and last seen times, start-up time and phase changes."""
    pod_key = ["namespace", "pod_name"]
    observations = snapshots.select(
        *pod_key, "ts", "poll_id", coalesce("phase", lit("Unknown")).alias("phase")
    ).distinct()
    return summarise_steps(
        observations,
        keys=pod_key,
        point=struct("ts", "poll_id", "phase"),
        block=time_block("ts"),
        steps={
            "phase_changes": count_steps(
                lambda before, after: before.phase != after.phase
            )
        },
        totals={
            "sightings": (SUM, lit(1)),
            "first_running": (MIN, when(col("phase") == RUNNING, col("ts"))),
        },
    ).select(
        *pod_key,
        "sightings",
        col("first.ts").alias("first_seen"),
        col("last.ts").alias("last_seen"),
        "first_running",
        seconds_between("first.ts", "first_running").alias("startup_s"),
        col("last.phase").alias("last_phase"),
        "phase_changes",
    )
