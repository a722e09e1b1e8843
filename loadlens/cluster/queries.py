"""Queries on the behaviour of jobs, pods and servers during load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.cluster.balance import (
    get_job_intervals,
    compute_load_balance,
    compute_server_utilisation,
)
from loadlens.cluster.interference import find_job_overlaps, find_leftover_pods
from loadlens.cluster.pods import (
    count_pods_per_listing,
    build_pod_histories,
    extract_pod_roles,
)
from loadlens.cluster.servers import compute_repetition_costs, compute_scaling_reactions
from loadlens.cluster.status import compute_job_outcomes
from loadlens.cluster.waits import (
    compute_barrier_waits,
    compute_server_waits,
    compute_time_budgets,
    with_release_lag,
)
from loadlens.plans.phases import planned_phases
from loadlens.sources.tables import read_table, read_tables

_LISTING_TABLES = ("client_jobs", "job_polls", "pod_snapshots")


def job_completion(spark: SparkSession, source: str) -> DataFrame:
    """Report the completion status and finish time of each load job."""
    return compute_job_outcomes(*read_tables(spark, source, "client_jobs", "job_polls"))


def running_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the clients and servers that were running at each poll."""
    jobs, polls, snapshots = read_tables(spark, source, *_LISTING_TABLES)
    return count_pods_per_listing(extract_pod_roles(snapshots), jobs, polls).drop(
        "starting_servers"
    )


def pod_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Report each pod's first and last seen times, start-up time and final phase."""
    return build_pod_histories(read_table(spark, source, "pod_snapshots"))


def barrier_release(spark: SparkSession, source: str) -> DataFrame:
    """Report when each client left the start barrier and its lag behind the job's first client."""
    replies, jobs = read_tables(spark, source, "barrier_replies", "client_jobs")
    return with_release_lag(
        compute_barrier_waits(replies, jobs).drop("first_asked_at", "last_asked_at")
    )


def replica_readiness(spark: SparkSession, source: str) -> DataFrame:
    """Measure server drain and scale-up times before each job."""
    return compute_server_waits(read_table(spark, source, "replica_polls")).drop(
        "last_read_at"
    )


def autoscale_reaction(spark: SparkSession, source: str) -> DataFrame:
    """Measure how quickly and how far the autoscaler scaled in response to each job's load."""
    return compute_scaling_reactions(*read_tables(spark, source, *_LISTING_TABLES))


def server_load_balance(spark: SparkSession, source: str) -> DataFrame:
    """Measure the load imbalance across each job's servers, which mean utilisation hides."""
    jobs, polls, metric_samples = read_tables(
        spark, source, "client_jobs", "job_polls", "metric_samples"
    )
    return compute_load_balance(
        compute_server_utilisation(get_job_intervals(jobs, polls), metric_samples)
    )


def gpu_time_cost(spark: SparkSession, source: str) -> DataFrame:
    """Compute the GPU seconds allocated to each repetition, in total and per 1000 requests."""
    phases = planned_phases(*read_tables(spark, source, "load_runs", "run_plans"))
    return compute_repetition_costs(
        phases, *read_tables(spark, source, *_LISTING_TABLES)
    )


def overlapping_jobs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of jobs from different runs that ran concurrently in the same namespace."""
    return find_job_overlaps(*read_tables(spark, source, "client_jobs", "job_polls"))


def leftover_pods(spark: SparkSession, source: str) -> DataFrame:
    """Find jobs that began before the pods of another job were cleaned up."""
    return find_leftover_pods(*read_tables(spark, source, *_LISTING_TABLES))


def run_time_budget(spark: SparkSession, source: str) -> DataFrame:
    """Break down each run's time into server restarts, barrier waits and job execution."""
    jobs, polls, replica_polls, replies = read_tables(
        spark, source, "client_jobs", "job_polls", "replica_polls", "barrier_replies"
    )
    return compute_time_budgets(
        jobs,
        polls,
        compute_server_waits(replica_polls),
        compute_barrier_waits(replies, jobs),
    )
