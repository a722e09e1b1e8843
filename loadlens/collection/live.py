"""Live metrics: running pod counts and the three measures at each open poll of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when, zeroifnull

from loadlens.cluster.pods import count_pod_roles
from loadlens.cluster.status import open_polls
from loadlens.domain import AUTOSCALED, MEASURES, REPETITION_KEY
from loadlens.execution import estimate_partitions_if_large
from loadlens.functions.clock import floor_time, seconds_between
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow
from loadlens.sinks.upserts import DELETE_FLAG_COLUMN
from loadlens.timeseries.gpu import sliding_utilisation
from loadlens.timeseries.proxy import (
    DEFAULT_RELEASE,
    namespace_latencies,
    series_traffic,
    sized_for_counters,
)

_POLL_COLUMNS = ("poll_id", "job_id", *REPETITION_KEY, "ts")
_VALUE_COLUMNS = ("running_clients", "running_servers", *MEASURES)


def has_required_measures() -> Column:
    """Check whether an open poll has the measures required for a live row.

    Autoscaled jobs run behind the proxy, where all three measures exist, so a poll missing any is
    dropped. Without the proxy two of them are never available, so every poll is kept.
    """
    null_count = sum(isnull(name).cast("int") for name in MEASURES)
    return (col("mode") != AUTOSCALED) | (null_count == 0)


def is_past_warm_up() -> Column:
    """Check whether a poll's lookback window lies entirely after its job's ``created_at``."""
    return seconds_between("created_at", "ts") >= DEFAULT_WINDOW.range_s


def filter_running_pods(roles: DataFrame) -> DataFrame:
    """Filter pod roles to the running servers and clients counted in live rows."""
    return roles.filter(col("serving") | isnotnull("client_of"))


def live_rows(
    jobs: DataFrame, polls: DataFrame, roles: DataFrame, measures: DataFrame
) -> DataFrame:
    """Build live rows from pod ``roles`` and the ``measures`` recorded at each poll."""
    pod_counts = _with_running_pod_counts(open_polls(jobs, polls), roles)
    return (
        with_polled_measures(pod_counts, measures)
        .filter(has_required_measures())
        .select(*_POLL_COLUMNS, *_VALUE_COLUMNS)
    )


def recompute_live_rows(
    jobs: DataFrame,
    polls: DataFrame,
    roles: DataFrame,
    metric_samples: DataFrame,
    release: str = DEFAULT_RELEASE,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build live rows with measures recomputed from scraped samples, plus their ``window_end``.

    A poll missing a required measure is flagged for deletion, since it may have a stored row.
    """
    open_job_polls = open_polls(jobs, polls)
    pruned_window = window.only_at(open_job_polls.select("namespace", "ts"))
    pod_counts = _with_running_pod_counts(open_job_polls, roles)
    recomputed = with_recomputed_measures(
        pod_counts, metric_samples, release, pruned_window, poll_count=polls.count()
    )
    return recomputed.select(
        *_POLL_COLUMNS,
        "window_end",
        *_VALUE_COLUMNS,
        (~has_required_measures()).alias(DELETE_FLAG_COLUMN),
    )


def with_polled_measures(polls: DataFrame, measures: DataFrame) -> DataFrame:
    """Add the three measures returned by the metrics server at each poll."""
    return polls.join(measures, ["job_id", "poll_id"], "left")


def with_recomputed_measures(
    polls: DataFrame,
    metric_samples: DataFrame,
    release: str = DEFAULT_RELEASE,
    window: SlidingWindow = DEFAULT_WINDOW,
    poll_count: int | None = None,
) -> DataFrame:
    """Add the three measures from the namespace's latest completed window as of each poll.

    Spark shuffles the polls to match the windows' partitioning, so the partition count must suit
    both sides of the join. An approximate ``poll_count`` avoids an extra pass to count the polls.
    """
    join_keys = ["namespace", "window_end"]
    windowed_polls = polls.withColumn("window_end", floor_time("ts", window.step_s))
    sized_window = sized_for_counters(window, metric_samples)
    poll_count = polls.count() if poll_count is None else poll_count
    partition_estimates = sized_window.roll_up_tasks, estimate_partitions_if_large(
        polls.sparkSession, poll_count
    )
    num_partitions = max(filter(None, partition_estimates), default=None)
    latencies = namespace_latencies(
        series_traffic(metric_samples, release, sized_window), num_partitions
    )
    utilisation = sliding_utilisation(metric_samples, window)
    return windowed_polls.join(
        latencies.select(*join_keys, "envoy_overhead", "total_latency"),
        join_keys,
        "left",
    ).join(utilisation.select(*join_keys, "gpu_util"), join_keys, "left")


def _with_running_pod_counts(polls: DataFrame, roles: DataFrame) -> DataFrame:
    job_client_pods = when(col("client_of") == col("job_name"), col("pods"))
    return (
        polls.join(count_pod_roles(filter_running_pods(roles)), "poll_id", "left")
        .groupBy(*_POLL_COLUMNS, "namespace", "mode")
        .agg(
            zeroifnull(F.sum(job_client_pods)).cast("int").alias("running_clients"),
            zeroifnull(F.sum("serving")).cast("int").alias("running_servers"),
        )
    )
