"""Load balance across the servers of each job.

One saturated GPU and three idle ones have the same mean utilisation as four at 25%, but far worse
latency. Comparing modes shows whether the proxy balances load better than client-side server
selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, count_if, isnotnull, when

from loadlens.operators.intervals import join_points_to_intervals
from loadlens.timeseries.gpu import utilisation_rows
from loadlens.timeseries.samples import select_valid_samples


def get_job_intervals(jobs: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each polled job's interval, from creation (``start``) to its last poll (``end``)."""
    end_times = polls.groupBy("job_id").agg(F.max("ts").alias("end"))
    start_times = jobs.select(
        "job_id", "mode", "namespace", col("created_at").alias("start")
    )
    return start_times.join(end_times, "job_id")


def compute_server_utilisation(
    job_intervals: DataFrame, metric_samples: DataFrame
) -> DataFrame:
    """Compute the mean ``utilisation`` and an ``is_idle`` flag per job and ``pod``.

    Samples don't identify the job that caused the load, so a sample counts towards every job
    active in its namespace at that time.
    """
    samples = (
        select_valid_samples(utilisation_rows(metric_samples), "pod")
        .groupBy("ts", "namespace", "label_set")
        .agg(F.max("pod").alias("pod"), F.max("value").alias("value"))
        .filter(isnotnull("pod"))
        .drop("label_set")
    )
    return (
        join_points_to_intervals(samples, job_intervals, ["namespace"])
        .groupBy("job_id", "mode", "pod")
        .agg(
            avg("value").alias("utilisation"),
            bool_and(col("value") == 0).alias("is_idle"),
        )
    )


def compute_load_balance(server_utilisation: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_server_utilisation` per job.

    ``imbalance`` is the ratio of maximum to mean utilisation, so 1 means an even load.
    """
    mean_util = avg("utilisation")
    max_util = F.max("utilisation")
    return server_utilisation.groupBy("job_id", "mode").agg(
        count("*").alias("servers"),
        count_if("is_idle").alias("idle_servers"),
        F.min("utilisation").alias("min_util"),
        mean_util.alias("mean_util"),
        max_util.alias("max_util"),
        when(mean_util > 0, max_util / mean_util).alias("imbalance"),
    )
