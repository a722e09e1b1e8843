"""Data quality checks for live metrics: dropped polls, warm-up bias and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from loadlens.cluster.status import open_polls
from loadlens.collection.live import (
    has_required_measures,
    is_past_warm_up,
    with_polled_measures,
    with_recomputed_measures,
)
from loadlens.domain import MEASURES
from loadlens.functions.clock import seconds_between, time_block
from loadlens.functions.numbers import finite_or_null
from loadlens.operators.ordered import MAX, SUM, count_rows, summarise_steps


def count_dropped_polls(
    jobs: DataFrame, polls: DataFrame, measures: DataFrame
) -> DataFrame:
    """Count each job's incomplete and dropped open polls, and find its longest gap in live rows."""
    return summarise_steps(
        with_polled_measures(open_polls(jobs, polls), measures),
        keys=["job_id"],
        point=when(has_required_measures(), struct("ts")),
        block=time_block("ts"),
        steps={
            "longest_gap_s": (MAX, lambda prev, curr: seconds_between(prev.ts, curr.ts))
        },
        totals={
            "open_polls": (SUM, lit(1)),
            "no_overhead": count_rows(isnull("envoy_overhead")),
            "no_gpu": count_rows(isnull("gpu_util")),
            "no_latency": count_rows(isnull("total_latency")),
            "dropped": count_rows(~has_required_measures()),
        },
    ).select(
        "job_id",
        "open_polls",
        "no_overhead",
        "no_gpu",
        "no_latency",
        "dropped",
        "longest_gap_s",
    )


def compute_warm_up_bias(
    jobs: DataFrame, polls: DataFrame, measures: DataFrame
) -> DataFrame:
    """Average the finite non-zero samples per job and measure, with and without the warm-up.

    A job's first samples still reflect the preceding load. ``bias`` is the difference between the
    two means, and is null for a job that ended during warm-up.
    """
    value = col("value")
    post_warm_up_value = when(col("settled"), value)
    return (
        with_polled_measures(open_polls(jobs, polls), measures)
        .withColumn("settled", is_past_warm_up())
        .unpivot(["job_id", "settled"], list(MEASURES), "measure", "value")
        .filter(finite_or_null(value) != 0)
        .groupBy("job_id", "measure")
        .agg(
            count("*").alias("samples"),
            count(post_warm_up_value).alias("settled_samples"),
            avg(value).alias("mean"),
            avg(post_warm_up_value).alias("settled_mean"),
        )
        .withColumn("bias", col("mean") - col("settled_mean"))
    )


def reconcile_measures(
    jobs: DataFrame, polls: DataFrame, measures: DataFrame, metric_samples: DataFrame
) -> DataFrame:
    """Compare the finite polled values with the recomputed ones, per job and measure."""
    polled = with_polled_measures(open_polls(jobs, polls), measures).withColumnsRenamed(
        {name: f"polled_{name}" for name in MEASURES}
    )
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            finite_or_null(f"polled_{name}").alias("live"),
            finite_or_null(name).alias("recomputed"),
        )
        for name in MEASURES
    )
    live = col("live")
    recomputed = col("recomputed")
    has_live = live.isNotNull()
    has_recomputed = recomputed.isNotNull()
    return (
        with_recomputed_measures(polled, metric_samples, poll_count=polls.count())
        .select("job_id", inline(array(*measure_structs)))
        .groupBy("job_id", "measure")
        .agg(
            count_if(has_live & has_recomputed).alias("matched"),
            count_if(has_live & ~has_recomputed).alias("only_live"),
            count_if(~has_live & has_recomputed).alias("only_recomputed"),
            count_if(~has_live & ~has_recomputed).alias("neither"),
            avg(when(has_recomputed, live)).alias("live_mean"),
            avg(when(has_live, recomputed)).alias("recomputed_mean"),
            F.max(F.abs(live - recomputed)).alias("max_abs_gap"),
        )
    )
