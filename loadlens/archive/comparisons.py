"""Compare sequence summaries within a run and across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    struct,
    substring,
    try_divide,
    var_samp,
    zeroifnull,
)

from loadlens.archive.formats import FOLDER, RUN_KEY
from loadlens.domain import RUN_PREFIX
from loadlens.functions.numbers import safe_divide
from loadlens.operators.ordered import with_previous_row
from loadlens.operators.ranks import nearest_rank, values_at_ranks
from loadlens.operators.skyline import mark_pareto_optimal
from loadlens.plans.names import NamingConvention

# Round means before comparing them, so that floating-point summation order can't break a tie.
_COMPARISON_DECIMALS = 6


def flag_pareto_optimal(summaries: DataFrame) -> DataFrame:
    """Flag sequences that are Pareto-optimal in latency and GPU utilisation, per run and namespace."""
    points = summaries.select(
        *FOLDER,
        col("avg_latency_ms_mean").alias("latency_ms"),
        col("gpu_util_percent_mean").alias("gpu_util_percent"),
    ).dropna()
    objectives = {
        "cost": F.round("latency_ms", _COMPARISON_DECIMALS),
        "gain": F.round("gpu_util_percent", _COMPARISON_DECIMALS),
    }
    flagged_by_run = mark_pareto_optimal(
        points, "best_in_run", keys=RUN_KEY, **objectives
    )
    return mark_pareto_optimal(
        flagged_by_run, "best_in_namespace", keys=["namespace"], **objectives
    )


def compare_autoscaling_to_fixed(
    repetitions: DataFrame, naming: NamingConvention
) -> DataFrame:
    """Compare autoscaling with each fixed-size fleet in the same run.

    Differences are autoscaled minus fixed. ``latency_t`` is Welch's t-statistic for latency.
    """
    sequence_stats = repetitions.groupBy(*FOLDER).agg(
        struct(
            avg("avg_latency_ms").alias("latency"),
            try_divide(var_samp("avg_latency_ms"), count("avg_latency_ms")).alias(
                "noise"
            ),
            avg("gpu_util_percent").alias("gpu"),
        ).alias("means")
    )
    baselines = sequence_stats.filter(col("sequence") == naming.autoscaled).select(
        *RUN_KEY, col("means").alias("autoscaled")
    )
    autoscaled = col("autoscaled")
    fixed = col("means")
    latency_diff = autoscaled.latency - fixed.latency
    return (
        sequence_stats.filter(col("sequence").startswith(naming.fixed_prefix))
        .join(baselines, list(RUN_KEY))
        .select(
            *FOLDER,
            latency_diff.alias("latency_gap_ms"),
            safe_divide(autoscaled.latency, fixed.latency).alias("latency_ratio"),
            (autoscaled.gpu - fixed.gpu).alias("gpu_gap_points"),
            safe_divide(latency_diff, sqrt(autoscaled.noise + fixed.noise)).alias(
                "latency_t"
            ),
        )
    )


def compare_consecutive_runs(summaries: DataFrame) -> DataFrame:
    """Compare each sequence with its previous valid run in the same namespace."""
    latency_col = "avg_latency_ms_mean"
    gpu_col = "gpu_util_percent_mean"
    valid_runs = summaries.filter(
        col("run_name").startswith(RUN_PREFIX) & (col(latency_col) > 0)
    )
    run_day = substring("run_name", 1, len(f"{RUN_PREFIX}YYYYmmdd"))
    previous = col("previous")
    return with_previous_row(
        valid_runs,
        [latency_col, gpu_col],
        keys=["namespace", "sequence"],
        order=["run_name"],
        block=run_day,
    ).select(
        *FOLDER,
        col(latency_col).alias("latency_ms"),
        previous.run_name.alias("previous_run"),
        (col(latency_col) / previous[latency_col] - 1).alias("latency_change"),
        (col(gpu_col) - previous[gpu_col]).alias("gpu_change_points"),
    )


def aggregate_by_load(live_rows: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and mean GPU utilisation by running client and server count."""
    group_keys = ["namespace", "running_clients", "running_servers"]
    active_rows = live_rows.filter(
        (col("running_clients") > 0) & (col("running_servers") > 0)
    )
    percentiles = {f"latency_p{percent}": nearest_rank(percent) for percent in (50, 95)}
    return (
        active_rows.groupBy(*group_keys)
        .agg(
            count("*").alias("points"),
            (avg("gpu_util") * 100).alias("gpu_util_percent"),
        )
        .join(
            values_at_ranks(active_rows, group_keys, "total_latency", percentiles),
            group_keys,
            "left",
        )
        .select(
            *group_keys,
            "points",
            zeroifnull("size").alias("latency_points"),
            *percentiles,
            "gpu_util_percent",
        )
    )
