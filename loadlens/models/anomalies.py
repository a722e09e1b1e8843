"""Anomaly detection for live measurements, using baselines for comparable load.

Each baseline is a median and a quantile-based spread, both robust to outliers. A test bed with
enough history uses its own baseline, so slow hardware isn't constantly flagged. Otherwise scoring
falls back to the fleet baseline, and for rare loads to progressively coarser groupings, so that
every value is scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    grouping_id,
    lit,
    log2,
    percentile_approx,
    struct,
)

from loadlens.collection.live import is_past_warm_up
from loadlens.domain import MEASURES
from loadlens.functions.numbers import EPSILON, is_finite
from loadlens.operators.joins import look_up

# Groups with fewer points fall back to the next coarser baseline.
MIN_BASELINE_POINTS = 30

# The interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563

# Minimum spread as a fraction of the median, to tolerate noise in near-constant series.
_MIN_RELATIVE_SPREAD = 0.02

_LOAD_COLUMNS = ["mode", "running_clients", "running_servers", "settled"]

# Grouping keys for each baseline, from most to least specific.
BASELINES = {
    "namespace": ("measure", "crowding", *_LOAD_COLUMNS, "namespace"),
    "fleet": ("measure", "crowding", *_LOAD_COLUMNS),
    "crowding": ("measure", "crowding", "mode", "settled"),
    "mode": ("measure", "mode"),
    "measure": ("measure",),
}


def unpivot_live_measures(live: DataFrame, jobs: DataFrame) -> DataFrame:
    """Unpivot live rows to one row per non-null measure, with test bed and load columns.

    Measures are aggregated over a time window, so early in a job they still reflect the previous
    load. These warm-up rows are not ``settled`` and are only compared with each other.
    """
    settings = jobs.select("job_id", "namespace", "mode", "created_at")
    enriched = look_up(live, settings, ["job_id"]).withColumn(
        "settled", is_past_warm_up()
    )
    id_columns = ["poll_id", "job_id", "run_id", "ts", "namespace", *_LOAD_COLUMNS]
    return enriched.unpivot(id_columns, list(MEASURES), "measure", "value").dropna(
        subset="value"
    )


def fit_baselines(values: DataFrame) -> DataFrame:
    """Compute ``expected`` and ``spread`` for every group of every ``baseline`` in one pass."""
    p10, median, p90 = (col("quantiles")[index] for index in range(3))
    spread = greatest(
        (p90 - p10) / _INTERDECILE_RANGE_SIGMAS,
        F.abs(median) * _MIN_RELATIVE_SPREAD,
        lit(EPSILON),
    )
    group_columns = BASELINES["namespace"]
    names_by_key_count = create_map(
        *(lit(item) for name, keys in BASELINES.items() for item in (len(keys), name))
    )
    return (
        values.filter(is_finite("value"))
        .withColumn("crowding", _clients_per_server_bucket())
        .groupingSets(list(map(list, BASELINES.values())), *group_columns)
        .agg(
            names_by_key_count[len(group_columns) - bit_count(grouping_id())].alias(
                "baseline"
            ),
            count("*").alias("points"),
            percentile_approx("value", [0.1, 0.5, 0.9], 1000).alias("quantiles"),
        )
        .filter((col("points") >= MIN_BASELINE_POINTS) | (col("baseline") == "measure"))
        .select(
            "baseline",
            *group_columns,
            "points",
            median.alias("expected"),
            spread.alias("spread"),
        )
    )


def score_values(values: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each value's most specific ``baseline`` and its ``score``, a robust z-score."""
    df = values.withColumn("crowding", _clients_per_server_bucket())
    baseline_columns = ("baseline", "expected", "spread")
    for name, keys in BASELINES.items():
        baseline = baselines.filter(col("baseline") == name)
        df = look_up(
            df,
            baseline.select(*keys, struct(*baseline_columns).alias(f"_{name}")),
            keys,
            "left",
        )
    return (
        df.withColumn("usual", coalesce(*(f"_{name}" for name in BASELINES)))
        .select(*values.columns, "usual.*")
        .withColumn("score", (col("value") - col("expected")) / col("spread"))
    )


def detect_anomalies(
    values: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Return values whose absolute score exceeds ``threshold``, plus all non-finite values."""
    scored = score_values(values, baselines)
    return scored.filter((F.abs("score") > threshold) | ~is_finite("value"))


def _clients_per_server_bucket() -> Column:
    """Bucket the number of running clients per server on a log2 scale."""
    clients_per_server = greatest("running_clients", lit(1)) / greatest(
        "running_servers", lit(1)
    )
    return F.round(log2(clients_per_server)).cast("int")
