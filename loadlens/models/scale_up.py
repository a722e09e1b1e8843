"""Predict whether an autoscaled job is about to scale up.

All features are available at poll time: whether any servers are starting, the job's clients per
running server, the fraction of its clients that are running, and the job's age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    when,
)

from loadlens.domain import AUTOSCALED
from loadlens.functions.clock import micros_between, seconds_between
from loadlens.models.layered import Layer, LayeredModel
from loadlens.operators.joins import look_up
from loadlens.sinks.output import Output

MODEL = LayeredModel(
    "scale_up_model",
    (
        Layer("overall", (), prior=0),
        Layer("pressure", ("is_starting", "pressure"), prior=3),
        Layer("progress", ("is_starting", "pressure", "activity", "age"), prior=10),
    ),
)


def autoscaled_listings(pod_counts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return per-listing pod counts for autoscaled jobs, with run, client count and creation time."""
    autoscaled_jobs = jobs.filter(col("mode") == AUTOSCALED)
    enriched = look_up(pod_counts, autoscaled_jobs, ["job_id"])
    return enriched.select(*pod_counts.columns, "run_id", "n_clients", "created_at")


def with_scale_up_label(listings: DataFrame, horizon_s: int) -> DataFrame:
    """Add ``scaled_up``: whether the job runs more servers at any listing within the horizon.

    Time is bucketed into intervals of ``horizon_s`` seconds. A listing's lookahead covers the rest
    of its bucket and the next bucket up to the same offset, so each listing is replicated into the
    previous bucket and two running maxima give the label. This avoids both a sort of the whole job
    and a self-join.
    """
    bucket_width = lit(horizon_s * 1_000_000)
    age = col("_age")
    offset = col("_offset")
    buckets_ahead = col("_ahead")
    servers = col("running_servers")
    bucket_window = Window.partitionBy("job_id", "_block")
    current_bucket_max = F.max(when(buckets_ahead == 0, servers)).over(
        bucket_window.orderBy(offset.desc()).rangeBetween(Window.unboundedPreceding, -1)
    )
    next_bucket_max = F.max(when(buckets_ahead == 1, servers)).over(
        bucket_window.orderBy(offset)
    )
    return (
        listings.withColumn("_age", micros_between("created_at", "ts"))
        .select(
            "*",
            pmod(age, bucket_width).alias("_offset"),
            explode(lit([0, 1])).alias("_ahead"),
        )
        .withColumn("_block", age - offset - buckets_ahead * bucket_width)
        .withColumn(
            "_most_servers", greatest(servers, current_bucket_max, next_bucket_max)
        )
        .filter(buckets_ahead == 0)
        .select(*listings.columns, (col("_most_servers") > servers).alias("scaled_up"))
    )


def fit_and_cross_predict_scale_up(
    listings: DataFrame, horizon_s: int, output: Output
) -> DataFrame:
    """Fit and save the model, and return each listing's label and out-of-fold probability."""
    train_df = _with_features(with_scale_up_label(listings, horizon_s))
    scored = MODEL.cross_fit(
        train_df.withColumn("y", col("scaled_up").cast("double")), output
    )
    return _with_probability(scored).select(
        "poll_id", "job_id", "scaled_up", "probability"
    )


def score_listings(listings: DataFrame, output: Output) -> DataFrame:
    """Add the saved model's ``probability`` to new rows from :func:`autoscaled_listings`."""
    scored = MODEL.score(_with_features(listings), output)
    return _with_probability(scored).select(*listings.columns, "probability")


def _with_features(listings: DataFrame) -> DataFrame:
    clients = greatest("n_clients", lit(1))
    log_load = log2(clients / greatest("running_servers", lit(1)))
    age_s = greatest(seconds_between("created_at", "ts"), lit(0.0))
    return listings.withColumns(
        {
            "x": log_load,
            "is_starting": col("starting_servers") > 0,
            "pressure": floor(log_load * 2),
            "activity": floor(least(col("running_clients") / clients, lit(1.0)) * 3),
            "age": floor(log2(1 + age_s / 10)),
        }
    )


def _with_probability(scored: DataFrame) -> DataFrame:
    prediction = col("prediction")
    return scored.withColumn(
        "probability",
        when(prediction < 0, 0.0).when(prediction > 1, 1.0).otherwise(prediction),
    )
