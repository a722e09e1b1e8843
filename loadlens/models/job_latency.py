"""Predict a job's latency from its launch settings.

Latency is flat until the servers saturate and then grows with the clients per server. A slow test
bed scales it by a constant factor. On a log scale the two effects are additive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, signum, when

from loadlens.domain import CONFIGURATION_KEY
from loadlens.models.layered import Layer, LayeredModel
from loadlens.performance.jobs import aggregate_reports_by_job
from loadlens.sinks.output import Output

MODEL = LayeredModel(
    "latency_model",
    (
        Layer("overall", (), prior=0),
        Layer("mode", ("mode",), prior=1),
        Layer("configuration", CONFIGURATION_KEY, prior=3),
        Layer("namespace", ("namespace",), prior=1),
    ),
)

# Bound on log predictions: far beyond any real latency, but small enough that exp() can't overflow.
_LOG_LIMIT = 100.0


def fit_and_cross_predict_latency(
    jobs: DataFrame, reports: DataFrame, output: Output
) -> DataFrame:
    """Fit and save the model, and return each job's ``actual_ms`` and out-of-fold prediction."""
    actual = aggregate_reports_by_job(reports).select(
        "job_id", col("latency_ms").alias("actual_ms")
    )
    settings = jobs.select("job_id", "run_id", "namespace", *CONFIGURATION_KEY)
    df = _with_load_feature(settings).join(actual, "job_id", "left")
    scored = MODEL.cross_fit(df.withColumn("y", log("actual_ms")), output)
    return _with_predicted_ms(scored).select(
        "job_id", "run_id", "actual_ms", "predicted_ms"
    )


def score_phases(phases: DataFrame, output: Output) -> DataFrame:
    """Add ``predicted_ms`` to rows with a namespace, mode, n_clients and n_servers."""
    scored = MODEL.score(_with_load_feature(phases), output)
    return _with_predicted_ms(scored).select(*phases.columns, "predicted_ms")


def _with_load_feature(df: DataFrame) -> DataFrame:
    clients_per_server = col("n_clients") / greatest("n_servers", lit(1))
    return df.withColumn("x", log(greatest(clients_per_server, lit(1.0))))


def _with_predicted_ms(scored: DataFrame) -> DataFrame:
    log_ms = col("prediction")
    clamped = when(F.abs(log_ms) > _LOG_LIMIT, signum(log_ms) * _LOG_LIMIT).otherwise(
        log_ms
    )
    return scored.withColumn("predicted_ms", exp(clamped))
