"""Model queries: confidence intervals, curve fits, predictions, clustering and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadlens.cluster.pods import count_pods_per_listing, extract_pod_roles
from loadlens.collection.live import live_rows
from loadlens.domain import CONFIGURATION_KEY, PHASE_KEY
from loadlens.execution import materialize
from loadlens.measures.queries import poll_measures
from loadlens.models import anomalies, job_latency, profiles, scale_up
from loadlens.models.bootstrap import mean_confidence_intervals
from loadlens.models.change_points import latency_segments
from loadlens.models.saturation import fit_saturation_curves
from loadlens.models.testbeds import fit_two_way_effects
from loadlens.operators.joins import look_up
from loadlens.performance.queries import job_performance
from loadlens.plans.phases import ACCEPTED, planned_phases
from loadlens.plans.progress import phase_outcomes
from loadlens.reports.figures import client_reports, extract_log_metrics
from loadlens.sinks.output import Output
from loadlens.sources.tables import (
    read_pod_logs,
    read_result_files,
    read_table,
    read_tables,
)


def bootstrap_latency_interval(
    spark: SparkSession, source: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for each configuration's mean latency by resampling its jobs."""
    return mean_confidence_intervals(job_performance(spark, source), confidence)


def fit_saturation_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate, per test bed, how many clients a server can handle before latency rises."""
    return fit_saturation_curves(job_performance(spark, source))


def separate_testbed_effects(spark: SparkSession, source: str) -> DataFrame:
    """Decompose latency into a test bed factor and a baseline for each configuration."""
    return fit_two_way_effects(job_performance(spark, source))


def latency_change_points(
    spark: SparkSession,
    source: str,
    penalty: float = 0.25,
    namespace: str | None = None,
) -> DataFrame:
    """Infer the phases of each live file from the change points in its latency."""
    return latency_segments(read_result_files(spark, source, namespace), penalty)


def predict_job_latency(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a latency model on launch settings and return an out-of-fold prediction per job.

    Writes ``latency_model``, which ``job_latency.score_phases`` uses to score new plans.
    """
    jobs = read_table(spark, source, "client_jobs")
    reports = client_reports(read_pod_logs(spark, source))
    return job_latency.fit_and_cross_predict_latency(
        jobs, reports, Output(spark, output)
    )


def forecast_missing_phases(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Predict the latency of each valid planned phase that has no result yet.

    Uses the ``latency_model`` saved in the output, training it first if it doesn't exist.
    """
    store = Output(spark, output)
    if not job_latency.MODEL.is_stored(store):
        predict_job_latency(spark, source, store.root.path)
    runs, plans, jobs, polls = read_tables(
        spark, source, "load_runs", "run_plans", "client_jobs", "job_polls"
    )
    phases = phase_outcomes(
        planned_phases(runs, plans), jobs, polls, read_pod_logs(spark, source)
    )
    pending = phases.filter(isnotnull("reason") & (col("verdict") == ACCEPTED))
    settings = look_up(pending, runs, ["run_id"]).select(
        *PHASE_KEY, "namespace", *CONFIGURATION_KEY
    )
    return job_latency.score_phases(settings, store)


def predict_scale_up(
    spark: SparkSession, source: str, output: str | None = None, horizon_s: int = 30
) -> DataFrame:
    """Train a scale-up model and return an out-of-fold probability per poll.

    Writes ``scale_up_model``, which ``scale_up.score_listings`` uses to score new polls.
    """
    jobs, polls, snapshots = read_tables(
        spark, source, "client_jobs", "job_polls", "pod_snapshots"
    )
    listings = scale_up.autoscaled_listings(
        count_pods_per_listing(extract_pod_roles(snapshots), jobs, polls), jobs
    )
    return scale_up.fit_and_cross_predict_scale_up(
        listings, horizon_s, Output(spark, output)
    )


def cluster_latency_profiles(
    spark: SparkSession, source: str, output: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster client reports by their share of time per server stage to find common bottlenecks.

    Writes ``profile_centres``.
    """
    shares = materialize(
        profiles.stage_time_profiles(extract_log_metrics(read_pod_logs(spark, source)))
    )
    centroids = profiles.fit_centroids(shares, clusters)
    Output(spark, output).replace(
        "profile_centres", profiles.centroids_to_df(spark, centroids)
    )
    return profiles.assign_clusters(shares, centroids)


def latency_anomalies(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 4.0
) -> DataFrame:
    """Detect live latencies, overheads and GPU readings that are anomalous for their load.

    Returns one row per flagged poll and measure. Writes ``load_baselines``.
    """
    jobs, polls, snapshots = read_tables(
        spark, source, "client_jobs", "job_polls", "pod_snapshots"
    )
    live = live_rows(
        jobs, polls, extract_pod_roles(snapshots), poll_measures(spark, source)
    )
    values = materialize(anomalies.unpivot_live_measures(live, jobs))
    baselines = Output(spark, output).replace(
        "load_baselines", anomalies.fit_baselines(values)
    )
    return anomalies.detect_anomalies(values, baselines, threshold)
