"""Queries that expand plans, validate them and find incomplete phases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from loadlens.domain import AUTOSCALED, PHASE_KEY, SEQUENCE_KEY
from loadlens.plans.names import FIXED_PREFIX, NamingConvention, describe_sequences
from loadlens.plans.phases import (
    planned_phases,
    phases_in_run_order,
    write_validated_phases,
)
from loadlens.plans.progress import phase_outcomes, restart_arguments
from loadlens.sinks.output import Output
from loadlens.sources.tables import read_pod_logs, read_table, read_tables


def expand_plan(spark: SparkSession, source: str) -> DataFrame:
    """List each run's phases with their execution order, defaults and replica limits."""
    return phases_in_run_order(*read_tables(spark, source, "load_runs", "run_plans"))


def validate_plans(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate each planned phase before it uses GPU time.

    Writes ``accepted_phases`` and ``rejected/phases``.
    """
    phases = write_validated_phases(
        read_table(spark, source, "run_plans"), Output(spark, output)
    )
    return phases.select(*SEQUENCE_KEY, "phase_no", "mode", "verdict")


def missing_phases(spark: SparkSession, source: str) -> DataFrame:
    """Return the planned phases that have no client results, with the reason for each."""
    incomplete_phases = _read_phase_outcomes(spark, source).filter(isnotnull("reason"))
    return incomplete_phases.select(*PHASE_KEY, "job_id", "reason")


def resume_points(spark: SparkSession, source: str) -> DataFrame:
    """Return the arguments needed to resume each incomplete sequence."""
    return restart_arguments(_read_phase_outcomes(spark, source))


def classify_sequences(
    spark: SparkSession,
    source: str,
    fixed_prefix: str = FIXED_PREFIX,
    autoscaled_name: str = AUTOSCALED,
) -> DataFrame:
    """List the sequence names in use, with their family, size and chart label."""
    plans, labels = read_tables(spark, source, "run_plans", "sequence_labels")
    run_counts = plans.groupBy("sequence").agg(count("*").alias("runs"))
    return describe_sequences(
        run_counts, labels, NamingConvention(fixed_prefix, autoscaled_name)
    )


def _read_phase_outcomes(spark: SparkSession, source: str) -> DataFrame:
    phases = planned_phases(*read_tables(spark, source, "load_runs", "run_plans"))
    jobs, polls = read_tables(spark, source, "client_jobs", "job_polls")
    return phase_outcomes(phases, jobs, polls, read_pod_logs(spark, source))
