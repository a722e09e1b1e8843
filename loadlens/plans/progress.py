"""Completion status of planned phases and resume points for incomplete sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from loadlens.cluster.status import get_finished_jobs
from loadlens.domain import PHASE_KEY, REPETITION_KEY, SEQUENCE_KEY
from loadlens.plans.phases import ACCEPTED

# Reasons a phase can be incomplete, ordered from the earliest stage to the latest.
INCOMPLETE_REASONS = ("not_launched", "not_finished", "no_logs")


def phase_outcomes(
    phases: DataFrame, jobs: DataFrame, polls: DataFrame, logs: DataFrame
) -> DataFrame:
    """Add each planned phase's ``job_id``, and a ``reason`` if it produced no client results.

    If a phase was launched more than once, use the job that passed the most stages, breaking ties
    by the latest creation time.
    """
    finished_jobs = get_finished_jobs(jobs, polls).select(
        "job_id", lit(True).alias("finished")
    )
    jobs_with_logs = logs.select("job_id", lit(True).alias("logged")).distinct()
    stages_passed = when(isnull("finished"), 1).when(isnull("logged"), 2).otherwise(3)
    progress = struct(stages_passed.alias("passed"), "created_at", "job_id")
    best_attempts = (
        jobs.join(finished_jobs, "job_id", "left")
        .join(jobs_with_logs, "job_id", "left")
        .groupBy(*PHASE_KEY)
        .agg(F.max(progress).alias("furthest"))
    )
    return phases.join(best_attempts, list(PHASE_KEY), "left").select(
        *phases.columns,
        "furthest.job_id",
        get(lit(list(INCOMPLETE_REASONS)), coalesce("furthest.passed", lit(0))).alias(
            "reason"
        ),
    )


def restart_arguments(outcomes: DataFrame) -> DataFrame:
    """Return the start repetition and repetition count needed to resume each incomplete sequence.

    The harness only runs consecutive repetitions, so completed ones after ``next_start`` are also
    rerun. ``needs_fix`` flags plans that contain a rejected phase.
    """
    repetitions = outcomes.groupBy(*REPETITION_KEY).agg(
        bool_or(isnotnull("reason")).alias("is_incomplete"),
        bool_or(col("verdict") != ACCEPTED).alias("needs_fix"),
    )
    next_start = F.min(when(col("is_incomplete"), col("repetition")))
    return (
        repetitions.groupBy(*SEQUENCE_KEY)
        .agg(
            count("*").cast("int").alias("planned"),
            count_if("is_incomplete").cast("int").alias("incomplete"),
            next_start.alias("next_start"),
            (F.max("repetition") - next_start + 1).alias("next_repetitions"),
            bool_or("needs_fix").alias("needs_fix"),
        )
        .filter(col("incomplete") > 0)
    )
