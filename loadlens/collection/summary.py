"""Sequence summaries from collected client results and live metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from loadlens.domain import PHASE_KEY, REPETITION_KEY, SEQUENCE_KEY
from loadlens.functions.numbers import finite_or_null
from loadlens.operators.joins import look_up
from loadlens.performance.repetitions import summarise_repetitions
from loadlens.plans.phases import ACCEPTED


def split_jobs_by_plan(
    jobs: DataFrame, phases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split jobs into those matching an accepted phase and those rejected, with a ``reason``."""
    verdict = coalesce("verdict", lit("not_planned"))
    jobs_with_verdict = look_up(
        jobs, phases.select(*PHASE_KEY, "verdict"), PHASE_KEY, "left"
    )
    return (
        jobs_with_verdict.filter(col("verdict") == ACCEPTED).select(*jobs.columns),
        jobs_with_verdict.filter(verdict != ACCEPTED).select(
            *jobs.columns, verdict.alias("reason")
        ),
    )


def summarise_sequences(results: DataFrame, live_metrics: DataFrame) -> DataFrame:
    """Summarise each sequence over the repetitions that have both client results and live metrics.

    A repetition's latency is the mean over its clients, so phases are weighted by client count.
    """
    latency = (avg("avg_latency_us") / 1000).alias("avg_latency_ms")
    utilisation = finite_or_null(avg(finite_or_null("gpu_util")) * 100).alias(
        "gpu_util_percent"
    )
    repetitions = (
        results.groupBy(*REPETITION_KEY)
        .agg(latency)
        .join(
            live_metrics.groupBy(*REPETITION_KEY).agg(utilisation), list(REPETITION_KEY)
        )
    )
    return summarise_repetitions(repetitions, SEQUENCE_KEY)
