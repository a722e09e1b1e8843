"""Flatten nested plans into one row per phase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    when,
)

from loadlens.domain import AUTOSCALED, BARE, CONFIGURATION_KEY, PHASE_KEY, SEQUENCE_KEY
from loadlens.execution import run_concurrently
from loadlens.operators.joins import look_up
from loadlens.operators.ordered import SUM, with_running_aggregate
from loadlens.sinks.output import Output

# Defaults for omitted plan options, and the autoscaler's replica limits.
DEFAULT_REPETITIONS = 1
DEFAULT_START_REP = 0
DEFAULT_REQUEST_COUNT = 5000
DEFAULT_RESTART_SERVERS = True
AUTOSCALER_MIN_REPLICAS = 1
AUTOSCALER_MAX_REPLICAS = 10

ACCEPTED = "ok"

_SETTING_COLUMNS = (*CONFIGURATION_KEY, "request_count", "restart_servers")
_SEQUENCES_PER_BLOCK = 1024


def validate_phases(plans: DataFrame) -> DataFrame:
    """Explode ``phases`` into one row per phase, apply defaults and add a ``verdict``.

    The verdict is ``missing_field`` if the mode, client count or server count is null, ``bad_mode``
    for an unknown mode, and ``ok`` otherwise. Other columns of ``plans`` are preserved.
    """
    passthrough_columns = [name for name in plans.columns if name != "phases"]
    phase = col("phase")
    has_missing_field = (
        phase.mode.isNull() | phase.n_clients.isNull() | phase.n_servers.isNull()
    )
    verdict = (
        when(has_missing_field, "missing_field")
        .when(phase.mode.isin(AUTOSCALED, BARE), ACCEPTED)
        .otherwise("bad_mode")
    )
    return plans.select(
        *passthrough_columns, posexplode("phases").alias("phase_no", "phase")
    ).select(
        *passthrough_columns,
        "phase_no",
        *(phase[name].alias(name) for name in CONFIGURATION_KEY),
        coalesce(phase.request_count, lit(DEFAULT_REQUEST_COUNT)).alias(
            "request_count"
        ),
        coalesce(phase.restart_servers, lit(DEFAULT_RESTART_SERVERS)).alias(
            "restart_servers"
        ),
        verdict.alias("verdict"),
    )


def write_validated_phases(plans: DataFrame, output: Output) -> DataFrame:
    """Split the phases into ``accepted_phases`` and ``rejected/phases``, and return both."""
    phases = validate_phases(plans).select(
        *SEQUENCE_KEY, "phase_no", *_SETTING_COLUMNS, "verdict"
    )
    accepted, rejected = run_concurrently(
        lambda: output.replace(
            "accepted_phases", phases.filter(col("verdict") == ACCEPTED)
        ),
        lambda: output.replace(
            "rejected/phases", phases.filter(col("verdict") != ACCEPTED)
        ),
    )
    return accepted.unionByName(rejected)


def planned_phases(runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the rows of :func:`validate_phases` once per scheduled repetition."""
    return _explode_repetitions(validate_phases(_scheduled_sequences(runs, plans)))


def phases_in_run_order(runs: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the planned phases with their execution order and replica limits.

    A run finishes all repetitions of a sequence before starting the next. Only sequences need a
    running total; within a sequence, ``step_no`` is derived from the repetition and phase number.
    """
    phase_count = size("phases").cast("bigint")
    sequences = with_running_aggregate(
        _scheduled_sequences(runs, plans).withColumn("phase_count", phase_count),
        "steps_before",
        SUM,
        col("phase_count") * col("repetitions"),
        keys=["run_id"],
        order=["sequence_no", "sequence"],
        block=floor(col("sequence_no") / _SEQUENCES_PER_BLOCK),
    )
    step_no = (
        coalesce("steps_before", lit(0))
        + (col("repetition") - col("start_rep")) * col("phase_count")
        + col("phase_no")
    )
    return _explode_repetitions(validate_phases(sequences)).select(
        *PHASE_KEY,
        step_no.alias("step_no"),
        *_SETTING_COLUMNS,
        _replica_limit(AUTOSCALER_MIN_REPLICAS).alias("min_replicas"),
        _replica_limit(AUTOSCALER_MAX_REPLICAS).alias("max_replicas"),
    )


def _scheduled_sequences(runs: DataFrame, plans: DataFrame) -> DataFrame:
    schedules = runs.select(
        "run_id",
        coalesce("start_rep", lit(DEFAULT_START_REP)).alias("start_rep"),
        coalesce("repetitions", lit(DEFAULT_REPETITIONS)).alias("repetitions"),
    )
    return look_up(plans, schedules.filter(col("repetitions") >= 1), ["run_id"])


def _explode_repetitions(phases: DataFrame) -> DataFrame:
    last_rep = col("start_rep") + (col("repetitions") - 1)
    return phases.withColumn("repetition", explode(sequence("start_rep", last_rep)))


def _replica_limit(autoscaler_limit: int) -> Column:
    mode = col("mode")
    return when(mode == AUTOSCALED, autoscaler_limit).when(
        mode == BARE, col("n_servers")
    )
