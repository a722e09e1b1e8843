"""Separate test bed effects from configuration effects on latency.

A job's log latency is modelled as a namespace effect plus a configuration effect, by least squares.
Given the configuration effects, a namespace's effect is its mean residual, so all namespace effects
can be eliminated, leaving one equation per configuration. This system is solved with the conjugate
gradient method over DataFrames.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, struct

from loadlens.domain import CONFIGURATION_KEY
from loadlens.execution import materialize, materialize_with_cleanup
from loadlens.operators.joins import look_up

# Convergence tolerance on the configurations' mean log residuals.
_TOLERANCE = 1e-12

# Below this fraction of the previous error, rounding dominates the predicted error, so recompute it.
_CANCELLATION_THRESHOLD = 1e-8


def fit_two_way_effects(performance: DataFrame, most_steps: int = 500) -> DataFrame:
    """Return the observed and fitted latency of each namespace and configuration that has a job.

    Effects are only comparable within a ``group`` of namespaces connected by shared configurations.
    In each group the namespace effects are centred to a job-weighted mean of 0. Raises
    ``ArithmeticError`` if the solver doesn't converge within ``most_steps`` iterations.
    """
    cells = materialize(
        performance.groupBy(
            "namespace", struct(*CONFIGURATION_KEY).alias("configuration")
        ).agg(count("*").alias("jobs"), avg(log("latency_ms")).alias("log_ms"))
    )
    solve = partial(_solve_configuration_effects, cells, most_steps)
    with_effects = look_up(
        cells, materialize_with_cleanup(cells.sparkSession, solve), ["configuration"]
    )
    residual = _job_weighted_mean(col("log_ms") - col("effect"))
    testbed_factor = exp(col("namespace_effect") - col("group_level"))
    typical_ms = exp(col("effect") + col("group_level"))
    namespace_effects = with_effects.groupBy("namespace").agg(
        residual.alias("namespace_effect")
    )
    return (
        look_up(with_effects, namespace_effects, ["namespace"])
        .transform(
            look_up,
            with_effects.groupBy("group").agg(residual.alias("group_level")),
            ["group"],
        )
        .select(
            "namespace",
            "configuration.*",
            "jobs",
            exp("log_ms").alias("observed_ms"),
            testbed_factor.alias("testbed_factor"),
            typical_ms.alias("typical_ms"),
            (testbed_factor * typical_ms).alias("fitted_ms"),
        )
    )


def _job_weighted_mean(value: Column) -> Column:
    return F.sum(col("jobs") * value) / F.sum("jobs")


def _solve_configuration_effects(cells: DataFrame, most_steps: int) -> DataFrame:
    """Solve for the configuration effects by conjugate gradients, preconditioned by job count."""
    jobs = col("jobs")
    effect = col("effect")
    residual = col("residual")
    direction = col("direction")
    deviation = col("deviation")
    state = materialize(
        _sum_demeaned_values(cells, "log_ms").select(
            "configuration",
            jobs,
            lit(0.0).alias("effect"),
            deviation.alias("residual"),
            (deviation / jobs).alias("direction"),
        )
    )
    error, total_jobs = state.agg(
        F.sum(residual * residual / jobs), F.sum(jobs)
    ).first()
    iteration = 0
    while total_jobs and not error <= total_jobs * _TOLERANCE**2:
        if (iteration := iteration + 1) > most_steps or math.isnan(error):
            raise ArithmeticError(
                f"the effects did not converge in {iteration - 1} steps"
            )
        with_direction = look_up(
            cells, state.select("configuration", direction), ["configuration"]
        )
        deviations = _sum_demeaned_values(with_direction, "direction").drop("jobs")
        state = materialize(state.join(deviations, "configuration"))
        # Compute the step size and the resulting error in a single pass.
        products = (residual * residual, residual * deviation, deviation * deviation)
        curvature, prev_error, cross_term, square_term = state.agg(
            F.sum(direction * deviation),
            *(F.sum(product / jobs) for product in products),
        ).first()
        step_size = prev_error / curvature
        error = prev_error - 2 * step_size * cross_term + step_size**2 * square_term
        next_residual = residual - step_size * deviation
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / jobs + error / prev_error * direction,
            }
        ).drop("deviation")
        if error < prev_error * _CANCELLATION_THRESHOLD:
            error = state.agg(F.sum(residual * residual / jobs)).first()[0]
    return state.select("configuration", effect).join(
        _connected_components(cells), "configuration"
    )


def _sum_demeaned_values(cells: DataFrame, value_col: str) -> DataFrame:
    """Subtract the namespace mean from ``value_col`` and sum over each configuration's jobs."""
    means = cells.groupBy("namespace").agg(
        _job_weighted_mean(col(value_col)).alias("mean")
    )
    deviation = F.sum(col("jobs") * (col(value_col) - col("mean")))
    return (
        look_up(cells, means, ["namespace"])
        .groupBy("configuration")
        .agg(F.sum("jobs").alias("jobs"), deviation.alias("deviation"))
    )


def _connected_components(cells: DataFrame) -> DataFrame:
    """Label each connected component with its minimum configuration, using label propagation."""
    edges = cells.select("namespace", "configuration")
    components = edges.select(
        "configuration", col("configuration").alias("group")
    ).distinct()
    while True:
        namespace_labels = materialize(
            look_up(edges, components, ["configuration"])
            .groupBy("namespace")
            .agg(F.min("group").alias("group"), F.max("group").alias("other"))
        )
        components = (
            look_up(edges, namespace_labels, ["namespace"])
            .groupBy("configuration")
            .agg(F.min("group").alias("group"))
        )
        if namespace_labels.filter(col("group") != col("other")).isEmpty():
            return components
