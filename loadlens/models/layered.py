"""Hierarchical regression in which each layer fits the previous layers' residuals at a finer grain.

Each layer groups by its keys and fits a ridge regression of the residuals of the target ``y`` on a
single feature ``x``. Corrections are shrunk for small groups and skipped for unseen ones, so new
test beds and sizes fall back to the coarser layers.

All layers are fitted from one aggregation of the training data. Alongside the full model, the same
pass fits one model per held-out fold of runs, so no run's data leaks into its own predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from loadlens.execution import materialize
from loadlens.operators.joins import look_up
from loadlens.sinks.output import Output

NUM_FOLDS = 5
NO_HOLDOUT_FOLD = -1


@dataclass(frozen=True)
class Layer:
    """One grouping level. ``prior`` is the ridge penalty: the group size that gives 50% shrinkage."""

    name: str
    keys: tuple[str, ...]
    prior: float


@dataclass(frozen=True)
class LayeredModel:
    """A model saved as one table per layer. The first layer has no keys and fits the global trend."""

    name: str
    layers: tuple[Layer, ...]

    def cross_fit(self, df: DataFrame, output: Output) -> DataFrame:
        """Fit on rows with a non-null ``y``, save the model, and add ``prediction`` to all rows.

        Predictions are out-of-fold: they never use rows with the same ``run_id``, and are null
        only if no other run has labeled rows.
        """
        df = materialize(df)
        train_df = df.filter(isnotnull("y"))
        # Reserve a fold for one run, so two or more labeled runs always span at least two folds.
        reserved_run_id = train_df.agg(F.min("run_id")).first()[0]
        hashed_fold = pmod(xxhash64("run_id"), lit(NUM_FOLDS)).cast("int")
        fold = when(col("run_id") == reserved_run_id, NUM_FOLDS).otherwise(hashed_fold)
        return _predict(df, fold, self._fit(train_df.withColumn("fold", fold), output))

    def is_stored(self, output: Output) -> bool:
        return all(output.exists(f"{self.name}/{layer.name}") for layer in self.layers)

    def score(self, df: DataFrame, output: Output) -> DataFrame:
        """Add the saved model's ``prediction`` to new rows that have the layer keys and ``x``."""
        coefficients = {
            layer: output.read(f"{self.name}/{layer.name}") for layer in self.layers
        }
        return _predict(df, lit(NO_HOLDOUT_FOLD), coefficients)

    def _fit(self, train_df: DataFrame, output: Output) -> dict[Layer, DataFrame]:
        keys = dict.fromkeys(key for layer in self.layers for key in layer.keys)
        group_stats = materialize(
            train_df.groupBy("fold", *keys, "x").agg(
                count("*").alias("n"), avg("y").alias("y")
            )
        )
        fitted = (
            group_stats.withColumn(
                "held_out", explode(sequence(lit(NO_HOLDOUT_FOLD), lit(NUM_FOLDS)))
            )
            .filter(col("held_out") != col("fold"))
            .withColumn("prediction", lit(None).cast("double"))
        )
        coefficients = {}
        for layer in self.layers:
            coefficients[layer] = output.replace(
                f"{self.name}/{layer.name}", _fit_ridge_by_group(fitted, layer)
            )
            fitted = _apply_layer(fitted, layer, coefficients[layer])
        return coefficients


def _predict(
    df: DataFrame, holdout_fold: Column, coefficients: dict[Layer, DataFrame]
) -> DataFrame:
    scored = df.withColumns(
        {"held_out": holdout_fold, "prediction": lit(None).cast("double")}
    )
    for layer, layer_coefficients in coefficients.items():
        scored = _apply_layer(scored, layer, layer_coefficients)
    return scored.select(*df.columns, "prediction")


def _fit_ridge_by_group(group_stats: DataFrame, layer: Layer) -> DataFrame:
    """Solve each group's normal equations. The slope is always penalized, so they are nonsingular."""
    n, x = col("n"), col("x")
    residual = col("y") - zeroifnull("prediction")
    weight = F.sum(n) + layer.prior
    sum_x = F.sum(n * x)
    sum_xx = F.sum(n * x * x) + layer.prior + 1
    sum_r = F.sum(n * residual)
    sum_xr = F.sum(n * x * residual)
    determinant = weight * sum_xx - sum_x * sum_x
    return group_stats.groupBy("held_out", *layer.keys).agg(
        ((sum_xx * sum_r - sum_x * sum_xr) / determinant).alias("intercept"),
        ((weight * sum_xr - sum_x * sum_r) / determinant).alias("slope"),
    )


def _apply_layer(df: DataFrame, layer: Layer, coefficients: DataFrame) -> DataFrame:
    prediction = col("prediction")
    correction = col("intercept") + col("slope") * col("x")
    return (
        look_up(df, coefficients, ["held_out", *layer.keys], "left")
        .withColumn(
            "prediction", coalesce(zeroifnull(prediction) + correction, prediction)
        )
        .drop("intercept", "slope")
    )
