"""As-of resampling of time series at a fixed interval, with a staleness limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, sequence, struct

from loadlens.functions.clock import micros_between
from loadlens.operators.joins import look_up

_MICROS_PER_SECOND = 1_000_000


def resample_as_of(
    df: DataFrame, keys: Sequence[str], tie_breaker: str, step_s: int, max_age_s: int
) -> DataFrame:
    """Return each series' latest row as of each tick, with the tick's offset as ``elapsed_s``.

    Ticks occur every ``step_s`` seconds from a series' first ``ts`` up to its last. Timestamp ties
    are resolved by the greatest ``tie_breaker``. A tick is omitted if its latest row is at least
    ``max_age_s`` old. Rows with a null timestamp or key are dropped.

    Instead of joining against a table of ticks, each row is exploded to the ticks at which it is
    still fresh, and a max with map-side partial aggregation selects each tick's row. Gaps therefore
    cost nothing, and neither a long series nor a burst of rows causes task skew.
    """
    if step_s < 1 or max_age_s < 1:
        raise ValueError("the step and the greatest age must be at least a second")
    timestamped = df.filter(isnotnull("ts"))
    bounds = timestamped.groupBy(*keys).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last")
    )
    step_us = step_s * _MICROS_PER_SECOND
    max_age_us = max_age_s * _MICROS_PER_SECOND - 1
    first_tick = expr(f"(_elapsed + {step_us - 1}) div {step_us}")
    last_tick = expr(f"least(_elapsed + {max_age_us}, _length) div {step_us}")
    other_cols = [name for name in df.columns if name not in (*keys, "ts", tie_breaker)]
    return (
        look_up(timestamped, bounds, keys)
        .withColumn("_elapsed", micros_between("_first", "ts"))
        .withColumn("_length", micros_between("_first", "_last"))
        .filter(first_tick <= last_tick)
        .withColumn("_tick", explode(sequence(first_tick, last_tick)))
        .groupBy((col("_tick") * step_s).alias("elapsed_s"), *keys)
        .agg(F.max(struct("ts", tie_breaker, *other_cols)).alias("_latest"))
        .select(*keys, "elapsed_s", "_latest.*")
    )
