"""Validate and deduplicate scraped rows into samples.

A *series* is identified by a namespace, a metric and a label set. A *sample* is a series' value at
one timestamp, defined as the maximum finite value received for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from loadlens.functions.clock import time_block
from loadlens.functions.labels import label, label_set
from loadlens.functions.numbers import is_finite

SERIES_KEY = ("namespace", "metric", "label_set")


def is_counter() -> Column:
    """Return whether ``metric`` is a counter, which never decreases between resets."""
    metric = col("metric")
    return metric.endswith("_sum") | metric.endswith("_count")


def select_valid_samples(scraped: DataFrame, *labels: str) -> DataFrame:
    """Keep rows with finite values, replacing the label map with ``label_set`` and the named labels.

    Rows from the compacted table already have a ``label_set``, which is reused.
    """
    valid_df = scraped.filter(is_finite("value"))
    if "label_set" not in valid_df.columns:
        valid_df = valid_df.select("*", label_set())
    return valid_df.select("*", *map(label, labels)).drop("labels")


def select_invalid_samples(scraped: DataFrame) -> DataFrame:
    """Return the rows that :func:`select_valid_samples` rejects, with a ``reason`` column."""
    reason = when(isnull("value"), "no_value").otherwise("not_finite")
    return scraped.filter(~is_finite("value")).withColumn("reason", reason)


def samples(scraped: DataFrame, *labels: str, tasks: int | None = None) -> DataFrame:
    """Deduplicate valid rows to one per series and ``ts``, with the named labels as columns."""
    max_value = F.max("value").alias("value")
    return aggregate_by_series_and_time(
        select_valid_samples(scraped, *labels),
        (*SERIES_KEY, *labels),
        [max_value],
        tasks,
    )


def aggregate_by_series_and_time(
    df: DataFrame,
    series_key: Sequence[str],
    aggregates: Sequence[Column],
    tasks: int | None = None,
    time_col: str = "ts",
) -> DataFrame:
    """Compute ``aggregates`` grouped by ``series_key`` and ``time_col``.

    Few rows share a timestamp, so map-side aggregation would hold nearly all of them in memory.
    If ``tasks`` is set, rows are first shuffled into that many partitions. Each time block of a
    series stays together, so its repeated labels compress very well in the shuffle.
    """
    if tasks is None:
        return df.groupBy(*series_key, time_col).agg(*aggregates)
    repartitioned = df.withColumn("_stretch", time_block(time_col)).repartition(
        tasks, "_stretch", *series_key
    )
    return (
        repartitioned.groupBy("_stretch", *series_key, time_col)
        .agg(*aggregates)
        .drop("_stretch")
    )
