"""Approximate quantiles and distinct counts using bounded-size sketches that merge in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    when,
    xxhash64,
)

from loadlens.functions.labels import label, label_set
from loadlens.timeseries.gpu import utilisation_rows

# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024

# The theta sketch is exact up to 2^14 distinct values, with about 0.8% relative error beyond that.
_DISTINCT_SKETCH_BITS = 14


def build_daily_utilisation_sketches(samples: DataFrame) -> DataFrame:
    """Build one quantile ``sketch`` of GPU utilisation per namespace and day."""
    return (
        utilisation_rows(samples)
        .groupBy("namespace", to_date("ts").alias("day"))
        .agg(
            count("*").alias("samples"),
            kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_utilisation_percentiles(sketches: DataFrame) -> DataFrame:
    """Merge the given daily sketches and estimate utilisation percentiles per namespace."""
    merged = sketches.groupBy("namespace").agg(
        F.sum("samples").alias("samples"),
        count("*").alias("days"),
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = {
        f"p{percent}": kll_sketch_get_quantile_double("sketch", lit(percent / 100))
        for percent in (10, 50, 90)
    }
    return merged.withColumns(percentiles).drop("sketch")


def estimate_daily_cardinality(scraped: DataFrame) -> DataFrame:
    """Estimate the number of distinct series and pods per metric and day."""
    pod = col("pod")
    return (
        scraped.select("namespace", "metric", "ts", label_set(), label("pod"))
        .groupBy("metric", to_date("ts").alias("day"))
        .agg(
            count("*").alias("raw_rows"),
            _estimate_distinct_count(xxhash64("namespace", "label_set")).alias(
                "series"
            ),
            _estimate_distinct_count(
                when(pod.isNotNull(), xxhash64("namespace", pod))
            ).alias("pods"),
        )
    )


def _estimate_distinct_count(column: Column) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(column, _DISTINCT_SKETCH_BITS))
