"""Counter increases and rates over sliding windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, min_by, when

from loadlens.functions.clock import micros_between, seconds
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow, sliding_increase
from loadlens.timeseries.samples import SERIES_KEY


def counter_increases(
    samples: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each series' increase from a window's first to last sample, handling resets."""
    return sliding_increase(samples, SERIES_KEY, {"increase": "value"}, window)


def compute_request_rates(
    samples: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute request counts and rates by extrapolating counter increases to the window boundaries.

    A gap to the boundary of at least 1.1 average scrape intervals means that the series started or
    ended inside the window, so that side is extrapolated by only half an interval. Backward
    extrapolation also stops where the counter would have been zero.
    """
    increases = sliding_increase(
        samples,
        SERIES_KEY,
        {"increase": "value"},
        window,
        also=[
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            min_by("value", "ts").alias("first_value"),
        ],
    )
    span = col("span_us")
    intervals = col("samples") - 1
    increase = col("increase")
    first_value = col("first_value")

    def limit_extrapolation(gap: Column) -> Column:
        # gap >= 1.1 * span / intervals, in integer microseconds so that ties compare exactly.
        return when(10 * gap * intervals >= 11 * span, span / intervals / 2).otherwise(
            gap
        )

    duration_to_zero = when(
        (increase > 0) & (first_value >= 0), span * first_value / increase
    )
    duration_to_start = least(limit_extrapolation(col("head_us")), duration_to_zero)
    requests = (
        increase
        * (span + duration_to_start + limit_extrapolation(col("tail_us")))
        / span
    )
    return increases.withColumns(
        {
            "head_us": micros_between(
                col("window_end") - seconds(window.range_s), "first_ts"
            ),
            "span_us": micros_between("first_ts", "last_ts"),
            "tail_us": micros_between("last_ts", "window_end"),
        }
    ).select(
        "namespace",
        "label_set",
        "window_end",
        requests.alias("requests"),
        (requests / window.range_s).alias("requests_per_s"),
    )
