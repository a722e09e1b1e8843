"""Data quality checks for scraped samples: gaps, conflicts, counter resets and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, to_date, when

from loadlens.functions.clock import seconds, seconds_between, time_block
from loadlens.functions.labels import label_set
from loadlens.functions.numbers import finite_or_null
from loadlens.operators.ordered import (
    MAX,
    SUM,
    count_rows,
    count_steps,
    summarise_steps,
    with_running_aggregate,
)
from loadlens.timeseries.samples import SERIES_KEY, is_counter

# A namespace receives far more rows than one series, so its arrivals use smaller time blocks.
_ARRIVAL_BLOCK_SECONDS = 60


def build_series_catalogue(scraped: DataFrame, long_gap_s: int = 30) -> DataFrame:
    """Return one row of data quality statistics per series, including those with no valid value."""
    value = finite_or_null("value")
    labelled = scraped.select("*", label_set())
    timestamp_stats = labelled.groupBy(*SERIES_KEY, "ts").agg(
        count("*").alias("delivered"),
        count(value).alias("usable"),
        F.min(value).alias("lowest"),
        F.max(value).alias("value"),
    )
    has_sample = isnotnull("value")
    return summarise_steps(
        timestamp_stats,
        keys=SERIES_KEY,
        point=when(has_sample, struct("ts", "value")),
        block=time_block("ts"),
        steps={
            "max_gap_s": (MAX, _gap_seconds),
            "long_gaps": count_steps(
                lambda before, after: _gap_seconds(before, after) >= long_gap_s
            ),
            "drops": count_steps(lambda before, after: after.value < before.value),
        },
        totals={
            "raw_rows": (SUM, col("delivered")),
            "bad_rows": (SUM, col("delivered") - col("usable")),
            "samples": count_rows(has_sample),
            "conflicts": count_rows(col("lowest") < col("value")),
        },
    ).select(
        *SERIES_KEY,
        "raw_rows",
        "bad_rows",
        "samples",
        "conflicts",
        col("first.ts").alias("first_ts"),
        col("last.ts").alias("last_ts"),
        "max_gap_s",
        "long_gaps",
        when(is_counter(), col("drops")).alias("resets"),
    )


def audit_late_arrivals(scraped: DataFrame, allowed_lateness_s: int = 30) -> DataFrame:
    """Summarise arrival delays per namespace and day, and count the rows a watermark would drop.

    ``front`` is the high-water mark: the latest ``ts`` received in the namespace when a row arrived.
    ``far_behind`` counts the rows more than ``allowed_lateness_s`` behind it.
    """
    arrivals = scraped.groupBy("namespace", "received_at", "ts").agg(
        count("*").alias("copies")
    )
    # Break arrival-time ties by ts, so rows received together don't make each other out of order.
    with_max_ts = with_running_aggregate(
        arrivals,
        "front",
        MAX,
        col("ts"),
        keys=["namespace"],
        order=["received_at", "ts"],
        block=time_block("received_at", _ARRIVAL_BLOCK_SECONDS),
    )
    row_count = col("copies")
    delay_s = col("delay_s")
    event_lag = col("front") - col("ts")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        with_max_ts.withColumn("delay_s", seconds_between("ts", "received_at"))
        .groupBy("namespace", to_date("received_at").alias("day"))
        .agg(
            F.sum(row_count).alias("raw_rows"),
            (F.sum(delay_s * row_count) / F.sum(row_count)).alias("mean_delay_s"),
            F.max(delay_s).alias("max_delay_s"),
            count_where(delay_s > allowed_lateness_s).alias("late_rows"),
            count_where(event_lag > seconds(0)).alias("out_of_order"),
            count_where(event_lag > seconds(allowed_lateness_s)).alias("far_behind"),
        )
    )


def _gap_seconds(before: Column, after: Column) -> Column:
    return seconds_between(before.ts, after.ts)
