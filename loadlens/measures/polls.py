"""Aggregate decoded replies into three measures per poll and summary statistics per job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exists,
    stddev_pop,
    to_date,
    when,
)

from loadlens.domain import MEASURES
from loadlens.functions.numbers import array_mean, array_sum, nan_to_null
from loadlens.measures.replies import REPLY_KEY, decode_replies

# The measures that are summarised per job, and their mean and standard deviation columns.
SAMPLED_MEASURES = ("envoy_overhead", "gpu_util")
SAMPLE_STATS = tuple(
    f"{name}_{stat}" for name in SAMPLED_MEASURES for stat in ("avg", "std")
)


def reply_readings(replies: DataFrame) -> DataFrame:
    """Reduce each decoded reply's values to one ``reading``, without shuffling or deduplicating.

    GPU utilisation is averaged over the GPUs; latencies are summed over the proxy pods. A reply
    with no values yields null, never 0.
    """
    values = col("values")
    is_gpu = col("measure") == "gpu_util"
    reading = nan_to_null(when(is_gpu, array_mean(values)).otherwise(array_sum(values)))
    return (
        replies.withColumn("values", array_compact("values"))
        .withColumn("reading", reading)
        .drop("labels", "values")
    )


def pivot_measures_by_poll(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot to one row per job and poll, with a column for each measure and any ``extra_aggs``."""
    measure_columns = (
        F.max(when(col("measure") == name, col("reading"))).alias(name)
        for name in MEASURES
    )
    return readings.groupBy("job_id", "poll_id").agg(*measure_columns, *extra_aggs)


def sample_stats(measures: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count, mean and population standard deviation of each sampled measure per job.

    Zeros are excluded. An infinite value gives an infinite mean and a null standard deviation.
    Any ``extra_aggs`` are appended as the last columns.
    """
    counts, moments = [], []
    for name in SAMPLED_MEASURES:
        sample = when(col(name) != 0, col(name))
        counts.append(count(sample).alias(f"{name}_n"))
        moments.append(nan_to_null(avg(sample)).alias(f"{name}_avg"))
        moments.append(nan_to_null(stddev_pop(sample)).alias(f"{name}_std"))
    return measures.groupBy("job_id").agg(*counts, *moments, *extra_aggs)


def response_stats(responses: DataFrame) -> DataFrame:
    """Compute :func:`sample_stats` from raw responses, parsing only the sampled measures."""
    sampled = responses.filter(col("measure").isin(*SAMPLED_MEASURES))
    return sample_stats(pivot_measures_by_poll(reply_readings(decode_replies(sampled))))


def failure_rates(replies: DataFrame) -> DataFrame:
    """Count distinct decoded replies per day and measure, broken down by outcome."""
    has_value = exists("values", lambda value: value.isNotNull())
    outcome = coalesce("reason", when(has_value, "usable").otherwise("no_value"))
    outcomes = (
        "usable",
        "no_value",
        "no_reply",
        "http_error",
        "no_body",
        "malformed_json",
    )
    return (
        replies.select(*REPLY_KEY, to_date("ts").alias("day"), outcome.alias("outcome"))
        .distinct()
        .groupBy("day", "measure")
        .agg(
            count("*").alias("replies"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
    )
