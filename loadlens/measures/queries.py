"""Queries over polled metrics server replies, per entry, per poll and per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadlens.execution import cached, run_concurrently
from loadlens.measures.polls import (
    SAMPLED_MEASURES,
    failure_rates,
    pivot_measures_by_poll,
    reply_readings,
    response_stats,
)
from loadlens.measures.replies import decode_replies, rejected_replies, reply_values
from loadlens.sinks.output import Output
from loadlens.sources.tables import read_table, read_tables


def decode_instant_vector(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the JSON replies into one value per active pod or GPU.

    Writes ``reply_values`` and ``rejected/metric_responses``.
    """
    sink = Output(spark, output)
    with cached(_read_decoded_replies(spark, source)) as replies:
        values, _ = run_concurrently(
            lambda: sink.replace("reply_values", reply_values(replies)),
            lambda: sink.set_aside("metric_responses", rejected_replies(replies)),
        )
    return values


def poll_measures(spark: SparkSession, source: str) -> DataFrame:
    """Return the proxy overhead, GPU utilisation and total latency for each poll."""
    return pivot_measures_by_poll(reply_readings(_read_decoded_replies(spark, source)))


def job_sample_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return the mean and standard deviation of polled overhead and GPU utilisation per job."""
    jobs, responses = read_tables(spark, source, "client_jobs", "metric_responses")
    stats = jobs.select("job_id").join(response_stats(responses), "job_id", "left")
    return stats.fillna(0, [f"{name}_n" for name in SAMPLED_MEASURES])


def reply_failures(spark: SparkSession, source: str) -> DataFrame:
    """Report how often per day, and why, the metrics server returned no measurement."""
    return failure_rates(_read_decoded_replies(spark, source))


def _read_decoded_replies(spark: SparkSession, source: str) -> DataFrame:
    return decode_replies(read_table(spark, source, "metric_responses"))
