"""Streaming queries that track the status, polled statistics and reports of running load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from loadlens.cluster.status import find_orphan_rows, compute_job_status
from loadlens.domain import CONFIGURATION_KEY, REPETITION_KEY
from loadlens.execution import run_concurrently
from loadlens.measures.polls import pivot_measures_by_poll, reply_readings, sample_stats
from loadlens.measures.replies import decode_replies, rejected_replies
from loadlens.operators.joins import look_up
from loadlens.reports.figures import REPORT_METRICS, LOG_KEY, extract_log_metrics
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.upserts import UpsertTable
from loadlens.streaming.feed import CurrentTable
from loadlens.streaming.history import (
    HistoryStore,
    track_days_per_key,
    filter_updated_keys,
    with_lookup_hints,
)
from loadlens.streaming.writers import for_each_batch

# Job IDs are unordered, but a batch's jobs span only a few start dates, so partition by day.
_DAILY_LAYOUT = TableLayout(
    folder=("day", "day"), cluster_by=("day",), sort_by=("job_id",)
)

JOB_BOARD = UpsertTable(
    "job_board",
    key=("job_id",),
    layout=_DAILY_LAYOUT,
    decides_folder=True,
    schema="""
        job_id bigint, status string, succeeded int, failed int,
        finished_at timestamp_ntz, last_poll_at timestamp_ntz
    """,
)
JOB_STATS = UpsertTable(
    "job_stats",
    key=("job_id",),
    layout=_DAILY_LAYOUT,
    schema="""
        job_id bigint, envoy_overhead_n bigint, gpu_util_n bigint, envoy_overhead_avg double,
        envoy_overhead_std double, gpu_util_avg double, gpu_util_std double
    """,
)
REPORT_TABLE = "client_reports"

_BOUNDARY_POLL_HISTORY = HistoryStore("telling_polls")
_READING_HISTORY = HistoryStore("reply_readings")


def stream_job_status(
    load_jobs: CurrentTable, polls_df: DataFrame, output: Output
) -> list[DataStreamWriter]:
    """Update :data:`JOB_BOARD` by recomputing the status of each job with a new poll."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        jobs_df = load_jobs()
        boundary_polls_df = _with_creation_day(
            _select_boundary_polls(batch_df), jobs_df
        )
        history_df = _BOUNDARY_POLL_HISTORY.add(
            output, boundary_polls_df, col("job_id"), batch_id, period="day"
        )
        status_df = compute_job_status(
            jobs_df,
            filter_updated_keys(history_df, "job_id"),
            F.max("day").alias("day"),
        )
        orphans_df = find_orphan_rows(batch_df, jobs_df)
        run_concurrently(
            lambda: JOB_BOARD.apply(output, status_df, batch_id),
            lambda: output.append_batch(
                "rejected/job_board_polls", orphans_df, batch_id
            ),
        )

    return [for_each_batch(polls_df, JOB_BOARD.name, output, process_batch)]


def stream_job_stats(responses_df: DataFrame, output: Output) -> list[DataStreamWriter]:
    """Update :data:`JOB_STATS` incrementally. Each response is parsed once and stored as a number.

    A job's row is partitioned by the date of its earliest response, so a late response with an
    earlier date moves it to another partition.
    """
    first_day = F.min("day").alias("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _READING_HISTORY.add(
            output, batch_df, col("job_id"), batch_id, period="day"
        )
        stats_df = sample_stats(
            pivot_measures_by_poll(
                filter_updated_keys(history_df, "job_id"), first_day
            ),
            first_day,
        )
        rejected_df = rejected_replies(history_df.filter("is_new")).distinct()
        run_concurrently(
            lambda: JOB_STATS.apply(
                output, stats_df, batch_id, folders=_DAILY_LAYOUT.folders_of(history_df)
            ),
            lambda: output.append_batch(
                "rejected/job_stats_responses", rejected_df, batch_id
            ),
        )

    readings_df = reply_readings(decode_replies(responses_df)).withColumn(
        "day", to_date("ts")
    )
    stream_df = with_lookup_hints(
        readings_df, track_days_per_key(responses_df, "job_id")
    )
    return [
        for_each_batch(stream_df, JOB_STATS.name, output, process_batch).outputMode(
            "update"
        )
    ]


def build_client_reports(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Join each log's metrics to its job's configuration, for all known jobs, finished or not."""
    joined_df = look_up(extract_log_metrics(logs_df), jobs_df, ["job_id"])
    return joined_df.select(
        *LOG_KEY, *REPETITION_KEY, *CONFIGURATION_KEY, *REPORT_METRICS
    )


def stream_client_reports(
    load_jobs: CurrentTable, logs_df: DataFrame, output: Output
) -> list[DataStreamWriter]:
    """Append each new log's metrics to :data:`REPORT_TABLE`.

    Logs are deduplicated against the target table, so the stream is stateless.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        jobs_df = load_jobs()
        reports_df = _with_creation_day(
            build_client_reports(jobs_df, batch_df), jobs_df
        )
        partitions = _DAILY_LAYOUT.folders_of(_with_creation_day(batch_df, jobs_df))
        orphans_df = find_orphan_rows(batch_df.drop("log_text"), jobs_df)
        run_concurrently(
            lambda: output.append_missing(
                REPORT_TABLE, reports_df, LOG_KEY, _DAILY_LAYOUT, partitions
            ),
            lambda: output.append_batch(
                "rejected/client_report_logs", orphans_df, batch_id
            ),
        )

    return [for_each_batch(logs_df, REPORT_TABLE, output, process_batch)]


def _with_creation_day(df: DataFrame, jobs_df: DataFrame) -> DataFrame:
    return look_up(
        df, jobs_df.select("job_id", to_date("created_at").alias("day")), ["job_id"]
    )


def _select_boundary_polls(polls_df: DataFrame) -> DataFrame:
    """Keep the first and last poll per job and pair of counts; no others can affect the status."""
    sort_key = struct("ts", "poll_id")
    boundaries_df = polls_df.groupBy("job_id", "succeeded", "failed").agg(
        array(F.min(sort_key), F.max(sort_key)).alias("ends")
    )
    return boundaries_df.select("job_id", "succeeded", "failed", inline("ends"))
