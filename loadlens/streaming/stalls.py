"""Detect stalled load jobs with session windows.

A job's *heartbeats* are its creation event and its polls. Heartbeats at most one timeout apart form
a session, which the watermark closes once event time is more than the timeout past the last one.
A job has stalled if its first session closes without a poll that reports a terminal status.

Each session uses one small state row regardless of its length, and is evicted when it closes. To
distinguish later sessions from the first, a table records when each job's first session ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    session_window,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from loadlens.cluster.status import ending
from loadlens.execution import freeing_scratch, materialize
from loadlens.functions.clock import epoch_micros, from_epoch_micros
from loadlens.operators.joins import look_up
from loadlens.sinks.groups import GroupedTable
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.streaming.feed import CurrentTable
from loadlens.streaming.timeline import STRETCH, Timeline, is_overdue, stretched
from loadlens.streaming.writers import for_each_batch

STALL_TABLE = "stalled_jobs"
TIMEOUT_SECONDS = 30

_DAILY_LAYOUT = TableLayout(folder=("day", "to_date(created_at)"), cluster_by=("day",))
_FIRST_SESSIONS = GroupedTable(
    "_history/first_sessions", ("job_id", "created_at"), (), _DAILY_LAYOUT
)


def build_heartbeat_timeline(
    jobs: CurrentTable, timeout_s: int = TIMEOUT_SECONDS
) -> Timeline:
    """Build a timeline of polls, adding each job's creation event once event time reaches it.

    Polls for unknown jobs and polls more than the timeout late are rejected. They still advance
    event time: each batch includes a clock row with a null ``job_id`` that carries its end time.
    """
    if timeout_s < 0:
        raise ValueError("the timeout must not be negative")

    def prepare_batch(
        polls: DataFrame, clock_before: Column, clock_after: Column
    ) -> DataFrame:
        known_jobs = jobs().select("job_id", "run_id", "created_at", "n_clients")
        is_late = is_overdue(clock_before, timeout_s)
        reason = when(isnull("run_id"), "unknown_job").when(is_late, "late")
        heartbeats = look_up(polls, known_jobs, ["job_id"], "left").withColumn(
            "reason", reason
        )
        created_at, (since, until) = col("created_at"), map(
            from_epoch_micros, (clock_before, clock_after)
        )
        new_jobs = known_jobs.filter(
            (since.isNull() | (created_at > since)) & (created_at <= until)
        )
        clock_row = polls.sparkSession.range(1).select(until.alias("ts")).dropna()
        for extra_rows in (new_jobs.withColumn("ts", created_at), clock_row):
            heartbeats = heartbeats.unionByName(extra_rows, allowMissingColumns=True)
        return heartbeats

    return Timeline(STALL_TABLE, ("job_polls",), lambda polls: polls, prepare_batch)


def stream_stalled_jobs(
    heartbeats: DataFrame, output: Output, timeout_s: int = TIMEOUT_SECONDS
) -> list[DataStreamWriter]:
    """Append each stalled job in :func:`build_heartbeat_timeline` to :data:`STALL_TABLE` once."""
    is_poll = isnotnull("poll_id")
    job_key = list(_FIRST_SESSIONS.group)
    session = session_window(
        "place", f"{timeout_s * 1_000_000 * STRETCH + 1} microseconds"
    )
    last_poll = F.max(when(is_poll, struct("ts", "poll_id", "succeeded", "failed")))
    sessions = (
        heartbeats.withColumn("place", stretched(epoch_micros("ts")))
        .withWatermark("place", "0 seconds")
        .groupBy(*job_key, "run_id", session)
        .agg(
            F.max("ts").alias("silent_since"),
            bool_or(is_poll & ending().isNotNull()).alias("has_ended"),
            *(
                zeroifnull(last_poll[name]).alias(name)
                for name in ("succeeded", "failed")
            ),
        )
        .drop("session_window")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with freeing_scratch():
            closed = materialize(batch.dropna(subset="job_id"))
            inactive_jobs = closed.select(*job_key).distinct()
            session_ends = closed.select(*job_key, "silent_since")
            known_ends = session_ends.union(
                _FIRST_SESSIONS.read(output, inactive_jobs, session_ends)
            )
            first_ends = materialize(
                known_ends.groupBy(*job_key)
                .agg(F.min("silent_since"))
                .toDF(*session_ends.columns)
            )
            stalled = closed.join(first_ends, first_ends.columns).filter(
                ~col("has_ended")
            )
            stalled_jobs = stalled.select(
                "job_id", "run_id", "silent_since", "succeeded", "failed"
            )
            output.append_batch(STALL_TABLE, stalled_jobs, batch_id)
            _FIRST_SESSIONS.replace(output, inactive_jobs, first_ends)

    return [
        for_each_batch(sessions, STALL_TABLE, output, process_batch).outputMode(
            "append"
        )
    ]
