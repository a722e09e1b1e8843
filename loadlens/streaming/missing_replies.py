"""Detect missing metrics server replies with a stream-stream outer join.

Every open poll expects one reply per measure within ``wait_s`` seconds before or after it. An
expected reply that is still unmatched after that timeout is emitted and evicted from state.

Polls and replies share one watermark. With separate watermarks, a metrics server outage would stall
the reply watermark and prevent the missing replies from being emitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loadlens.cluster.status import ending
from loadlens.domain import MEASURES
from loadlens.functions.clock import epoch_micros, from_epoch_micros, seconds
from loadlens.operators.joins import look_up
from loadlens.sinks.output import Output
from loadlens.streaming.feed import CurrentTable
from loadlens.streaming.timeline import STRETCH, Timeline, is_overdue, stretched
from loadlens.streaming.writers import append_final

MISSING_REPLIES_TABLE = "missing_replies"
REPLY_TIMEOUT_SECONDS = 30

_POLL, _REPLY = "poll", "reply"
_REQUEST_KEY = ("poll_id", "job_id", "measure")

# Spark adds whole days in the session time zone, where DST can change the length of a day.
_DST_MARGIN_SECONDS = 7200


def build_poll_reply_timeline(
    jobs: CurrentTable, wait_s: int = REPLY_TIMEOUT_SECONDS
) -> Timeline:
    """Build a deduplicated timeline of open polls and replies, without reading reply bodies.

    Polls for unknown jobs and rows that arrive after the timeout are rejected. They still advance
    event time: each batch includes a clock row with a null ``kind`` that carries its end time.
    """
    if wait_s < 0:
        raise ValueError("the wait must not be negative")

    def union_events(polls: DataFrame, responses: DataFrame) -> DataFrame:
        replies = responses.select(*_REQUEST_KEY, "ts", lit(_REPLY).alias("kind"))
        return polls.withColumn("kind", lit(_POLL)).unionByName(
            replies, allowMissingColumns=True
        )

    def prepare_batch(
        batch: DataFrame, clock_before: Column, clock_after: Column
    ) -> DataFrame:
        known_jobs = jobs().select("job_id", "run_id", "n_clients")
        is_poll = col("kind") == _POLL
        reason = when(is_poll & isnull("run_id"), "unknown_job")
        events = (
            look_up(batch.distinct(), known_jobs, ["job_id"], "left")
            .withColumn("reason", reason.when(is_overdue(clock_before, wait_s), "late"))
            .filter(isnotnull("reason") | ~is_poll | ending().isNull())
            .withColumn("seen_at", greatest(epoch_micros("ts"), clock_before))
            .select("kind", *_REQUEST_KEY, "run_id", "ts", "seen_at", "reason")
        )
        clock_row = batch.sparkSession.range(1).select(
            from_epoch_micros(clock_after).alias("ts")
        )
        return events.unionByName(clock_row.dropna(), allowMissingColumns=True)

    return Timeline(
        MISSING_REPLIES_TABLE,
        ("job_polls", "metric_responses"),
        union_events,
        prepare_batch,
    )


def stream_missing_replies(
    events: DataFrame, output: Output, wait_s: int = REPLY_TIMEOUT_SECONDS
) -> list[DataStreamWriter]:
    """Append replies missing from :func:`build_poll_reply_timeline` to :data:`MISSING_REPLIES_TABLE`.

    A reply's event time is set to ``wait_s`` before it was seen, the time of the earliest poll it
    can still match. A poll is therefore finalised as soon as the watermark, which lags the clock
    by ``wait_s``, passes it.
    """
    wait_us, kind = wait_s * 1_000_000, col("kind")
    event_time = when(kind == _REPLY, stretched(col("seen_at") - wait_us, nudge=1))
    watermarked = (
        events.withColumn("micros", epoch_micros("ts"))
        .withColumn("place", event_time.otherwise(stretched(col("micros"), nudge=2)))
        .withWatermark("place", f"{STRETCH * wait_s} seconds")
        # observe() also prevents the filters on kind from being pushed down below the watermark.
        .observe("events", count("*").alias("rows"))
    )
    measures = explode(lit(list(MEASURES)))
    expected = (
        watermarked.filter(kind == _POLL)
        .withColumn("measure", measures)
        .drop("kind", "seen_at")
    )
    reply_columns = (
        col(name).alias(f"reply_{name}") for name in (*_REQUEST_KEY, "micros", "place")
    )
    replies = watermarked.filter(kind == _REPLY).select(*reply_columns)
    join_interval = seconds(2 * STRETCH * wait_s + _DST_MARGIN_SECONDS)
    join_conditions = [
        *(col(name) == col(f"reply_{name}") for name in _REQUEST_KEY),
        F.abs(col("micros") - col("reply_micros")) <= wait_us,
        # These bounds follow from the condition above, but let Spark evict state on each side.
        col("reply_place") < col("place"),
        col("place") < col("reply_place") + join_interval,
    ]

    def select_missing_replies(joined: DataFrame) -> DataFrame:
        missing = joined.filter(isnull("reply_place"))
        return missing.select("poll_id", "measure", "job_id", "run_id", "ts").distinct()

    joined = expected.join(replies, join_conditions, "left")
    return [append_final(joined, MISSING_REPLIES_TABLE, output, select_missing_replies)]
