"""The live metrics table, built from polls, pod snapshots and responses arriving in any order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from loadlens.cluster.pods import extract_pod_roles
from loadlens.collection.live import live_rows, filter_running_pods
from loadlens.execution import run_concurrently
from loadlens.measures.polls import pivot_measures_by_poll, reply_readings
from loadlens.measures.replies import decode_replies, rejected_replies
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

LIVE_METRICS = UpsertTable(
    "streamed_live_metrics",
    key=("poll_id",),
    layout=TableLayout(folder=("day", "to_date(ts)"), cluster_by=("day",)),
    decides_folder=True,
    schema="""
        poll_id bigint, job_id bigint, run_id bigint, sequence string, repetition int,
        ts timestamp_ntz, running_clients int, running_servers int,
        envoy_overhead double, gpu_util double, total_latency double
    """,
)

_POLL_FRAGMENT_HISTORY = HistoryStore("poll_pieces")


def stream_live_metrics(
    load_jobs: CurrentTable,
    polls_df: DataFrame,
    snapshots_df: DataFrame,
    responses_df: DataFrame,
    output: Output,
) -> list[DataStreamWriter]:
    """Update :data:`LIVE_METRICS` by recomputing the row of each poll with a new fragment.

    A fragment is a poll record, pod snapshot or metric response. New fragments can only add data
    to a row, so deletes are never needed. Fragments are partitioned by their own event date, which
    may differ from the poll's.
    """
    streams_by_type = {
        "poll": polls_df,
        "pod": filter_running_pods(extract_pod_roles(snapshots_df, "ts")),
        "reply": reply_readings(decode_replies(responses_df)),
    }
    fragments_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.withColumn("piece", lit(fragment_type))
            for fragment_type, df in streams_by_type.items()
        ),
    ).withColumn("day", to_date("ts"))
    timestamp_dfs = (
        df.select("poll_id", "ts") for df in (polls_df, snapshots_df, responses_df)
    )
    stream_df = with_lookup_hints(
        fragments_df,
        track_days_per_key(reduce(DataFrame.union, timestamp_dfs), "poll_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _POLL_FRAGMENT_HISTORY.add(
            output, batch_df, col("poll_id"), batch_id, period="day"
        )
        affected_df = filter_updated_keys(history_df, "poll_id")
        affected_polls_df, roles_df, readings_df = (
            affected_df.filter(col("piece") == fragment_type).select(*df.columns)
            for fragment_type, df in streams_by_type.items()
        )
        metrics_df = live_rows(
            load_jobs(),
            affected_polls_df,
            roles_df.drop("ts"),
            pivot_measures_by_poll(readings_df),
        )
        rejected_df = rejected_replies(history_df.filter("is_new")).distinct()
        run_concurrently(
            lambda: LIVE_METRICS.apply(output, metrics_df, batch_id),
            lambda: output.append_batch(
                "rejected/live_metric_responses", rejected_df, batch_id
            ),
        )

    return [
        for_each_batch(stream_df, LIVE_METRICS.name, output, process_batch).outputMode(
            "update"
        )
    ]
