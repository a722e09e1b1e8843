"""Track changes in each run's running server count from pod listings that may be out of order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, to_date
from pyspark.sql.streaming import DataStreamWriter

from loadlens.cluster.pods import server_sightings
from loadlens.domain import LISTING_SLACK_SECONDS
from loadlens.functions.clock import time_block
from loadlens.operators.joins import look_up
from loadlens.operators.ordered import with_previous_row
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.upserts import DELETE_FLAG_COLUMN, UpsertTable
from loadlens.sources.time_ranges import prune_files_by_time_range
from loadlens.streaming.feed import CurrentTable
from loadlens.streaming.history import (
    HistoryStore,
    filter_updated_keys,
    with_lookup_hints,
)
from loadlens.streaming.writers import for_each_batch

_LISTING_COLUMNS = ("poll_id", "run_id", "ts", "day")
_POLL_DAY_EXPR = "to_date(ts)"
_LISTING_SLACK = timedelta(seconds=LISTING_SLACK_SECONDS)

SERVER_CHANGES = UpsertTable(
    "server_changes",
    key=("poll_id",),
    layout=TableLayout(folder=("day", _POLL_DAY_EXPR)),
    decides_folder=True,
    schema="poll_id bigint, run_id bigint, ts timestamp_ntz, servers_before int, servers_after int",
)

_SERVER_SNAPSHOT_HISTORY = HistoryStore("server_sightings")
_SERVER_COUNT_HISTORY = HistoryStore("server_counts")


def stream_server_changes(
    jobs: CurrentTable, polls: CurrentTable, snapshots: DataFrame, output: Output
) -> list[DataStreamWriter]:
    """Incrementally update :data:`SERVER_CHANGES`.

    Only listings with new pods are recounted, and only those listings and their successors are
    re-evaluated. Counts are partitioned by job creation date, so all of a run's counts are in the
    partitions for its jobs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        listing_polls = _look_up_listing_polls(batch, polls())
        known_jobs = jobs().select(
            "job_id", "run_id", to_date("created_at").alias("day")
        )
        listings = (
            look_up(listing_polls, known_jobs, ["job_id"])
            .select(*_LISTING_COLUMNS)
            .distinct()
        )
        batch_servers = look_up(server_sightings(batch), listings, ["poll_id"])
        history = _SERVER_SNAPSHOT_HISTORY.add(
            output, batch_servers, col("poll_id"), batch_id, period=_POLL_DAY_EXPR
        )
        updated_counts = (
            filter_updated_keys(history, "poll_id")
            .groupBy(*_LISTING_COLUMNS)
            .agg(count_distinct("server").cast("int").alias("servers"))
        )
        updated_runs = history.filter("is_new").select("run_id").distinct()
        run_days = look_up(
            known_jobs.drop("job_id"), updated_runs, ["run_id"], "left_semi"
        )
        hinted_counts = with_lookup_hints(updated_counts, run_days)
        counts = _SERVER_COUNT_HISTORY.add(
            output, hinted_counts, col("run_id"), batch_id, period="day"
        )
        SERVER_CHANGES.apply(
            output,
            _recompute_server_changes(filter_updated_keys(counts, "run_id")),
            batch_id,
        )

    return [for_each_batch(snapshots, SERVER_CHANGES.name, output, process_batch)]


def _look_up_listing_polls(listings: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the listings' polls. Prune files by time, falling back to a full scan on any miss."""
    poll_ids = listings.select("poll_id").distinct()
    min_ts, max_ts = listings.agg(F.min("ts"), F.max("ts")).first()
    if min_ts is not None:
        pruned_polls = prune_files_by_time_range(
            polls, "ts", min_ts - _LISTING_SLACK, max_ts + _LISTING_SLACK
        )
        polls = (
            pruned_polls
            if poll_ids.join(pruned_polls, "poll_id", "left_anti").isEmpty()
            else polls
        )
    return look_up(polls, poll_ids, ["poll_id"], "left_semi")


def _recompute_server_changes(counts: DataFrame) -> DataFrame:
    # Pods are only ever added to a listing, so its maximum count is also its latest.
    listings = counts.groupBy("run_id", "ts", "poll_id").agg(
        F.max("servers").alias("servers"),
        bool_or("is_new").alias("is_new"),
        bool_or(~col("is_new")).alias("judged_before"),
    )
    previous = col("previous")
    is_change = previous.isNotNull() & (previous.servers != col("servers"))
    return (
        with_previous_row(
            listings,
            ["servers", "is_new", "judged_before"],
            keys=["run_id"],
            order=["ts", "poll_id"],
            block=time_block("ts"),
        )
        .filter((col("is_new") | previous.is_new) & (is_change | col("judged_before")))
        .select(
            "poll_id",
            "run_id",
            "ts",
            previous.servers.alias("servers_before"),
            col("servers").alias("servers_after"),
            (~is_change).alias(DELETE_FLAG_COLUMN),
        )
    )
