"""Sliding-window counter increases, published immediately and updated when late samples arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode
from pyspark.sql.streaming import DataStreamWriter

from loadlens.functions.clock import seconds, time_block
from loadlens.operators.sliding import DEFAULT_WINDOW, SlidingWindow, sliding_increase
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.upserts import UpsertTable
from loadlens.sources.time_ranges import build_time_range_filter
from loadlens.streaming.history import HistoryStore
from loadlens.streaming.writers import for_each_batch
from loadlens.timeseries.samples import (
    SERIES_KEY,
    is_counter,
    aggregate_by_series_and_time,
    samples,
)

COUNTER_INCREASES = UpsertTable(
    "counter_increases",
    key=(*SERIES_KEY, "window_end"),
    layout=TableLayout(
        folder=("day", "to_date(window_end)"),
        cluster_by=("day",),
        cluster_part="hour(window_end)",
    ),
    time="window_end",
    decides_folder=True,
    schema="""
        namespace string, metric string, label_set string, window_end timestamp_ntz,
        samples bigint, increase double
    """,
)

_SAMPLE_HISTORY = HistoryStore("counter_samples")


def stream_counter_increases(
    samples_df: DataFrame, output: Output, window: SlidingWindow = DEFAULT_WINDOW
) -> list[DataStreamWriter]:
    """Update :data:`COUNTER_INCREASES` by recomputing only the windows with new samples."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_bucket, *adjacent_buckets = _get_adjacent_time_buckets(window.range_s)
        sized_window = window.sized_for(batch_df)
        history_df = _SAMPLE_HISTORY.add(
            output,
            samples(batch_df, tasks=sized_window.tasks),
            current_bucket,
            batch_id,
            adjacent_buckets,
        )
        has_new_samples = bool_or("is_new").alias("is_new")
        nearby_df = _filter_near_new_samples(history_df, window.range_s)
        deduplicated_df = aggregate_by_series_and_time(
            nearby_df,
            SERIES_KEY,
            [F.max("value").alias("value"), has_new_samples],
            sized_window.tasks,
        )
        windows_df = sliding_increase(
            deduplicated_df,
            SERIES_KEY,
            {"increase": "value"},
            sized_window,
            also=[has_new_samples],
        )
        COUNTER_INCREASES.apply(
            output, windows_df.filter("is_new").drop("is_new"), batch_id
        )

    return [
        for_each_batch(
            samples_df.filter(is_counter()),
            COUNTER_INCREASES.name,
            output,
            process_batch,
        )
    ]


def _get_adjacent_time_buckets(range_s: int) -> list[Column]:
    """Return the time buckets containing ``ts``, ``ts - range_s`` and ``ts + range_s``."""
    offsets = (0, -range_s, range_s)
    return [time_block(col("ts") + seconds(offset), 4 * range_s) for offset in offsets]


def _filter_near_new_samples(history_df: DataFrame, range_s: int) -> DataFrame:
    """Return a superset of the rows within ``range_s`` of a new row in the same series.

    Only rows from earlier batches are joined, and only those near the new rows' time range.
    """
    current_bucket, *adjacent_buckets = _get_adjacent_time_buckets(range_s)
    new_df = history_df.filter("is_new")
    existing_df = history_df.filter(
        ~col("is_new") & build_time_range_filter(new_df, "ts", range_s)
    )
    lookup_keys_df = new_df.select(
        *SERIES_KEY, explode(array(*adjacent_buckets)).alias("block")
    )
    nearby_df = existing_df.withColumn("block", current_bucket).join(
        lookup_keys_df.distinct(), [*SERIES_KEY, "block"], "left_semi"
    )
    return new_df.unionByName(nearby_df.drop("block"))
