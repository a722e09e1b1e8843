"""Streaming sequence summaries for run directories that are downloaded repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from loadlens.archive.files import (
    KIND_OTHER,
    parse_file_paths,
    get_latest_copies,
    get_rejected_files,
)
from loadlens.archive.formats import FOLDER
from loadlens.archive.runs import run_day_layout, run_day
from loadlens.archive.summaries import summarise_copies, compute_repetition_means
from loadlens.execution import run_concurrently
from loadlens.performance.repetitions import summarise_repetitions
from loadlens.sinks.output import Output
from loadlens.sinks.upserts import DELETE_FLAG_COLUMN, UpsertTable
from loadlens.streaming.history import HistoryStore, filter_updated_keys
from loadlens.streaming.writers import for_each_batch

FOLDER_SUMMARIES = UpsertTable(
    "streamed_folder_summary",
    key=FOLDER,
    layout=run_day_layout("sequence"),
    decides_folder=True,
    schema="""
        namespace string, run_name string, sequence string, repetitions bigint,
        avg_latency_ms_mean double, avg_latency_ms_std double,
        gpu_util_percent_mean double, gpu_util_percent_std double
    """,
)

_DIGEST_HISTORY = HistoryStore("file_digests")


def stream_folder_summaries(
    downloads_df: DataFrame, output: Output
) -> list[DataStreamWriter]:
    """Update :data:`FOLDER_SUMMARIES` incrementally. Each download is parsed once, on arrival."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = _DIGEST_HISTORY.add(
            output, batch_df, xxhash64(*FOLDER), batch_id, period=run_day()
        )
        new_df = history_df.filter("is_new")
        repetitions_df = compute_repetition_means(
            get_latest_copies(filter_updated_keys(history_df, *FOLDER))
        )
        changes_df = (
            new_df.select(*FOLDER)
            .distinct()
            .join(summarise_repetitions(repetitions_df, FOLDER), list(FOLDER), "left")
            .withColumn(DELETE_FLAG_COLUMN, isnull("repetitions"))
        )
        rejected_df = get_rejected_files(new_df).distinct()
        run_concurrently(
            lambda: FOLDER_SUMMARIES.apply(output, changes_df, batch_id),
            lambda: output.append_batch(
                "rejected/streamed_files", rejected_df, batch_id
            ),
        )

    digests_df = parse_file_paths(summarise_copies(downloads_df)).filter(
        col("kind") != KIND_OTHER
    )
    return [for_each_batch(digests_df, FOLDER_SUMMARIES.name, output, process_batch)]
