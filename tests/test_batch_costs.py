"""Tests that the data read per micro-batch depends on the batch, not on the size of the history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from loadlens.catalog import get_all_jobs
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.upserts import UpsertTable
from loadlens.streaming.history import HistoryStore, filter_updated_keys
from tests.recordings import SourceBuilder, at, job, poll, reply, servers
from tests.stores import get_file_mtimes

SECONDS_PER_DAY = 86_400


@pytest.fixture
def take_in(spark, source, output, tmp_path):
    """Provide a function that writes rows to an inbox, runs a stream on them and returns its table."""
    inbox = SourceBuilder(tmp_path / "inbox")
    return lambda stream, **tables: stream(
        spark, source.path, output.root.path, inbox.add(**tables)
    )


def get_files_for_day(output, day: int) -> dict:
    """Return mtimes of table and history files in the partition ``day`` days after the start."""
    partition_glob = f"*={at(day * SECONDS_PER_DAY).date()}/*"
    return get_file_mtimes(output, f"[!_]*/{partition_glob}") | get_file_mtimes(
        output, f"_history/*/{partition_glob}"
    )


def get_bytes_read(spark) -> int:
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() for stats in fs_stats)


def test_bytes_read_stay_stable_across_batches_of_hashed_keys(spark, output):
    history, bytes_read = HistoryStore("pieces"), []
    table = UpsertTable(
        "counts", ("key",), TableLayout(folder=("day", "day")), decides_folder=True
    )
    for batch_no in range(10):
        # Each batch has one day's 20,000 keys, spread across all buckets, plus some from the next day.
        ids_df = spark.range(
            20_000 * batch_no, 20_000 * batch_no + 21_000, numPartitions=2
        )
        batch_df = ids_df.selectExpr("xxhash64(id) AS key", "id div 20000 AS day")
        bytes_before = get_bytes_read(spark)
        updated_df = filter_updated_keys(
            history.add(output, batch_df, col("key"), batch_no, period="day"), "key"
        )
        table.apply(output, updated_df.groupBy("key", "day").count(), batch_no)
        bytes_read.append(get_bytes_read(spark) - bytes_before)
    assert 0 < max(bytes_read[2:]) < 1.2 * min(bytes_read[2:])
    assert tuple(table.read(output).agg(count("*"), F.sum("count")).first()) == (
        201_000,
        210_000,
    )
