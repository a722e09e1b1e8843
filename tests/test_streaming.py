"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64
from loadlens.crosscheck import get_sql
from loadlens.sinks.table_files import COMPACTION_INTERVAL_BATCHES
from loadlens.streaming.history import HistoryStore, filter_updated_keys
from tests.comparing import collect_sorted_rows
from tests.recordings import (
    SourceBuilder,
    at,
    make_gauge_sample,
    job,
    log,
    poll,
    reply,
    sample,
    servers,
    make_proxy_counter_samples,
)


@pytest.fixture
def inbox(spark, tmp_path) -> SourceBuilder:
    return SourceBuilder(tmp_path / "inbox")


@pytest.fixture
def deliver(spark, source, inbox, output):
    """Provide a function that writes rows to the inbox, runs a job and returns its table."""
    return lambda job, **tables: job(
        spark, source.path, output.root.path, inbox.add(**tables)
    )


def slice_third(rows: list, index: int) -> list:
    return rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]


def delete_last_commit(output: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for commits_dir in output.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_history_reads_per_batch_stay_bounded_with_unordered_ids(spark, output):
    history, read_stats = HistoryStore("pieces"), []
    for batch_no in range(10):
        # Each batch shares five of its hashed IDs with the previous batch.
        batch_df = spark.range(45 * batch_no, 45 * batch_no + 50, numPartitions=1)
        history_df = history.add(output, batch_df, xxhash64("id"), batch_no)
        read_stats.append((len(history_df.inputFiles()), history_df.count()))
    assert read_stats == [(1, 50)] + [(2, 100)] * 9

    history_df = history.add(
        output, spark.range(45, 46), xxhash64("id"), COMPACTION_INTERVAL_BATCHES
    )
    assert collect_sorted_rows(filter_updated_keys(history_df, "id")) == [
        (45, False),
        (45, False),
        (45, True),
    ]
    assert len(output.read("_history/pieces").inputFiles()) <= 3
