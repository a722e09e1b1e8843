"""Tests for table sinks under reruns, failures and partial writes."""

from __future__ import annotations

import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, raise_error, when

from loadlens.collection.tables import LIVE
from loadlens.execution import materialize
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.table_files import COMPACTION_INTERVAL_BATCHES
from loadlens.sinks.text_files import write_csv_files
from loadlens.sinks.upserts import UpsertTable
from loadlens.storage import Location, create_scratch_location
from tests.comparing import collect_sorted_rows

PARITY_LAYOUT = TableLayout(folder=("parity", "id % 2"), sort_by=("id",))


def create_changes_df(spark, *rows):
    return spark.createDataFrame(rows, "id int, value string, withdrawn boolean")


def test_replace_backs_up_previous_table(spark, output):
    output.replace("numbers", spark.range(3))
    assert collect_sorted_rows(output.replace("numbers", spark.range(1))) == [(0,)]
    assert collect_sorted_rows(output.read("_replaced/numbers/*")) == [(0,), (1,), (2,)]


def test_failed_write_leaves_table_unchanged(spark, output):
    output.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="broken"):
        output.replace("numbers", spark.range(5).filter(raise_error("broken").isNull()))
    assert collect_sorted_rows(output.read("numbers")) == [(0,), (1,)]


def test_replace_folders_overwrites_only_written_partitions(spark, output):
    output.replace_folders("numbers", spark.range(4), PARITY_LAYOUT)
    stored_df = output.replace_folders("numbers", spark.range(6, 7), PARITY_LAYOUT)
    assert collect_sorted_rows(stored_df) == [(1,), (3,), (6,)]


def test_interrupted_partition_overwrite_is_recovered(spark, output, monkeypatch):
    original_move = Location.move_to

    def interrupt_before_second_partition(folder, target):
        if "_pending" in folder.path and "parity=1" in target.path:
            raise KeyboardInterrupt
        original_move(folder, target)

    output.replace_folders("numbers", spark.range(2), PARITY_LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", interrupt_before_second_partition)
        output.replace_folders("numbers", spark.range(10, 12), PARITY_LAYOUT)
    output.finish_replacing("numbers")
    assert collect_sorted_rows(output.read("numbers"), "id") == [(10,), (11,)]


def test_append_adds_only_missing_keys(spark, output):
    output.append_missing("numbers", spark.range(2), ["id"], PARITY_LAYOUT)
    stored_df = output.append_missing(
        "numbers", spark.range(1, 4), ["id"], PARITY_LAYOUT
    )
    assert collect_sorted_rows(stored_df) == [(0,), (1,), (2,), (3,)]


def test_append_does_not_commit_task_output_from_killed_job(spark, output):
    output.append_missing("numbers", spark.range(2), ["id"], PARITY_LAYOUT)
    # Output from completed tasks is staged here until the job commits.
    staging_dir = output.root / "numbers/_temporary/0/task_0_0001_m_000000"
    spark.range(2, 3).write.parquet((staging_dir / "parity=0").path)

    stored_df = output.append_missing("numbers", spark.range(4), ["id"], PARITY_LAYOUT)
    assert collect_sorted_rows(stored_df) == [(0,), (1,), (2,), (3,)]


def test_upsert_inserts_updates_and_deletes(spark, output):
    table = UpsertTable("board", ("id",))
    table.apply(
        output,
        create_changes_df(spark, (1, "a", False), (2, "b", False), (3, "c", False)),
        0,
    )
    for _ in range(2):
        table.apply(
            output,
            create_changes_df(spark, (1, None, False), (2, "b", True), (4, "d", False)),
            1,
        )
        assert collect_sorted_rows(table.read(output)) == [
            (1, None),
            (3, "c"),
            (4, "d"),
        ]
    with pytest.raises(ValueError, match="ahead"):
        table.apply(
            output, create_changes_df(spark, (9, "from a lost checkpoint", False)), 0
        )


@pytest.mark.parametrize("moves_before_stop", [0, 3, 4, 6])
def test_interrupted_upsert_is_atomic(spark, output, monkeypatch, moves_before_stop):
    table = UpsertTable("board", ("id",))
    original_move = Location.move_to
    move_counter = itertools.count()
    rows_before = [(1, "a"), (2, "b")]
    rows_after = [(1, "a"), (2, "new"), (3, "new")]

    def move_or_interrupt(folder, target):
        if next(move_counter) == moves_before_stop:
            raise KeyboardInterrupt
        original_move(folder, target)

    table.apply(
        output, create_changes_df(spark, (1, "a", False), (2, "b", False)).coalesce(1)
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_or_interrupt)
        table.apply(
            output, create_changes_df(spark, (2, "new", False), (3, "new", False))
        )
    assert collect_sorted_rows(table.read(output)) == (
        rows_after if moves_before_stop else rows_before
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, output):
    table = UpsertTable("numbers", ("id",), PARITY_LAYOUT)
    table.apply(
        output, spark.range(0, 100, numPartitions=5).withColumn("value", lit("old"))
    )
    files_before = set(table.read(output).inputFiles())
    table.apply(output, spark.range(7, 8).withColumn("value", lit("new")))
    assert (
        len(files_before) == 10
        and len(files_before - set(table.read(output).inputFiles())) == 1
    )
    assert collect_sorted_rows(table.read(output).groupBy("value").count()) == [
        ("new", 1),
        ("old", 99),
    ]


def test_streaming_upsert_periodically_compacts_small_files(spark, output):
    table = UpsertTable("numbers", ("id",))
    table.apply(output, spark.range(0, 60, numPartitions=30), 0)
    table.apply(output, spark.range(60, 61), COMPACTION_INTERVAL_BATCHES)
    assert (
        len(table.read(output).inputFiles()) < 15 and table.read(output).count() == 61
    )


def test_collected_files_are_range_partitioned_by_run_id(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    run_id = when(col("id") % 3 == 0, 100).otherwise(pmod(F.hash("id"), lit(200)))
    df = session.range(9000).withColumn("run_id", run_id)
    df = df.selectExpr(
        "id poll_id", "run_id", "'seq' sequence", "0 repetition", "1 job_id"
    )
    stored_df = LIVE.merge(Output(session, output.root.path), df)
    by_file = stored_df.groupBy("_metadata.file_name")
    file_stats = collect_sorted_rows(
        by_file.agg(F.min("run_id"), F.max("run_id"), F.count("*")).drop("file_name")
    )
    assert len(file_stats) == 8 and max(count for *_, count in file_stats) < 2000
    assert all(
        previous[1] <= current[0]
        for previous, current in itertools.pairwise(file_stats)
    )


def test_large_text_file_is_concatenated_in_order_across_tasks(spark, output):
    file = when(col("id") % 10_000 == 0, "a/small.csv").otherwise("b/large.csv")
    line = format_string('%d,"ü\n""quoted""\n"\r\n', "id")
    lines_df = spark.range(100_000).select("id", file.alias("file"), line.alias("line"))
    written_df = write_csv_files(lines_df.repartition(5), output, "texts", order=["id"])

    assert collect_sorted_rows(written_df) == [
        ("a/small.csv", 10),
        ("b/large.csv", 99_990),
    ]
    expected = "".join(
        f'{n},"ü\n""quoted""\n"\r\n' for n in range(100_000) if n % 10_000
    )
    assert Path(output.root.path, "texts/b/large.csv").read_bytes() == expected.encode()


def test_write_csv_files_rejects_path_traversal(spark, output):
    lines_df = spark.createDataFrame(
        [("../escaped.csv", "x\n")], "file string, line string"
    )
    with pytest.raises(PySparkException, match="does not lie below"):
        write_csv_files(lines_df, output, "texts", order=[]).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_location_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_location(SimpleNamespace(conf={}, sparkContext=context))
