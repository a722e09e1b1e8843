"""List, filter and summarise run folders, and find the latest run per namespace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    regexp_replace,
    size,
    split,
    when,
)

from loadlens.archive.files import KIND_OTHER, STATUS_OK, audit
from loadlens.archive.formats import RUN_KEY
from loadlens.domain import RUN_PREFIX
from loadlens.functions.fields import parse_field
from loadlens.operators.joins import look_up
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output

_RUN_NAME_PATTERN = (
    rf"\A{RUN_PREFIX}(\d\d\d\d)(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)(?:_\d+)?\z"
)


def run_day(run_name_col: str = "run_name") -> str:
    """Return a SQL expression for the date in a run name, or 0 if it has none.

    Partitioning by this value sends new runs to new partitions.
    """
    return f"zeroifnull(try_cast(regexp_extract({run_name_col}, '^{RUN_PREFIX}([0-9]{{8}})') AS INT))"


def run_day_layout(*sort_cols: str) -> TableLayout:
    """Return a layout partitioned by :func:`run_day` and sorted by run key and ``sort_cols``."""
    partition = "run_day", run_day()
    return TableLayout(
        folder=partition, cluster_by=partition[:1], sort_by=(*RUN_KEY, *sort_cols)
    )


def read_stored_run(
    output: Output,
    table: str,
    namespace: str,
    run_name: str,
    sequence: str | None = None,
) -> DataFrame:
    """Read one run, or one of its sequences, from a table that uses :func:`run_day_layout`."""
    (day,) = output.spark.sql(
        f"SELECT {run_day()} FROM VALUES (?) t(run_name)", [run_name]
    ).first()
    matches_run = (col("namespace") == namespace) & (col("run_name") == run_name)
    run_df = (
        output.read(table).filter((col("run_day") == day) & matches_run).drop("run_day")
    )
    return run_df if sequence is None else run_df.filter(col("sequence") == sequence)


def with_run_columns(files: DataFrame) -> DataFrame:
    """Add the run key columns from each file's path, including for unrecognised files.

    Both columns are empty strings for files outside a run folder.
    """
    segments = split("path", "/")
    key_parts = when(size(segments) > len(RUN_KEY), segments).otherwise(
        lit([""] * len(RUN_KEY))
    )
    return files.withColumns(
        {name: get(key_parts, depth) for depth, name in enumerate(RUN_KEY)}
    )


def filter_by_runs(files: DataFrame, runs: Sequence[str] | None) -> DataFrame:
    """Filter files to the named run folders, or return all files if ``runs`` is None."""
    if runs is None:
        return files
    return (
        with_run_columns(files)
        .filter(col("run_name").isin(*runs))
        .select(*files.columns)
    )


def get_latest_runs(files: DataFrame) -> DataFrame:
    """Return the latest ``run_name`` per namespace, regardless of the folder's contents."""
    run_files = _filter_in_run_folders(files).filter(
        col("run_name").startswith(RUN_PREFIX)
    )
    return run_files.groupBy("namespace").agg(F.max("run_name").alias("run_name"))


def summarise_run_folders(files: DataFrame) -> DataFrame:
    """Return one row per run folder, with file counts and the start time parsed from its name."""
    run_name = col("run_name")
    timestamp_str = when(
        run_name.rlike(_RUN_NAME_PATTERN),
        regexp_replace(run_name, _RUN_NAME_PATTERN, "$1-$2-$3T$4:$5:$6"),
    )
    run_stats = (
        _filter_in_run_folders(audit(files))
        .groupBy(*RUN_KEY)
        .agg(
            parse_field(timestamp_str, "timestamp_ntz").alias("started_at"),
            count_distinct("sequence").alias("sequences"),
            count("*").alias("files"),
            count_if(col("status") == STATUS_OK).alias("usable_files"),
            count_if(col("kind") == KIND_OTHER).alias("stray_files"),
        )
    )
    latest_runs = get_latest_runs(files).withColumn("is_latest", lit(True))
    return look_up(run_stats, latest_runs, RUN_KEY, "left").fillna({"is_latest": False})


def _filter_in_run_folders(files: DataFrame) -> DataFrame:
    segments = split("path", "/")
    key_cols = {name: get(segments, depth) for depth, name in enumerate(RUN_KEY)}
    return files.filter(size(segments) > len(RUN_KEY)).withColumns(key_cols)
