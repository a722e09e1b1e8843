"""Source table readers.

A *source* is a directory with one ``NAME.parquet`` file or directory per table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    regexp_extract,
    try_validate_utf8,
)

from loadlens.sources.folders import read_folder, read_in_pieces
from loadlens.sources.schemas import SCHEMAS
from loadlens.storage import Location

_LOG_FILE_PATTERN = r"\A(-?\d+)/([^/]+)\.log\z"

_logger = logging.getLogger(__name__)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table with its predefined schema."""
    location = table_location(spark, source, name)
    if not location.exists():
        raise FileNotFoundError(f"the table {location} does not exist")
    return spark.read.schema(SCHEMAS[name]).parquet(location.path)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def read_optional_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table, or return an empty DataFrame if it doesn't exist."""
    if table_location(spark, source, name).exists():
        return read_table(spark, source, name)
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def table_location(spark: SparkSession, source: str, name: str) -> Location:
    return Location(spark, source) / f"{name}.parquet"


def read_pod_logs(spark: SparkSession, source: str) -> DataFrame:
    """Read the client logs, with the full text of one log per row.

    If there is no ``pod_logs`` table, fall back to files named ``JOB_ID/POD_NAME.log`` in the
    source's ``pod_logs`` directory or in the source root. Other ``.log`` files there are skipped
    with a warning.
    """
    if table_location(spark, source, "pod_logs").exists():
        return read_table(spark, source, "pod_logs")
    root = Location(spark, source)
    files_df = read_folder(
        root / "pod_logs" if (root / "pod_logs").exists() else root, r"\.log\z"
    )
    job_id = regexp_extract("path", _LOG_FILE_PATTERN, 1).try_cast("bigint")
    skipped_count, example_path = (
        files_df.filter(job_id.isNull()).agg(count("*"), F.min("path")).first()
    )
    if skipped_count:
        _logger.warning(
            "skipped %d files not named JOB_ID/POD.log, such as %s",
            skipped_count,
            example_path,
        )
    files_df = files_df.filter(job_id.isNotNull())
    if files_df.isEmpty():
        raise FileNotFoundError(
            f"{source} holds neither a pod_logs table nor log files"
        )
    return files_df.select(
        job_id.alias("job_id"),
        regexp_extract("path", _LOG_FILE_PATTERN, 2).alias("pod_name"),
        col("modified_at").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("log_text"),
    )


def read_result_files(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Read the files in run directories, optionally filtered to one namespace.

    If there is no ``result_files`` table, the source is read as a directory with the layout
    ``NAMESPACE/RUN/SEQUENCE/FILE``. If ``namespace`` is given, the source may also be that
    namespace's results directory or one of its run directories. Files that can't be read as UTF-8
    have null content.
    """
    if table_location(spark, source, "result_files").exists():
        files_df = read_table(spark, source, "result_files")
        return (
            files_df.filter(col("path").startswith(f"{namespace}/"))
            if namespace
            else files_df
        )
    return _read_run_files(Location(spark, source), namespace, read_folder)


def read_result_pieces(
    spark: SparkSession, source: str, namespace: str | None = None
) -> DataFrame:
    """Read raw result files in line-aligned splits, located as in :func:`read_result_files`."""
    return _read_run_files(Location(spark, source), namespace, read_in_pieces)


def _read_run_files(
    root: Location, namespace: str | None, read: Callable[[Location], DataFrame]
) -> DataFrame:
    """Read run files, using path depth to distinguish a namespace directory from a single run."""
    if namespace and (root / namespace).exists():
        root = root / namespace
    files_df = read(root)
    for prefix_parts in ([namespace], [namespace, root.name]) if namespace else ([],):
        matches_layout = col("path").rlike(
            rf"\A([^/]+/){{{3 - len(prefix_parts)}}}[^/]+_rep\d+\.csv\z"
        )
        if not files_df.filter(matches_layout).isEmpty():
            return files_df.withColumnRenamed("modified_at", "copied_at").withColumns(
                {
                    "path": concat_ws("/", *map(lit, prefix_parts), "path"),
                    "content": try_validate_utf8(col("content").cast("string")),
                }
            )
    raise FileNotFoundError(
        f"{root} holds no file NAMESPACE/RUN/SEQUENCE/*_repN.csv;"
        " give a namespace to read one test bed's results folder or one run folder"
    )
