"""Mean metrics per file, per repetition and per sequence folder.

Each copy of a file is reduced to summary statistics in the task that reads it, so file contents
and lines are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, when

from loadlens.archive.files import (
    STATUS_OK,
    data_rows,
    parse_field_values,
    parse_file_paths,
    validate_files,
    get_latest_copies,
    get_rejected_files,
)
from loadlens.archive.formats import FILE_KEY, FOLDER, LIVE_FORMAT, RESULTS_FORMAT
from loadlens.functions.numbers import array_mean
from loadlens.performance.repetitions import summarise_repetitions

MEAN_COLUMNS = ("avg_latency_ms", "p50_latency_ms", "gpu_util_percent")


def filter_by_sequences(files: DataFrame, sequences: Sequence[str] | None) -> DataFrame:
    """Filter files to the named sequences, or return all files if ``sequences`` is None.

    Names with no matching folder are ignored.
    """
    if sequences is None:
        return files
    return (
        parse_file_paths(files)
        .filter(col("sequence").isin(*sequences))
        .select(*files.columns)
    )


def summarise_copies(files: DataFrame) -> DataFrame:
    """Return the status, row count and mean metrics of each copy. ``files`` may be a stream."""
    format_by_field = {
        "avg_latency_us": RESULTS_FORMAT,
        "p50_latency_us": RESULTS_FORMAT,
        "gpu_util": LIVE_FORMAT,
    }
    value_arrays = {
        name: array_compact(parse_field_values(file_format, name))
        for name, file_format in format_by_field.items()
    }
    return (
        validate_files(files)
        .withColumns(value_arrays)
        .select(
            "path",
            "copied_at",
            "status",
            data_rows(),
            (array_mean(col("avg_latency_us")) / 1000).alias("avg_latency_ms"),
            (array_mean(col("p50_latency_us")) / 1000).alias("p50_latency_ms"),
            (array_mean(col("gpu_util")) * 100).alias("gpu_util_percent"),
        )
    )


def file_digests(files: DataFrame) -> DataFrame:
    """Return summary statistics for each file's latest copy, with keys parsed from its path."""
    return parse_file_paths(get_latest_copies(summarise_copies(files)))


def compute_repetition_means(file_stats: DataFrame) -> DataFrame:
    """Return one row per repetition with valid results and live files, paired by number."""
    row_counts = (
        F.max(when(col("kind") == file_format.kind, col("data_rows"))).alias(name)
        for name, file_format in (
            ("client_rows", RESULTS_FORMAT),
            ("live_rows", LIVE_FORMAT),
        )
    )
    return (
        file_stats.groupBy(*FILE_KEY)
        .agg(*row_counts, *(F.max(name).alias(name) for name in MEAN_COLUMNS))
        .filter((col("client_rows") > 0) & (col("live_rows") > 0))
    )


def summarise_folders(files: DataFrame) -> DataFrame:
    """Return the mean and spread of latency and GPU utilisation per sequence folder."""
    return summarise_repetitions(compute_repetition_means(file_digests(files)), FOLDER)


def skipped_files(file_stats: DataFrame) -> DataFrame:
    """Return the files that no repetition uses because they are invalid or ``unpaired``."""
    valid_files = file_stats.filter(col("status") == STATUS_OK)
    unpaired = valid_files.join(
        compute_repetition_means(file_stats), list(FILE_KEY), "left_anti"
    )
    return get_rejected_files(file_stats).union(
        unpaired.select("path", lit("unpaired"))
    )
