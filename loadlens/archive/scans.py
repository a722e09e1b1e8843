"""Parse all files of one format into typed rows, from a table of copies or from the file system.

Files on disk can be arbitrarily large, so they are read in line-aligned chunks (``pieces``), one
task per chunk. Line numbers, the header position and file validity can't be determined from a
single chunk. They are derived from one small metadata row per chunk, and only those rows are
shuffled by file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    bool_or,
    col,
    isnull,
    posexplode,
    transform,
    when,
)

from loadlens.archive import files
from loadlens.archive.formats import FILE_KEY, FileFormat
from loadlens.execution import materialize, with_costly_column


@dataclass(frozen=True)
class ScanResult:
    """The ``paths`` of all files, the typed ``rows`` of a format, and its ``skipped`` files."""

    paths: DataFrame
    rows: DataFrame
    skipped: DataFrame


def scan_copies(copies: DataFrame, file_format: FileFormat) -> ScanResult:
    """Scan the latest copy of each file from a table that stores one whole file per row."""
    skipped = files.get_rejected_files(
        files.audit(files.filter_by_format(copies, file_format))
    )
    return ScanResult(
        copies.select("path"), files.parse_file_rows(copies, file_format), skipped
    )


def scan_pieces(pieces: DataFrame, file_format: FileFormat) -> ScanResult:
    """Scan files from the ``content`` of their chunks, ordered by ``start`` offset."""
    chunks = with_costly_column(
        files.filter_by_format(pieces, file_format), "lines", files.non_empty_lines()
    )
    offsets = materialize(_with_line_offsets(chunks, len(file_format.fields)))
    valid_chunks = chunks.join(
        offsets.filter(col("status") == files.STATUS_OK), ["path", "start"]
    )
    lines = (
        files.parse_file_paths(valid_chunks)
        .select(*FILE_KEY, "lines_before", posexplode("lines").alias("index", "line"))
        .withColumn("line_no", (col("lines_before") + col("index")).cast("int"))
        .filter(col("line_no") > 0)
    )
    skipped = files.get_rejected_files(
        files.parse_file_paths(offsets.filter(col("start") == 0))
    )
    return ScanResult(
        pieces.select("path"), files.parse_lines(lines, file_format), skipped
    )


def _with_line_offsets(chunks: DataFrame, num_fields: int) -> DataFrame:
    """Return each chunk's line offset (``lines_before``) and the ``status`` of its file."""
    too_wide_indices = transform(
        "lines", lambda line, i: when(files.has_extra_fields(line, num_fields), i)
    )
    chunk_stats = chunks.select(
        "path",
        "start",
        isnull("content").alias("is_unreadable"),
        array_size("lines").alias("size"),
        array_max(too_wide_indices).alias("last_too_wide"),
    )
    file_window = Window.partitionBy("path")
    lines_before = F.sum("size").over(file_window.orderBy("start")) - col("size")
    is_malformed = col("lines_before") + col("last_too_wide") > 0
    file_aggs = bool_or("is_unreadable"), F.sum("size"), bool_or(is_malformed)
    status = files.verdict(*(agg.over(file_window) for agg in file_aggs)).alias(
        "status"
    )
    offsets = chunk_stats.withColumn("lines_before", lines_before)
    return offsets.select("path", "start", "lines_before", status)
