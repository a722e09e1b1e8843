"""Distributed listing and reading of directory trees.

Spark's file sources list a tree in one process and skip empty files and names that start with a
dot or an underscore. An empty log or results file is meaningful here, so no file may be skipped.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.types import BinaryType, StructField, StructType

from loadlens.execution import materialize, get_shuffle_partitions
from loadlens.functions.clock import from_epoch_micros
from loadlens.storage import Location, open_task_file_system

# Directory levels listed one at a time, to distribute the recursive listing across all tasks.
_SHALLOW_LISTING_LEVELS = 2
_ENTRY_SCHEMA = "path string, is_folder boolean, modified_us bigint, size bigint"

# A task emits a batch once its buffered file contents reach this size.
BYTES_PER_BATCH = 16 * 2**20

# Split size for reading a single file across multiple tasks.
PIECE_BYTES = 8 * 2**20

FileReader = Callable[..., bytes | None]


def list_files(root: Location) -> DataFrame:
    """List the relative ``path``, ``modified_at`` and ``size`` of every file under ``root``."""
    if not root.exists():
        raise FileNotFoundError(f"the location {root} does not exist")
    address = root.qualified()
    num_partitions = get_shuffle_partitions(root.spark)
    entries_df = root.spark.sql(
        "SELECT '' AS path, true AS is_folder, 0L AS modified_us, 0L AS size"
    )
    for level in range(_SHALLOW_LISTING_LEVELS + 1):
        expand_level = partial(
            _expand_folders, address, level == _SHALLOW_LISTING_LEVELS
        )
        entries_df = entries_df.mapInPandas(expand_level, _ENTRY_SCHEMA).repartition(
            num_partitions, "path"
        )
    modified_at = from_epoch_micros(col("modified_us")).alias("modified_at")
    return entries_df.where(~col("is_folder")).select("path", modified_at, "size")


def read_folder(root: Location, path_pattern: str = "") -> DataFrame:
    """Read every file under ``root`` whose relative ``path`` matches the ``path_pattern`` regex.

    ``content`` holds the file's bytes, or null if it is unreadable. The files are read once and
    materialized as Parquet, so all downstream steps see the same snapshot of the directory.
    """
    files_df = list_files(root).where(col("path").rlike(path_pattern))
    return _load_file_contents(root, files_df.select("path", "modified_at"), bytes_of)


def read_in_pieces(root: Location) -> DataFrame:
    """Read text files like :func:`read_folder`, with one row per split of :data:`PIECE_BYTES`.

    Each row contains the complete lines that begin in the byte range ``[start, stop)``.
    """
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(PIECE_BYTES))
    splits_df = list_files(root).select(
        "path", "modified_at", explode(offsets).alias("start")
    )
    repartitioned_df = splits_df.repartition(
        get_shuffle_partitions(root.spark), "path", "start"
    )
    return _load_file_contents(
        root,
        repartitioned_df.withColumn("stop", col("start") + PIECE_BYTES),
        _read_lines_in_byte_range,
    )


def _expand_folders(
    address: str, recursive: bool, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Replace each directory entry with a listing of its contents."""
    file_system, base_path = open_task_file_system(address)
    for batch in batches:
        yield batch[~batch.is_folder]
        for directory in batch.path[batch.is_folder]:
            selector = FileSelector(
                f"{base_path}/{directory}".rstrip("/"), recursive=recursive
            )
            entries = [
                (
                    info.path[len(base_path) + 1 :],
                    info.type == FileType.Directory,
                    (info.mtime_ns or 0) // 1000,
                    info.size or 0,
                )
                for info in file_system.get_file_info(selector)
            ]
            if entries:
                yield pd.DataFrame(entries, columns=batch.columns)


def _load_file_contents(
    root: Location, files_df: DataFrame, read: FileReader
) -> DataFrame:
    schema = StructType(
        [*files_df.schema, StructField("content", BinaryType())]
    ).toNullable()
    return materialize(
        files_df.mapInPandas(
            partial(_read_file_batches, root.qualified(), read), schema
        )
    )


def _read_file_batches(
    address: str, read: FileReader, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    file_system, base_path = open_task_file_system(address)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, (path, _, *byte_range) in enumerate(
            batch.itertuples(index=False), start=1
        ):
            contents.append(read(file_system, f"{base_path}/{path}", *byte_range))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                yield batch.iloc[end - len(contents) : end].assign(content=contents)
                contents, buffered_bytes = [], 0


def bytes_of(file_system: FileSystem, path: str) -> bytes | None:
    """Read a file's bytes, or return None if it is missing or access is denied.

    Other errors may be transient, so they propagate and the task is retried.
    """
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None


def _read_lines_in_byte_range(
    file_system: FileSystem, path: str, start: int, stop: int
) -> bytes | None:
    try:
        with io.BufferedReader(file_system.open_input_file(path)) as file:
            if start:
                file.seek(start - 1)
                file.readline(stop - start + 1)
            content = file.read(stop - file.tell())
            return (
                content + file.readline()
                if content[-1:] not in (b"", b"\n")
                else content
            )
    except (FileNotFoundError, PermissionError):
        return None
