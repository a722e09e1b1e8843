"""Write text files with exact names from the executors.

Spark's built-in writers generate their own file names, and renaming millions of files afterwards
would run serially. Instead, lines are range-partitioned and sorted, and each task writes its
partition to a staged *spool* file. Each output file is then concatenated from its spool fragments.
Regardless of file size, copying the bytes is the only step that runs in a single task.
"""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import attrgetter, itemgetter

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from loadlens.execution import get_shuffle_partitions
from loadlens.sinks.output import Output
from loadlens.sources.folders import bytes_of
from loadlens.storage import open_task_file_system

_FRAGMENT_SCHEMA = "file string, spool string, start bigint, length bigint"
_FILES_PER_BATCH = 1000
_BUFFER_BYTES = 1 << 16


def write_csv_files(
    lines: DataFrame, output: Output, name: str, order: Sequence[str]
) -> DataFrame:
    """Write each ``line``, which must include its terminator, to its ``file`` under ``name``.

    Files are written lazily, when the result is evaluated. It has one row per ``file``, with the
    number of CSV ``records`` read back. Each file is streamed rather than held in memory, and is
    committed atomically, so task retries are safe.
    """
    spools = output.staging_folder().qualified()
    root = (output.root / name).qualified()
    num_partitions = get_shuffle_partitions(output.spark)
    return (
        lines.repartitionByRange(num_partitions, "file", *order)
        .sortWithinPartitions("file", *order)
        .select("file", "line")
        .mapInPandas(partial(_spool_lines, spools), _FRAGMENT_SCHEMA)
        .repartition(num_partitions, "file")
        .sortWithinPartitions("file", "spool", "start")
        .mapInPandas(
            partial(_merge_spooled_chunks, spools, root), "file string, records bigint"
        )
    )


def write_files(files: DataFrame, output: Output, name: str) -> DataFrame:
    """Write ``content`` to each ``path`` under ``name``, or archive the file if content is null.

    Files are written lazily, when the result is evaluated. It contains the content read back from
    each file. Unchanged files are not rewritten, and archived files are moved to ``_replaced/``.
    """
    directories = (output.root / name).qualified(), output.retiring_folder(
        name
    ).qualified()
    repartitioned = files.repartition(get_shuffle_partitions(output.spark), "path")
    return repartitioned.mapInPandas(
        partial(_write_file_batches, *directories), "path string, content string"
    )


def _write_file_batches(
    root: str, retired: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    (file_system, base_dir), (_, archive_dir) = open_task_file_system(
        root
    ), open_task_file_system(retired)

    def sync_file(file: str, content: str | None) -> str | None:
        path = _below(base_dir, file)
        current_bytes = bytes_of(file_system, path)
        if content is None:
            if current_bytes is not None:
                file_system.create_dir(posixpath.dirname(f"{archive_dir}/{file}"))
                file_system.move(path, f"{archive_dir}/{file}")
            return None
        if current_bytes != content.encode():
            _write_file(file_system, path, [content.encode()])
            current_bytes = bytes_of(file_system, path)
        return current_bytes.decode()

    for batch in filter(len, batches):
        yield batch.assign(content=list(map(sync_file, batch.path, batch.content)))


def _spool_lines(
    spools: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Write a task's lines to its own spool file and yield each fragment's offset and length."""
    file_system, spool_dir = open_task_file_system(spools)
    # The partition ID sorts names in range order; the UUID keeps task attempts from colliding.
    spool_name = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}"
    file_system.create_dir(spool_dir)
    with file_system.open_output_stream(
        f"{spool_dir}/{spool_name}", buffer_size=_BUFFER_BYTES
    ) as stream:
        for batch in batches:
            fragments = []
            for file, rows in itertools.groupby(
                zip(batch.file, batch.line), itemgetter(0)
            ):
                chunk = "".join(line for _, line in rows).encode()
                fragments.append((file, spool_name, stream.tell(), len(chunk)))
                stream.write(chunk)
            yield pd.DataFrame(fragments, columns=["file", "spool", "start", "length"])


def _merge_spooled_chunks(
    spools: str, root: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    spool_file_system, spool_dir = open_task_file_system(spools)
    file_system, base_dir = open_task_file_system(root)

    def merge_fragments(file: str, fragments: Iterable[tuple]) -> tuple[str, int]:
        path = _below(base_dir, file)
        _write_file(
            file_system, path, _read_chunks(spool_file_system, spool_dir, fragments)
        )
        return file, _count_records(file_system, path)

    rows = (row for batch in batches for row in batch.itertuples(index=False))
    record_counts = itertools.starmap(
        merge_fragments, itertools.groupby(rows, attrgetter("file"))
    )
    while result_batch := list(itertools.islice(record_counts, _FILES_PER_BATCH)):
        yield pd.DataFrame(result_batch, columns=["file", "records"])


def _below(base_dir: str, file: str) -> str:
    if {"", ".", ".."} & set(file.split("/")):
        raise ValueError(f"{file!r} does not lie below the output folder")
    return f"{base_dir}/{file}"


def _read_chunks(
    file_system: FileSystem, spool_dir: str, fragments: Iterable[tuple]
) -> Iterator[bytes]:
    for spool_name, spool_fragments in itertools.groupby(
        fragments, attrgetter("spool")
    ):
        with file_system.open_input_file(f"{spool_dir}/{spool_name}") as spool_file:
            for fragment in spool_fragments:
                yield spool_file.read_at(fragment.length, fragment.start)


def _write_file(file_system: FileSystem, path: str, chunks: Iterable[bytes]) -> None:
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


def _count_records(file_system: FileSystem, path: str) -> int:
    """Count CSV records by counting line feeds outside quoted fields."""
    record_count, quote_count = 0, 0
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            segments = chunk.split(b'"')
            record_count += sum(
                segment.count(b"\n") for segment in segments[quote_count % 2 :: 2]
            )
            quote_count += len(segments) - 1
    return record_count
