"""Read WARC files in parallel by verifying the chain of record boundaries.

A task that starts mid-file can't distinguish a record from a payload that looks like one, such as
a nested archive. Each task therefore reports every *candidate* in its split, along with the offset
at which the next record would begin. The actual records are the candidates reachable from the
start of the file. Pointer jumping finds them in a logarithmic number of iterations: first within
each split, then in Spark over the candidates at which a chain enters a split.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from loadlens.execution import materialize, get_shuffle_partitions
from loadlens.llm.warc_records import GZIP_MAGIC, PLAIN_MAGIC, parse_record
from loadlens.storage import open_task_file_system

SPLIT_BYTES = 2**23

_LINK_SCHEMA = "path string, size bigint, offset bigint, successor bigint, exit bigint"
_RECORD_SCHEMA = "path string, offset bigint, fields map<string,string>, block binary"


def read_records(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES, salvage: bool = False
) -> DataFrame:
    """Read the ``path``, ``offset``, header ``fields`` and ``block`` of every record.

    ``archives`` has each file's ``path`` and ``size``. Field names are lowercased. An empty file
    has no records. A corrupt or truncated file fails the read unless ``salvage`` is set, in which
    case the records before the first invalid one are returned.
    """
    max_file_size = archives.agg(F.max("size")).first()[0] or 0
    links = materialize(find_candidate_links(archives, split_bytes))
    entries = _find_split_entry_offsets(
        archives, links, most_splits=-(-max_file_size // split_bytes)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield _follow_chain(**entry, split_bytes=split_bytes, salvage=salvage)

    return entries.repartition(
        get_shuffle_partitions(archives.sparkSession)
    ).mapInArrow(read_partition, _RECORD_SCHEMA)


def find_candidate_links(
    archives: DataFrame, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Find the ``offset`` of every candidate record and the offset of its ``successor``.

    ``exit`` is where the candidate's chain leaves its split, or null if the chain breaks first.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            yield _scan_split(**split, split_bytes=split_bytes)

    starts = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits = archives.filter(col("size") > 0).select(
        "path", "size", starts.alias("start")
    )
    return splits.repartition(get_shuffle_partitions(archives.sparkSession)).mapInArrow(
        scan_partition, _LINK_SCHEMA
    )


def _find_split_entry_offsets(
    archives: DataFrame, links: DataFrame, most_splits: int
) -> DataFrame:
    """Find the offset of each split's first actual record, doubling the jump on each iteration."""
    join_keys = ["path", "size", "offset"]

    def select_targets(jumps: DataFrame) -> DataFrame:
        return jumps.select("path", "size", col("exit").alias("offset"))

    file_start = lit(0).cast("bigint").alias("offset")
    reachable = archives.select("path", "size", file_start)
    jumps = links.join(
        select_targets(links).union(reachable), join_keys, "left_semi"
    ).select(*join_keys, "exit")
    for _ in range(max(most_splits - 1, 0).bit_length()):
        jumps = materialize(jumps)
        reachable = materialize(
            reachable.union(
                select_targets(jumps.join(reachable, join_keys, "left_semi"))
            )
        )
        next_jumps = jumps.toDF("path", "size", "exit", "beyond")
        jumps = jumps.join(next_jumps, ["path", "size", "exit"])
        jumps = jumps.select(*join_keys, col("beyond").alias("exit"))
    return reachable.filter(col("offset") < col("size"))


def _scan_split(path: str, size: int, start: int, split_bytes: int) -> pa.RecordBatch:
    with _open_archive(path) as archive:
        magic = (
            GZIP_MAGIC if archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC else PLAIN_MAGIC
        )
        archive.seek(start)
        content = archive.read(min(split_bytes + len(magic) - 1, size - start))
        magic_offsets = (
            start + match.start() for match in re.finditer(re.escape(magic), content)
        )
        links = [
            (offset, record.successor)
            for offset in magic_offsets
            if (record := parse_record(archive, offset, size, with_block=False))
        ]
    offsets, successors = np.array(links, np.int64).reshape(-1, 2).T.copy()
    exits = _find_chain_ends(offsets, successors)
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(links)),
            "size": pa.repeat(size, len(links)),
            "offset": offsets,
            "successor": successors,
            "exit": pa.array(exits, mask=exits < min(start + split_bytes, size)),
        }
    )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Apply pointer jumping until no pointer refers to one of the sorted ``offsets``."""
    ends = successors.copy()
    while True:
        next_index = np.minimum(np.searchsorted(offsets, ends), len(offsets) - 1)
        has_next = offsets[next_index] == ends
        if not has_next.any():
            return ends
        ends[has_next] = ends[next_index[has_next]]


def _follow_chain(
    path: str, size: int, offset: int, split_bytes: int, salvage: bool
) -> pa.RecordBatch:
    split_end = min((offset // split_bytes + 1) * split_bytes, size)
    records = {}
    with _open_archive(path) as archive:
        while offset < split_end and (
            record := parse_record(archive, offset, size, with_block=True)
        ):
            records[offset] = record
            offset = record.successor
    if offset < split_end and not salvage:
        raise ValueError(f"{path} has no whole record at byte {offset}")
    fields = [record.fields for record in records.values()]
    return pa.record_batch(
        {
            "path": pa.repeat(path, len(records)),
            "offset": pa.array(list(records), pa.int64()),
            "fields": pa.array(fields, pa.map_(pa.string(), pa.string())),
            "block": pa.array(
                [record.block for record in records.values()], pa.binary()
            ),
        }
    )


def _open_archive(path: str) -> BinaryIO:
    fs, fs_path = open_task_file_system(path)
    return io.BufferedReader(fs.open_input_file(fs_path), 2**18)
