"""Read and write the token ids of a corpus as compressed binary files.

A folder contains *shards* and a Parquet ``manifest`` with one row per block. Each block holds whole
documents and can be read independently. Its little-endian layout is::

    magic, body checksum | document count, checksum of the ids | index | range-coded ids

Each task attempt writes its own shard. The manifest is written last and lists only the shards of
attempts that Spark accepted, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from loadlens.execution import materialize, get_shuffle_partitions
from loadlens.llm import range_coder
from loadlens.llm.batches import RaggedArray, split_text_batches
from loadlens.llm.tables import select_id_and_text
from loadlens.llm.tokenizing import ID_TYPE, library_encoder_factory
from loadlens.operators.ordered import SUM, with_running_aggregate
from loadlens.storage import Location, open_task_file_system

_MAGIC = b"TID1"
_ENVELOPE, _HEADER = "<4sI", "<II"
_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_BLOCK_SCHEMA = "shard int, file string, position bigint, n_bytes bigint, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Each block covers about ``block_bytes`` of text, or more if a single text is longer. Null texts
    are treated as empty, and null ids sort first. Rows with duplicate ids are all written, ordered
    by text hash. Other columns are ignored, and empty input produces an empty manifest.
    Returns the manifest. Raises ``FileExistsError`` if the folder already has one.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.make_folder()
    folder_uri = target.qualified()
    get_encoder = library_encoder_factory(spark, tokenizer_path)

    def tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, RaggedArray]:
        return batch["doc_id"], get_encoder().encode(batch["text"]).ending_with(end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_batches = split_text_batches(batches, block_bytes)
        return _write_shard(folder_uri, map(tokenize, block_batches))

    sort_keys = col("doc_id"), xxhash64("text")
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks_df = materialize(sorted_df.mapInArrow(write_shard, _BLOCK_SCHEMA))
    manifest_df = with_running_aggregate(
        blocks_df,
        "start",
        SUM,
        col("n_tokens"),
        keys=[],
        order=["position"],
        block=col("shard"),
    )
    manifest_df.fillna({"start": 0}).write.parquet((target / "manifest").path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each block's location, size and ``start``, its token offset in the corpus."""
    reader = spark.read.schema(f"{_BLOCK_SCHEMA}, start bigint")
    return reader.parquet((Location(spark, folder) / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``. Fails on a corrupt block.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    folder_uri = Location(spark, folder).qualified()

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_task_file_system(folder_uri)
        for block in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{block['file']}") as shard:
                data = shard.read_at(block["n_bytes"], block["position"])
            doc_ids, ids = _deserialize_block(
                data, f"{block['file']} at byte {block['position']}"
            )
            columns = [
                doc_ids,
                ids.starts + block["start"],
                ids.lengths,
                ids.to_binary(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return manifest_df.mapInArrow(read_blocks, schema)


def _write_shard(
    folder_uri: str, blocks: Iterable[tuple[pa.Array, RaggedArray]]
) -> Iterator[pa.RecordBatch]:
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06}-{uuid.uuid4().hex[:12]}.ids"
    fs, root = open_task_file_system(folder_uri)
    with fs.open_output_stream(f"{root}/{file_name}") as output:
        for doc_ids, ids in blocks:
            position = output.tell()
            output.write(_serialize_block(doc_ids, ids))
            yield pa.record_batch(
                {
                    "shard": pa.array([shard_id], pa.int32()),
                    "file": [file_name],
                    "position": [position],
                    "n_bytes": [output.tell() - position],
                    "n_docs": [len(ids)],
                    "n_tokens": [len(ids.values)],
                }
            )


def _serialize_block(doc_ids: pa.Array, ids: RaggedArray) -> bytes:
    index = np.empty(len(ids), _INDEX_DTYPE)
    index["doc_id"], index["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
    index["n_tokens"] = ids.lengths
    header = struct.pack(_HEADER, len(ids), zlib.crc32(ids.values))
    body = header + index.tobytes() + range_coder.compress(ids.values)
    return struct.pack(_ENVELOPE, _MAGIC, zlib.crc32(body)) + body


def _deserialize_block(block: bytes, location: str) -> tuple[pa.Array, RaggedArray]:
    body = block[struct.calcsize(_ENVELOPE) :]
    index_start = struct.calcsize(_HEADER)
    if not block.startswith(struct.pack(_ENVELOPE, _MAGIC, zlib.crc32(body))):
        raise ValueError(f"the block in {location} is damaged")
    n_docs, checksum = struct.unpack_from(_HEADER, body)
    index = np.frombuffer(body, _INDEX_DTYPE, n_docs, index_start)
    ids = range_coder.decompress(body[index_start + index.nbytes :]).astype(
        ID_TYPE, copy=False
    )
    if zlib.crc32(ids) != checksum:
        raise ValueError(
            f"the block in {location} does not decode to the ids that were written"
        )
    doc_ids = pa.array(index["doc_id"].copy(), mask=index["is_null"].copy())
    return doc_ids, RaggedArray.of_lengths(ids, index["n_tokens"])
