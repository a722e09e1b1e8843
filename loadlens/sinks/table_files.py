"""Select the partitions and files to read or compact. File paths are relative to the table root."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadlens.storage import Location

COMPACTION_INTERVAL_BATCHES = 32
_SMALL_FILE_BYTES = 16 * 2**20


def list_partitions(table: Location) -> list[str]:
    """Return the names of a table's partition directories."""
    return [name for name in table.names() if "=" in name]


def read_partitions(
    table: Location, schema: StructType | str, partitions: Iterable[str]
) -> DataFrame:
    """Read the given ``partitions``, skipping missing ones, without listing any others."""
    paths = (
        (table / partition).path
        for partition in partitions
        if (table / partition).exists()
    )
    return table.spark.read.schema(schema).parquet(*paths)


def find_files_with_keys(
    table: Location, table_df: DataFrame, keys: DataFrame
) -> set[str]:
    """Return the files with rows matching ``keys``. ``table_df`` must be a scan of ``table``.

    Only the key columns are read, and keys may arrive in any order.
    """
    keys_with_paths = table_df.select(*keys.columns, "_metadata.file_path")
    matched_files = (
        keys_with_paths.join(keys, keys.columns, "left_semi")
        .select("file_path")
        .distinct()
    )
    return {
        _table_relative_path(unquote(path), table)
        for (path,) in matched_files.collect()
    }


def parquet_file_sizes(
    table: Location, partitions: Iterable[str] | None = None
) -> dict[str, int]:
    """Return the size of each Parquet file in ``partitions``, or in an unpartitioned table."""
    prefixes = (
        [""] if partitions is None else [f"{partition}/" for partition in partitions]
    )
    return {
        prefix + name: size
        for prefix in prefixes
        for name, size in (table / prefix).file_sizes().items()
        if name.endswith(".parquet")
    }


def find_files_to_compact(
    table: Location, batch_id: int | None, partitions: Iterable[str] | None = None
) -> set[str]:
    """Return the small files to compact in this micro-batch; empty unless compaction is due."""
    if not batch_id or batch_id % COMPACTION_INTERVAL_BATCHES:
        return set()
    sizes = parquet_file_sizes(table, partitions)
    return {file for file in sizes if sizes[file] < _SMALL_FILE_BYTES}


def _table_relative_path(path: str, table: Location) -> str:
    return path.rpartition(f"/{table.name}/")[2]
