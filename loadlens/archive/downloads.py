"""Maintain a table with the latest copy of every downloaded file.

The timestamp of each path's first copy is stored in a separate table. A late-arriving older copy
updates only that table, so upserting it doesn't read or rewrite stored content. Both tables are
partitioned by the date in the run name, so a batch touches only the partitions of its own runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, octet_length, sha2

from loadlens.archive.files import get_latest_copies
from loadlens.archive.runs import run_day
from loadlens.execution import run_concurrently
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.table_files import read_partitions
from loadlens.sinks.upserts import UpsertTable

_PATH_TABLE_OPTIONS = {
    "key": ("path",),
    "layout": TableLayout(
        ("path",), ("run_day",), ("run_day", run_day("split_part(path, '/', 2)"))
    ),
    "decides_folder": True,
}
_COPY_SCHEMA = "path string, copied_at timestamp_ntz"
_CONTENT_SCHEMA = "content string, size_bytes bigint, sha256 string"

CURRENT_FILES = UpsertTable(
    "current_files", **_PATH_TABLE_OPTIONS, schema=f"{_COPY_SCHEMA}, {_CONTENT_SCHEMA}"
)
FIRST_COPIES = UpsertTable("first_copies", **_PATH_TABLE_OPTIONS, schema=_COPY_SCHEMA)


def upsert_copies(copies: DataFrame, output: Output) -> None:
    """Upsert a batch of downloaded copies. Idempotent and independent of batch order."""
    copied_at = col("copied_at")
    stored_at = col("stored_at")
    first_copies = copies.groupBy("path").agg(F.min(copied_at).alias("copied_at"))
    latest_copies = get_latest_copies(copies).withColumns(
        {
            "size_bytes": octet_length("content").cast("bigint"),
            "sha256": sha2("content", 256),
        }
    )
    run_concurrently(
        lambda: _conditional_upsert(
            CURRENT_FILES, latest_copies, copied_at > stored_at, output
        ),
        lambda: _conditional_upsert(
            FIRST_COPIES, first_copies, copied_at < stored_at, output
        ),
    )


def read_inventory(output: Output) -> DataFrame:
    """List the stored files with their copy timestamps, size and SHA-256 hash, omitting content."""
    first_copies = FIRST_COPIES.read(output).withColumnRenamed(
        "copied_at", "first_copied_at"
    )
    inventory = CURRENT_FILES.read(output).join(first_copies, "path", "left")
    return inventory.select(
        "path", "copied_at", "first_copied_at", "size_bytes", "sha256"
    )


def _conditional_upsert(
    table: UpsertTable, updates: DataFrame, update_condition: Column, output: Output
) -> None:
    """Insert rows with a new path, and update existing paths where ``update_condition`` holds."""
    if table.exists(output):
        partitions = table.layout.folders_of(updates)
        existing = read_partitions(
            output.root / table.name, _COPY_SCHEMA, partitions
        ).toDF("path", "stored_at")
        joined = updates.join(existing, "path", "left")
        updates = joined.filter(isnull("stored_at") | update_condition).drop(
            "stored_at"
        )
    table.apply(output, updates)
