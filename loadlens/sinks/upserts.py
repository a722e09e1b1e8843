"""Plain Parquet tables that support inserts, updates and deletes by key.

Parquet can't update a row in place, so upserts are copy-on-write: they scan the table's key columns
and rewrite only the files that contain a changed key. New rows are written to separate files from
the unchanged rows that are copied over, because the next upsert is most likely to affect them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, map_entries

from loadlens.execution import freeing_scratch, materialize
from loadlens.sinks.layout import UNSORTED, TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.table_files import (
    find_files_with_keys,
    list_partitions,
    read_partitions,
    find_files_to_compact,
)
from loadlens.sources.time_ranges import build_time_range_filter

# A change row with this column set to true deletes its key from the table.
DELETE_FLAG_COLUMN = "withdrawn"

# Relative tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class UpsertTable:
    """A keyed output table. An interrupted write is recovered on the next call.

    If ``time`` names a key column, joins are limited to the time range that both sides cover.
    Set ``decides_folder`` if the key determines the partition, so that an upsert reads only the
    affected partitions. With a ``schema``, reads return only those columns, even if the table has
    no data files.
    """

    name: str
    key: tuple[str, ...]
    layout: TableLayout = UNSORTED
    time: str | None = None
    decides_folder: bool = False
    schema: str | None = None

    @freeing_scratch()
    def apply(
        self,
        output: Output,
        changes_df: DataFrame,
        batch_id: int | None = None,
        within: Column | str = "true",
        folders: Sequence[str] | None = None,
    ) -> None:
        """Apply the upserts and deletes in ``changes_df`` by key. This is idempotent.

        Streaming callers pass ``batch_id``, which rejects batches older than the last one and
        enables periodic compaction of small files. ``within`` narrows the scan and must match all
        existing rows with the changed keys. If rows can move between partitions, ``folders`` also
        narrows the scan and must list every partition that may contain those keys.
        """
        if batch_id is not None:
            self._note_batch(output, batch_id)
        if not self.exists(output):
            output.replace(self.name, _drop_deleted_rows(changes_df), self.layout)
            return

        if DELETE_FLAG_COLUMN in changes_df.columns:
            changes_df = materialize(changes_df)
        upserts_df = _drop_deleted_rows(changes_df)
        staging_dirs = [output.stage(upserts_df, self.layout)]
        reader = output.spark.read.schema(upserts_df.schema)
        table_dir = output.root / self.name
        materialized_df = (
            changes_df
            if DELETE_FLAG_COLUMN in changes_df.columns
            else reader.parquet(staging_dirs[0].path)
        )
        keys_df = materialized_df.select(*self.key)

        if self.decides_folder:
            all_changes_staged = DELETE_FLAG_COLUMN not in changes_df.columns
            folders = (
                list_partitions(staging_dirs[0])
                if all_changes_staged
                else self.layout.folders_of(materialized_df)
            )
        if folders is None:
            existing_df = reader.parquet(table_dir.path).filter(within)
        else:
            existing_df = read_partitions(table_dir, upserts_df.schema, folders).filter(
                within
            )
        lookup_keys_df = keys_df
        if self.time:
            existing_df = existing_df.filter(
                build_time_range_filter(keys_df, self.time)
            )
            lookup_keys_df = keys_df.filter(
                build_time_range_filter(existing_df, self.time)
            )
        files_to_rewrite = find_files_with_keys(
            table_dir, existing_df, lookup_keys_df
        ) | find_files_to_compact(table_dir, batch_id, folders)
        if files_to_rewrite:
            paths = ((table_dir / file).path for file in files_to_rewrite)
            rewrite_df = reader.option("basePath", table_dir.path).parquet(*paths)
            unchanged_df = rewrite_df.join(
                lookup_keys_df, list(self.key), "left_anti"
            ).select(*upserts_df.columns)
            staging_dirs.append(output.stage(unchanged_df, self.layout))
        elif keys_df.isEmpty():
            return
        output.replace_files(self.name, files_to_rewrite, staging_dirs)

    @freeing_scratch()
    def merge(
        self,
        output: Output,
        source_df: DataFrame,
        comparison_filter: Column | str = "true",
        within: Column | str = "true",
    ) -> DataFrame:
        """:meth:`apply` only the rows that differ from the existing data, and return the table.

        ``comparison_filter`` limits which existing rows are read for the comparison. Unlike
        ``within``, it may exclude rows that are known to change.
        """
        upserts_df = _drop_deleted_rows(source_df)
        if not self.exists(output):
            return output.replace(self.name, upserts_df, self.layout)
        existing_df = output.read_like(self.name, self.layout.arrange(upserts_df))
        existing_df = existing_df.filter(comparison_filter).filter(within).alias("old")
        match_conditions = [
            is_value_unchanged(column, dtype, column in self.key)
            for column, dtype in upserts_df.dtypes
        ]
        changes_df = upserts_df.alias("new").join(
            existing_df, match_conditions, "left_anti"
        )
        if DELETE_FLAG_COLUMN in source_df.columns:
            deletes_df = source_df.filter(DELETE_FLAG_COLUMN).join(
                existing_df, list(self.key), "left_semi"
            )
            changes_df = changes_df.withColumn(
                DELETE_FLAG_COLUMN, lit(False)
            ).unionByName(deletes_df)
        changes_df = materialize(changes_df)
        if not changes_df.isEmpty():
            self.apply(output, changes_df, within=within)
        return output.read_like(self.name, upserts_df)

    def exists(self, output: Output) -> bool:
        output.finish_replacing(self.name)
        return output.exists(self.name)

    def read(self, output: Output) -> DataFrame:
        if not self.exists(output):
            raise FileNotFoundError(
                f"nothing has been stored in {output.root / self.name} yet"
            )
        if self.schema is None:
            return output.read(self.name)
        return output.read_like(
            self.name, output.spark.createDataFrame([], self.schema)
        )

    def _note_batch(self, output: Output, batch_id: int) -> None:
        marker_dir = output.root / "_last_batch" / self.name
        last_batch_id = max(map(int, marker_dir.names()), default=None)
        if last_batch_id is None:
            (marker_dir / str(batch_id)).make_folder()
        elif last_batch_id < batch_id:
            (marker_dir / str(last_batch_id)).move_to(marker_dir / str(batch_id))
        elif last_batch_id > batch_id:
            raise ValueError(
                f"{output.root / self.name} is ahead of its stream's checkpoint"
            )


def _drop_deleted_rows(changes_df: DataFrame) -> DataFrame:
    if DELETE_FLAG_COLUMN not in changes_df.columns:
        return changes_df
    return changes_df.filter(~col(DELETE_FLAG_COLUMN)).drop(DELETE_FLAG_COLUMN)


def is_value_unchanged(column: str, dtype: str, is_key: bool) -> Column:
    """Check that a column is equal in the ``new`` and ``old`` aliases, ignoring rounding error."""
    new = col(f"new.{column}")
    old = col(f"old.{column}")
    if is_key:
        return new == old
    if dtype.startswith("map"):
        return map_entries(new).eqNullSafe(map_entries(old))
    if dtype != "double":
        return new.eqNullSafe(old)
    return new.eqNullSafe(old) | (
        F.abs(new - old) < _FLOAT_TOLERANCE * least(F.abs(new), F.abs(old))
    )
