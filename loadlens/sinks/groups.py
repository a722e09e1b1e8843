"""Plain Parquet tables that are overwritten by group, such as all rows of one run.

A new version of a group may have fewer rows than the old one, or none, so an upsert by key is not
enough. Only the partitions of the given groups are read, and only files containing a changed group
are rewritten, so writing the same rows again modifies no files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from loadlens.execution import freeing_scratch, materialize, run_concurrently
from loadlens.operators.joins import look_up
from loadlens.sinks.layout import TableLayout
from loadlens.sinks.output import Output
from loadlens.sinks.table_files import find_files_with_keys, read_partitions
from loadlens.sinks.upserts import is_value_unchanged


@dataclass(frozen=True)
class GroupedTable:
    """A single-writer table whose ``group`` columns determine each row's partition.

    ``key`` uniquely identifies a row within its group. Group and key columns must not be null.
    """

    name: str
    group: tuple[str, ...]
    key: tuple[str, ...]
    layout: TableLayout

    def replace(self, output: Output, groups: DataFrame, df: DataFrame) -> None:
        """Overwrite ``groups`` with ``df``. Every row must belong to one of those groups."""
        self.prepare(output, groups, df)()

    def read(
        self, output: Output, groups: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        """Read the rows of ``groups`` using the schema of ``template_df``."""
        partition_rows = self._near(output, groups, template_df)
        return look_up(partition_rows, groups, self.group, "left_semi").select(
            *template_df.columns
        )

    def prepare(
        self, output: Output, groups: DataFrame, df: DataFrame
    ) -> Callable[[], object]:
        """Stage the files for :meth:`replace` and return a callable that commits them by rename."""
        table = output.root / self.name
        if not table.exists():
            return partial(output.stage(df, self.layout).move_to, table)
        with freeing_scratch():
            df, partition_rows = materialize(df), self._near(output, groups, df)
            existing_rows = look_up(partition_rows, groups, self.group, "left_semi")
            changed_groups = materialize(self._differing_groups(df, existing_rows))
            if changed_groups.isEmpty():
                return lambda: None
            stale_files = find_files_with_keys(table, partition_rows, changed_groups)
            rows_to_write = look_up(df, changed_groups, self.group, "left_semi")
            if stale_files:
                paths = ((table / file).path for file in stale_files)
                file_rows = output.spark.read.schema(df.schema).parquet(*paths)
                rows_to_write = rows_to_write.union(
                    look_up(file_rows, changed_groups, self.group, "left_anti")
                )
            staging_dir = output.stage(rows_to_write.select(*df.columns), self.layout)
        return partial(output.replace_files, self.name, stale_files, [staging_dir])

    def _near(
        self, output: Output, groups: DataFrame, template_df: DataFrame
    ) -> DataFrame:
        output.finish_replacing(self.name)
        if not output.exists(self.name):
            return output.read_like(self.name, template_df)
        return read_partitions(
            output.root / self.name, template_df.schema, self.layout.folders_of(groups)
        )

    def _differing_groups(self, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
        conditions = [
            is_value_unchanged(name, dtype, name in self.group + self.key)
            for name, dtype in new_df.dtypes
        ]
        new_df, old_df = new_df.alias("new"), old_df.alias("old")
        added = new_df.join(old_df, conditions, "left_anti")
        removed = old_df.join(new_df, conditions, "left_anti")
        return added.select(*self.group).union(removed.select(*self.group)).distinct()


def replace_groups_in_tables(
    output: Output, groups: DataFrame, tables: Mapping[GroupedTable, DataFrame]
) -> None:
    """Overwrite the same groups in several tables, committing only after all are staged.

    Tables are committed in the given order. If interrupted between commits, rerun to recover.
    """
    prepare_steps = (
        partial(table.prepare, output, groups, df) for table, df in tables.items()
    )
    for commit in run_concurrently(*prepare_steps):
        commit()
