"""Manage the Parquet tables in a job's output directory.

Data is never deleted. A table overwritten by a rerun is archived under ``_replaced/``, where it
remains until the directory's owner cleans it up.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from urllib.parse import quote, unquote, urlencode

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, xxhash64

from loadlens.sinks.layout import UNSORTED, TableLayout
from loadlens.sinks.table_files import list_partitions, read_partitions
from loadlens.storage import Location, create_scratch_location

# Some clusters disable the _SUCCESS marker, but it is needed here to detect incomplete writes.
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Output:
    """Tables under ``path`` or a new scratch directory. Each supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.root = Location(spark, path) if path else create_scratch_location(spark)

    def exists(self, name: str) -> bool:
        return (self.root / name).exists()

    def is_complete(self, name: str) -> bool:
        """Return whether ``name`` has a ``_SUCCESS`` marker from a completed write."""
        return self.exists(f"{name}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self.root / name).path)

    def read_like(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table using the schema of ``template_df``. A missing table reads as empty."""
        if not self.exists(name):
            return self.spark.createDataFrame([], template_df.schema).limit(0)
        df = self.spark.read.schema(template_df.schema).parquet((self.root / name).path)
        return df.select(*template_df.columns)

    def replace(
        self, name: str, df: DataFrame, layout: TableLayout = UNSORTED
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return it. A failed write preserves the old table."""
        staging_dir = self.stage(df, layout)
        self.retire(name)
        staging_dir.move_to(self.root / name)
        return self.read_like(name, df)

    def replace_folders(
        self, name: str, df: DataFrame, layout: TableLayout
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df``, and return the full table."""
        if not self.exists(name):
            return self.replace(name, df, layout)
        staging_dir = self.stage(df, layout)
        self.replace_files(name, list_partitions(staging_dir), [staging_dir])
        return self.read_like(name, df)

    def replace_files(
        self, name: str, stale_paths: Iterable[str], staging_dirs: Sequence[Location]
    ) -> None:
        """Replace the files or directories in ``stale_paths`` with the files in ``staging_dirs``.

        A single rename records the pending commit, so that :meth:`finish_replacing` can resume it.
        """
        self.finish_replacing(name)
        commit_dir = self.staging_folder()
        for path in stale_paths:
            (commit_dir / "out" / quote(path, safe="")).make_folder()
        for staging_dir in staging_dirs:
            staging_dir.move_to(commit_dir / "in" / staging_dir.name)
        commit_dir.move_to(self.root / "_pending" / name)
        self.finish_replacing(name)

    def finish_replacing(self, name: str) -> None:
        """Complete the table's pending or interrupted file replacement, if any."""
        pending_dir = self.root / "_pending" / name
        if not pending_dir.exists():
            return
        for marker in (pending_dir / "out").names():
            self.retire(f"{name}/{unquote(marker)}")
            (pending_dir / "out" / marker).move_to(pending_dir / "done" / marker)
        for dir_name in (pending_dir / "in").names():
            _move_parquet_files(pending_dir / "in" / dir_name, self.root / name)
        pending_dir.move_to(self.staging_folder())

    def append_missing(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        layout: TableLayout = UNSORTED,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Append rows whose key is not already in the table, and return the full table.

        Each file is committed atomically, so a retry completes an interrupted write.
        If ``partitions`` is given, only those partitions are scanned for existing keys.
        """
        new_rows = df
        if self.exists(name):
            # Otherwise Hadoop would also commit task output left over from a killed write.
            self.retire(f"{name}/_temporary")
            if partitions is None:
                existing_keys = self.read_like(name, df.select(*key_columns))
            else:
                existing_keys = read_partitions(
                    self.root / name, df.select(*key_columns).schema, partitions
                )
            new_rows = df.join(existing_keys, list(key_columns), "left_anti").select(
                *df.columns
            )
        _write(new_rows, self.root / name, layout, mode="append")
        return self.read_like(name, df)

    def write_once(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` unless a previous attempt succeeded. Return whether it was written."""
        if self.is_complete(name):
            return False
        self.retire(name)
        _write(df, self.root / name, UNSORTED)
        return True

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> bool:
        """Idempotently write a micro-batch to its own partition. Return whether it was written."""
        if self.exists(f"{name}/batch={batch_id + 1}"):
            raise ValueError(f"{self.root / name} is ahead of its stream's checkpoint")
        return self.write_once(f"{name}/batch={batch_id}", df)

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Quarantine rejected input rows, with their ``reason``, under ``rejected/``.

        Overwrites the rejected rows from a previous run unless they are unchanged.
        """
        table = f"rejected/{name}"
        if not self.exists(table) or _checksum(self.read_like(table, df)) != _checksum(
            df
        ):
            self.replace(table, df)

    def keep_to(self, name: str, **options: object) -> None:
        """Record a table's options, raising if they differ from those it was created with."""
        options_dir = self.root / "_options" / name
        encoded_options = urlencode(options)
        for saved_options in options_dir.names():
            if saved_options != encoded_options:
                raise ValueError(f"{self.root / name} was begun with {saved_options}")
        (options_dir / encoded_options).make_folder()

    def retire(self, name: str) -> None:
        """Archive a table or a path within it under ``_replaced/``, if it exists."""
        if self.exists(name):
            (self.root / name).move_to(self.retiring_folder(name))

    def retiring_folder(self, name: str) -> Location:
        """Return a unique archive location under ``_replaced/`` for an old version of ``name``."""
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return self.root / "_replaced" / name / version

    def staging_folder(self) -> Location:
        """Return a unique location under ``_staged/`` for uncommitted data."""
        return self.root / "_staged" / uuid.uuid4().hex

    def stage(self, df: DataFrame, layout: TableLayout = UNSORTED) -> Location:
        """Write ``df`` to a new :meth:`staging_folder`."""
        staging_dir = self.staging_folder()
        _write(df, staging_dir, layout)
        return staging_dir


def _move_parquet_files(source: Location, target: Location) -> None:
    for name in source.names():
        if name.endswith(".parquet"):
            (source / name).move_to(target / name)
        elif "=" in name:
            _move_parquet_files(source / name, target / name)


def _checksum(df: DataFrame) -> Row:
    row_hash = xxhash64(struct("*").cast("string")).cast("decimal(28, 0)")
    return df.agg(count("*"), F.sum(row_hash)).first()


def _write(
    df: DataFrame, target: Location, layout: TableLayout, mode: str = "errorifexists"
) -> None:
    writer = layout.arrange(df).write.option(_SUCCESS_MARKER_OPTION, "true")
    writer.parquet(target.path, mode=mode, partitionBy=list(layout.partition_by))
