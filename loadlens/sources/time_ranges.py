"""Parquet file pruning by time range.

Spark reports a filter on a ``timestamp_ntz`` column as pushed down, but doesn't evaluate it against
file statistics, so it reads every file. This module checks those statistics on the executors first.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadlens.execution import get_shuffle_partitions
from loadlens.functions.clock import seconds
from loadlens.storage import open_task_file_system


def prune_files_by_time_range(
    scan_df: DataFrame, column: str, since: datetime, until: datetime
) -> DataFrame:
    """Restrict a plain table scan to the files that may overlap ``[since, until)``.

    Only footers are read. Files with missing statistics or an unreadable footer are kept.
    """

    def may_overlap(file: str) -> bool:
        try:
            return any(
                since <= max_ts and min_ts < until
                for min_ts, max_ts in _read_row_group_time_ranges(file, column)
            )
        except (OSError, ValueError, TypeError):
            return True

    def filter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.filter(list(map(may_overlap, batch["file"].to_pylist())))

    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    # Reading files individually would lose the partition columns encoded in their paths.
    if not files or any(f"/{name}=" in files[0] for name in scan_df.columns):
        return scan_df
    files_df = spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))
    matching_files = (
        files_df.repartition(get_shuffle_partitions(spark))
        .mapInArrow(filter_files, files_df.schema)
        .collect()
    )
    return spark.read.schema(scan_df.schema).parquet(
        *(unquote(file) for (file,) in matching_files)
    )


def build_time_range_filter(df: DataFrame, column: str, margin_s: int = 0) -> Column:
    """Build a filter for the min/max range of ``column`` in ``df``, padded by ``margin_s``."""
    bounds = df.agg(
        *(agg_func(column).cast("string") for agg_func in (F.min, F.max))
    ).first()
    min_ts, max_ts = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    return col(column).between(min_ts - seconds(margin_s), max_ts + seconds(margin_s))


def _read_row_group_time_ranges(
    file: str, column: str
) -> Iterator[tuple[datetime, datetime]]:
    file_system, path = open_task_file_system(unquote(file))
    footer = pq.read_metadata(path, filesystem=file_system)
    column_index = [field.path for field in footer.schema].index(column)
    for row_group_index in range(footer.num_row_groups):
        stats = footer.row_group(row_group_index).column(column_index).statistics
        has_min_max = stats is not None and stats.has_min_max
        yield (stats.min, stats.max) if has_min_max else (datetime.min, datetime.max)
