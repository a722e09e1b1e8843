"""Partitioning, clustering and sort order of output tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: coarse partitions containing sorted files.

    Partitioning by run or metric would create millions of small files. Instead, ``folder`` defines
    one coarse partition column and its SQL expression. Rows are clustered by ``cluster_by`` and
    sorted by ``sort_by``, so filters on those columns can skip data using Parquet statistics.
    With ``in_ranges``, files are instead range-partitioned on ``sort_by`` and do not overlap.

    ``cluster_part`` is a SQL expression, such as the hour, that subdivides a cluster and is not
    stored. An update to a short time range then touches only a few files.
    """

    sort_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    folder: tuple[str, str] | None = None
    in_ranges: bool = False
    cluster_part: str | None = None

    @property
    def partition_by(self) -> tuple[str, ...]:
        return self.folder[:1] if self.folder else ()

    def folders_of(self, df: DataFrame) -> list[str]:
        """Return the partition directory names for ``df``. Values must not require escaping."""
        partition_column, expression = self.folder
        values = df.select(expr(expression).cast("string")).distinct().collect()
        return [f"{partition_column}={value}" for (value,) in values]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` for writing. Rebalancing splits skewed clusters evenly."""
        if self.folder:
            partition_column, expression = self.folder
            df = df.withColumn(partition_column, expr(expression))
        if self.in_ranges:
            df = df.repartitionByRange(*self.sort_by)
        elif self.cluster_part:
            subclustered_df = df.withColumn("_part", expr(self.cluster_part))
            df = subclustered_df.hint("rebalance", *self.cluster_by, "_part").drop(
                "_part"
            )
        elif self.cluster_by:
            df = df.hint("rebalance", *self.cluster_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df


UNSORTED = TableLayout()
