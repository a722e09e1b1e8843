"""Sliding windows over counters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    sequence,
    when,
)

from loadlens.execution import estimate_partitions, estimate_partitions_if_large
from loadlens.functions.clock import epoch_second, from_epoch_second

# A block spans this many window lengths, so about one row in twenty belongs to two blocks.
_RANGES_PER_BLOCK = 20


@dataclass(frozen=True)
class SlidingWindow:
    """Windows that end at every multiple of ``step_s`` and cover the preceding ``range_s`` seconds.

    Windows are numbered by their end, and grouped into *blocks* of consecutive numbers. Rows are
    shuffled by block before being exploded into windows, so aggregation stays within a partition.
    Spark's ``window`` function would lose that partitioning and add another shuffle.
    """

    range_s: int = 30
    step_s: int = 5
    wanted_blocks: DataFrame | None = field(default=None, repr=False, compare=False)
    tasks: int | None = field(default=None, repr=False, compare=False)
    roll_up_tasks: int | None = field(default=None, repr=False, compare=False)

    def __post_init__(self) -> None:
        if not 0 < self.step_s <= self.range_s:
            raise ValueError(f"the step must be above 0 and at most the range: {self}")

    def only_at(self, timestamps: DataFrame) -> SlidingWindow:
        """Return a copy limited to the blocks containing the last window to end by each ``ts``.

        The other columns of ``timestamps``, such as a namespace, select which series to keep.
        """
        block = floor(floor(epoch_second("ts") / self.step_s) / self._block_size)
        return replace(
            self,
            wanted_blocks=timestamps.withColumn("block", block).drop("ts").distinct(),
        )

    def sized_for(self, df: DataFrame) -> SlidingWindow:
        """Return a copy with partition counts estimated from ``df``, unless ``tasks`` is set.

        ``roll_up_tasks`` is used to aggregate windows across series. Small inputs leave it to
        Spark, which coalesces small partitions. Triggers a count, so ``df`` should be a plain scan.
        """
        if self.tasks:
            return self
        spark, row_count = df.sparkSession, df.count()
        return replace(
            self,
            tasks=estimate_partitions(spark, row_count),
            roll_up_tasks=estimate_partitions_if_large(spark, row_count),
        )

    def ends_around(self, timestamps: DataFrame) -> DataFrame:
        """Return the ``window_end`` of each window covering a ``ts``, possibly with duplicates."""
        ranges = self._with_window_range(timestamps).drop("ts").distinct()
        window_numbers = explode(sequence("_first_window", "_last_window"))
        other_cols = (name for name in timestamps.columns if name != "ts")
        return ranges.withColumn("window_no", window_numbers).select(
            *other_cols, self.end()
        )

    def into_blocks(self, df: DataFrame) -> DataFrame:
        """Explode each row into every ``block`` (one or two) with a window covering its ``ts``."""
        first = col("_first_window")
        last = col("_last_window")
        blocks = sequence(
            floor(first / self._block_size), floor(last / self._block_size)
        )
        block_rows = self._with_window_range(df).withColumn("block", explode(blocks))
        if self.wanted_blocks is None:
            return block_rows
        return block_rows.join(
            self.wanted_blocks, self.wanted_blocks.columns, "left_semi"
        )

    def by_block(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Apply :meth:`into_blocks` and repartition by block and series (``keys``)."""
        block_rows = self.into_blocks(df)
        partition_cols = ("block", *keys)
        if self.tasks is None:
            return block_rows.repartition(*partition_cols)
        return block_rows.repartition(self.tasks, *partition_cols)

    def into_windows(self, block_rows: DataFrame) -> DataFrame:
        """Explode each :meth:`into_blocks` row into every ``window_no`` covering it in its block."""
        block_start = col("block") * self._block_size
        first = greatest("_first_window", block_start)
        last = least("_last_window", block_start + (self._block_size - 1))
        return block_rows.withColumn("window_no", explode(sequence(first, last)))

    def end(self) -> Column:
        """Return the ``window_end`` timestamp for ``window_no``."""
        return from_epoch_second(col("window_no") * self.step_s).alias("window_end")

    def in_stream(self, event_time: str) -> Column:
        """Return the equivalent grouping column for a streaming aggregation with a watermark."""
        durations = (self.range_s, self.step_s, -self.range_s % self.step_s)
        return F.window(event_time, *(f"{duration} seconds" for duration in durations))

    def _with_window_range(self, df: DataFrame) -> DataFrame:
        epoch_s = epoch_second("ts")
        return df.withColumns(
            {
                "_first_window": floor(epoch_s / self.step_s) + 1,
                "_last_window": floor((epoch_s + self.range_s) / self.step_s),
            }
        )

    @property
    def _block_size(self) -> int:
        return _RANGES_PER_BLOCK * self.range_s // self.step_s


DEFAULT_WINDOW = SlidingWindow()


def counter_increase(prev: Column, curr: Column) -> Column:
    """Return a counter's increase between two readings, treating a decrease as a reset to zero."""
    return when(curr < prev, curr).otherwise(curr - prev)


def sliding_increase(
    readings: DataFrame,
    keys: Sequence[str],
    counters: Mapping[str, str],
    window: SlidingWindow = DEFAULT_WINDOW,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute counter increases for each series and window with at least two readings.

    ``readings`` has one row per series (``keys``) and ``ts``. ``counters`` maps an output column to
    a counter column, and ``also`` adds aggregates over the window's readings. The result has
    ``window_end`` and the number of readings as ``samples``.

    Each block is sorted separately, so a long series is distributed over many tasks.
    """
    within_block = Window.partitionBy("block", *keys).orderBy("ts")
    deltas = window.by_block(readings, keys).select(
        "*",
        lag("_last_window").over(within_block).alias("_last_shared_window"),
        *(
            counter_increase(lag(counter).over(within_block), col(counter)).alias(
                f"_{name}"
            )
            for name, counter in counters.items()
        ),
    )
    delta_in_window = col("window_no") <= col("_last_shared_window")
    return (
        window.into_windows(deltas)
        .groupBy("block", *keys, "window_no")
        .agg(
            window.end(),
            count("*").alias("samples"),
            *(
                F.sum(when(delta_in_window, col(f"_{name}"))).alias(name)
                for name in counters
            ),
            *also,
        )
        .filter(col("samples") >= 2)
        .drop("block", "window_no")
    )
