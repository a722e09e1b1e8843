"""Range joins and overlap detection for time intervals, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from loadlens.functions.clock import epoch_second, seconds_between, time_block
from loadlens.operators.joins import look_up
from loadlens.operators.ordered import SUM, with_running_aggregate

# Ratio between the cell widths of consecutive grid levels.
_GRID_RATIO = 8

# Points far outnumber intervals, so use few grid levels, even if an interval covers many cells.
_MIN_POINT_CELL_S = 64
_POINT_GRID_RATIO = 1024


def join_points_to_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each point with every interval of the same ``keys`` that has ``start <= ts < end``.

    The join key includes a time grid cell, so a hot key is spread over many tasks and a point is
    compared only with nearby intervals. Cells are about a minute wide. Intervals of days or more
    are assigned to a coarser grid, and points are then joined on that grid too.
    """
    length_in_cells = greatest(
        seconds_between("start", "end") / _MIN_POINT_CELL_S, lit(1.0)
    )
    level = floor(log(float(_POINT_GRID_RATIO), length_in_cells))
    cell_s = (_MIN_POINT_CELL_S * F.pow(lit(_POINT_GRID_RATIO), level)).cast("bigint")
    with_cell_size = intervals.filter(col("start") < col("end")).withColumn(
        "cell_s", cell_s
    )
    interval_cells = with_cell_size.withColumn(
        "cell", explode(sequence(_time_cell("start"), _time_cell("end")))
    )
    point_cells = (
        points.withColumn("cell_s", with_cell_size.agg(collect_set("cell_s")).scalar())
        .withColumn("cell_s", explode("cell_s"))
        .withColumn("cell", _time_cell("ts"))
    )
    in_interval = (col("start") <= col("ts")) & (col("ts") < col("end"))
    candidates = look_up(point_cells, interval_cells, [*keys, "cell_s", "cell"])
    return candidates.filter(in_interval).drop("cell_s", "cell")


def overlapping_pairs(intervals: DataFrame) -> DataFrame:
    """Return pairs of overlapping intervals with the same ``scope`` and a different ``owner``.

    Each interval must have a unique ``id`` and ``start < end``. Each pair is returned once, as
    ``scope``, ``earlier_id``, ``later_id`` and the ``start`` and ``end`` of the overlap.

    Two intervals overlap if the later one starts inside the earlier one. Each interval is assigned
    to a time grid based on its length, so it always covers only a few cells and is joined only with
    intervals that start in them. Owners are joined before their intervals are, so pairs with the
    same owner are never generated.
    """
    length_s = greatest(seconds_between("start", "end"), lit(1.0))
    with_cell_size = intervals.withColumn(
        "cell_s", F.pow(lit(_GRID_RATIO), floor(log(float(_GRID_RATIO), length_s)))
    ).withColumn("cell_s", col("cell_s").cast("bigint"))
    cell_keys = ["scope", "cell_s", "cell"]

    interval_cells = with_cell_size.select(
        "scope",
        "cell_s",
        explode(sequence(_time_cell("start"), _time_cell("end"))).alias("cell"),
        col("owner").alias("earlier_owner"),
        struct("start", "id", "end").alias("earlier"),
    )
    grids_in_use = with_cell_size.select("scope", "cell_s").distinct()
    start_cells = intervals.join(grids_in_use, "scope").select(
        "scope",
        "cell_s",
        _time_cell("start").alias("cell"),
        "owner",
        struct("start", "id", "end").alias("later"),
    )

    earlier, later = col("earlier"), col("later")
    return (
        interval_cells.join(
            start_cells.select(*cell_keys, "owner").distinct(), cell_keys
        )
        .filter(col("owner") != col("earlier_owner"))
        .join(start_cells, [*cell_keys, "owner"])
        .filter((earlier < later) & (later.start < earlier.end))
        .select(
            "scope",
            earlier.id.alias("earlier_id"),
            later.id.alias("later_id"),
            later.start.alias("start"),
            least(earlier.end, later.end).alias("end"),
        )
    )


def overlap_counts(intervals: DataFrame) -> DataFrame:
    """Count the :func:`overlapping_pairs` of each ``id``, as ``overlaps``.

    Uses a sweep line instead of generating pairs, so the work stays linear even in dense scopes. An
    interval overlaps those that start before its end, minus those that end by its start. Running
    totals count both for the whole scope, then subtract the counts for the interval's own owner.
    """
    both_flags = explode(lit([False, True]))
    own_only, counts_starts, is_start = map(
        col, ("own_only", "counts_starts", "is_start")
    )
    endpoints = (
        intervals.withColumn("own_only", both_flags)
        .withColumn("counts_starts", both_flags)
        .withColumn("is_start", both_flags)
        .select(
            *("id", "scope", own_only, counts_starts, is_start),
            when(own_only, col("owner")).alias("owner"),
            when(is_start, col("start")).otherwise(col("end")).alias("ts"),
        )
    )
    is_counted = is_start == counts_starts
    running_counts = with_running_aggregate(
        endpoints,
        "passed",
        SUM,
        when(is_counted, when(counts_starts == own_only, -1).otherwise(1)),
        keys=["scope", "own_only", "owner", "counts_starts"],
        # On equal timestamps, sort ends before starts so adjacent intervals don't overlap.
        order=["ts", "is_start"],
        block=time_block("ts"),
    )
    return (
        running_counts.filter(~is_counted)
        .groupBy("id")
        .agg(F.sum("passed").alias("overlaps"))
    )


def _time_cell(ts_col: str) -> Column:
    return floor(epoch_second(ts_col) / col("cell_s"))
