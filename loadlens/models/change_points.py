"""Change point detection that splits a latency series into piecewise-constant segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    explode,
    get,
    pandas_udf,
    size,
    struct,
    transform,
    zeroifnull,
)

from loadlens.archive.files import (
    parse_field_values,
    validate_files,
    get_latest_copies,
    filter_by_format,
)
from loadlens.archive.formats import FILE_KEY, LIVE_FORMAT
from loadlens.functions.numbers import array_mean

# Number of segment ends evaluated per vectorized block.
_BLOCK_SIZE = 64


def latency_segments(files: DataFrame, penalty: float) -> DataFrame:
    """Compute a near-optimal segmentation of each live file's positive latencies on a log scale.

    Each file is already stored as a single value, so its series is segmented within the row,
    without exploding and regrouping its lines.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be above 0, not {penalty}")

    @pandas_udf("array<int>")
    def find_segment_ends(series: pd.Series) -> pd.Series:
        return series.map(
            lambda latencies: find_change_points(np.log(latencies), penalty)
        )

    def add_line_number(latency: Column, index: Column) -> Column:
        return struct((index + 1).alias("line_no"), latency.alias("latency"))

    def slice_segment(end: Column, index: Column) -> Column:
        start = zeroifnull(get("cuts", index - 1))
        return F.slice("points", start + 1, end - start)

    lines = transform(parse_field_values(LIVE_FORMAT, "total_latency"), add_line_number)
    points = coalesce(F.filter(lines, lambda line: line.latency > 0), array())
    segment = col("segment")
    return (
        validate_files(get_latest_copies(filter_by_format(files, LIVE_FORMAT)))
        .select(*FILE_KEY, points.alias("points"))
        .withColumn("cuts", find_segment_ends("points.latency"))
        .select(*FILE_KEY, explode(transform("cuts", slice_segment)).alias("segment"))
        .select(
            *FILE_KEY,
            array_min(segment.line_no).alias("first_line"),
            array_max(segment.line_no).alias("last_line"),
            size(segment).cast("bigint").alias("points"),
            array_mean(segment.latency).alias("latency_ms"),
        )
    )


def find_change_points(
    values: np.ndarray, penalty: float, tolerance: float = 0.005
) -> list[int]:
    """Return segment ends whose total cost is within a factor of ``1 + tolerance`` of the optimum.

    Runs optimal partitioning on blocks of ends, with a cost of squared error plus ``penalty`` per
    segment. Prefix costs are non-decreasing, and among candidate starts whose costs are within
    ``tolerance * penalty``, only the last is kept. A later start shortens the segment, so each
    segment's excess cost is at most that fraction of its penalty. This prunes candidates on a
    smooth drift, as :func:`_pruning_mask` does on noise.
    """
    if not len(values):
        return []
    values = values - values.mean()
    cumsum, cumsum_sq = (
        np.concatenate([[0], np.cumsum(values**power)]) for power in (1, 2)
    )
    min_cost = np.zeros(len(cumsum))
    last_start = np.zeros(len(cumsum), int)

    starts = np.empty(0, int)
    for block_start in range(0, len(values), _BLOCK_SIZE):
        ends = np.arange(
            block_start + 1, min(block_start + _BLOCK_SIZE, len(values)) + 1
        )
        candidates = np.concatenate([starts, ends - 1])
        costs = _segment_stats(cumsum, cumsum_sq, candidates, ends)[2] + penalty
        min_cost[ends] = np.inf
        # Iterate to convergence: starts within the block depend on prefix costs computed here.
        while True:
            totals = min_cost[candidates, None] + costs
            if np.array_equal(best := totals.min(axis=0), min_cost[ends]):
                break
            min_cost[ends] = best
        last_start[ends] = candidates[totals.argmin(axis=0)]

        is_last_in_bucket = (
            np.diff(min_cost[block_start : ends[-1] + 1] // (tolerance * penalty)) != 0
        )
        starts = np.concatenate([starts, ends[is_last_in_bucket] - 1])
        starts = starts[_pruning_mask(cumsum, cumsum_sq, starts, min_cost[starts])]

    segment_ends = [len(values)]
    while last_start[segment_ends[-1]]:
        segment_ends.append(int(last_start[segment_ends[-1]]))
    return segment_ends[::-1]


def _segment_stats(
    cumsum: np.ndarray, cumsum_sq: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return length, mean and squared error per (start, end); the error is inf if end <= start."""
    starts = starts[:, None]
    lengths = np.maximum(ends - starts, 1)
    means = (cumsum[ends] - cumsum[starts]) / lengths
    errors = np.maximum(cumsum_sq[ends] - cumsum_sq[starts] - means**2 * lengths, 0)
    return lengths, means, np.where(ends > starts, errors, np.inf)


def _pruning_mask(
    cumsum: np.ndarray, cumsum_sq: np.ndarray, starts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return a mask of the starts that survive functional pruning (Maidstone et al., 2017).

    An earlier start dominates a later one on an interval of last-segment means, regardless of
    future data. A start can only be optimal if some mean lies inside its intervals against all
    later starts and outside the intervals of all earlier ones.
    """
    lengths, means, errors = _segment_stats(cumsum, cumsum_sq, starts, starts)
    radius = np.sqrt(np.maximum(costs - costs[:, None] - errors, 0) / lengths)
    lows = means - radius
    highs = means + radius
    is_valid = np.isfinite(errors)
    low = lows.max(axis=1, where=is_valid, initial=-np.inf)
    high = highs.min(axis=1, where=is_valid, initial=np.inf)
    for _ in range(2):
        low = np.maximum(
            low, highs.max(axis=0, where=is_valid & (lows <= low), initial=-np.inf)
        )
        high = np.minimum(
            high, lows.min(axis=0, where=is_valid & (highs >= high), initial=np.inf)
        )
    return low < high
