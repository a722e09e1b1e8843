"""Compare the skew-safe operators with plain Python implementations on data with a hot key."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, struct, when, xxhash64

from loadlens.operators import ordered
from loadlens.operators.intervals import overlap_counts, overlapping_pairs
from loadlens.operators.joins import look_up
from loadlens.operators.ranks import nearest_rank, values_at_ranks
from loadlens.operators.skyline import mark_pareto_optimal
from loadlens.operators.sliding import SlidingWindow, sliding_increase
from tests.comparing import assert_rows
from tests.recordings import START, at


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, float]]]:
    """Return (time, value) pairs per key, with strictly increasing times and some large gaps."""
    rng = Random(7)
    return {
        key: [
            (t, float(rng.randint(-3, 9)))
            for t in sorted(rng.sample(range(-99, 1500), n))
        ]
        for key, n in (("hot", 400), ("sparse", 12), ("lone", 1))
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [
        (key, t, at(t), value) for key, values in series.items() for t, value in values
    ]
    Random(1).shuffle(rows)
    return spark.createDataFrame(
        rows, "key string, t int, ts timestamp_ntz, value double"
    )


def test_running_totals_carry_across_blocks(points, series):
    block = floor(col("t") / 50)
    result_df = ordered.with_running_aggregate(
        points,
        "before",
        ordered.SUM,
        col("value"),
        keys=["key"],
        order=["t"],
        block=block,
    )
    expected = [
        (key, t, sum(value for _, value in values[:n]) if n else None)
        for key, values in series.items()
        for n, (t, _) in enumerate(values)
    ]
    assert_rows(result_df, "key t before", expected)


def test_previous_row_is_found_across_empty_blocks(points, series):
    block = floor(col("t") / 10)
    result_df = ordered.with_previous_row(
        points, ["value"], keys=["key"], order=["t"], block=block
    )
    expected = [
        (key, t, *prev)
        for key, values in series.items()
        for prev, (t, _) in zip([(None, None), *values], values)
    ]
    assert_rows(result_df, "key t previous.t previous.value", expected)


def test_summarise_steps_skips_null_points(points, series):
    result_df = ordered.summarise_steps(
        points,
        keys=["key"],
        point=when(col("value") > 4, struct("t", "value")),
        block=floor(col("t") / 10),
        steps={
            "widest": (ordered.MAX, lambda prev, curr: curr.t - prev.t),
            "rises": ordered.count_steps(lambda prev, curr: curr.value > prev.value),
        },
        totals={"rows": (ordered.SUM, lit(1))},
    )
    expected = []
    for key, values in series.items():
        valid_points = [point for point in values if point[1] > 4]
        steps = list(itertools.pairwise(valid_points))
        max_gap = max((curr[0] - prev[0] for prev, curr in steps), default=None)
        increase_count = sum(curr[1] > prev[1] for prev, curr in steps)
        expected.append(
            (
                key,
                valid_points[-1][0] if valid_points else None,
                max_gap,
                increase_count,
                len(values),
            )
        )
    assert_rows(result_df, "key last.t widest rises rows", expected)


def test_ranks_are_exact_for_close_and_tied_values(spark):
    rng = Random(3)
    groups = {
        "close": [20 + rng.randrange(60) / 1000 for _ in range(500)],
        "signed": [rng.uniform(-1e6, 1e6) for _ in range(20)],
        "lone": [0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    ranks = {f"p{percent}": nearest_rank(percent) for percent in (1, 50, 95, 100)}
    df = spark.createDataFrame(rows, "key string, value double")
    expected = [
        (
            key,
            len(v),
            *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in (1, 50, 95, 100)),
        )
        for key, v in groups.items()
    ]
    result_df = values_at_ranks(df, ["key"], "value", ranks)
    assert_rows(result_df, "key size p1 p50 p95 p100", expected)


def test_pareto_optimal_points_match_brute_force(spark):
    rng = Random(5)
    rows = [
        (n % 3, float(rng.randint(1, 6)), float(rng.randint(0, 5))) for n in range(40)
    ]
    df = spark.createDataFrame(rows + rows[:9], "key int, cost double, gain double")
    result_df = mark_pareto_optimal(
        df, "best", keys=["key"], cost=col("cost"), gain=col("gain")
    )

    def dominates(a, b):
        return a[0] == b[0] and a[1] <= b[1] and a[2] >= b[2] and a != b

    expected = [
        (*row, not any(dominates(other, row) for other in rows))
        for row in rows + rows[:9]
    ]
    assert_rows(result_df, "key cost gain best", expected)


def test_overlaps_are_found_for_intervals_of_any_length(spark):
    rng = Random(11)
    rows = []
    for interval_id in range(150):
        start = rng.randrange(0, 4000, 8)
        length = rng.choice((1e-6, 0.5, 8, 64, 700, 9e7))
        rows.append(
            (
                interval_id,
                rng.choice("aab"),
                interval_id % 4,
                at(start),
                at(start + length),
            )
        )
    schema = "id int, scope string, owner int, start timestamp_ntz, end timestamp_ntz"
    expected = [
        (a[0], b[0], b[3], min(a[4], b[4]))
        for a, b in itertools.permutations(rows, 2)
        if a[1] == b[1] and a[2] != b[2] and (a[3], a[0]) < (b[3], b[0]) and b[3] < a[4]
    ]
    result_df = overlapping_pairs(spark.createDataFrame(rows, schema))
    assert_rows(result_df, "earlier_id later_id start end", expected)

    expected_counts = [
        (row[0], sum(row[0] in pair[:2] for pair in expected)) for row in rows
    ]
    assert_rows(
        overlap_counts(spark.createDataFrame(rows, schema)),
        "id overlaps",
        expected_counts,
    )


@pytest.mark.parametrize(("range_s", "step_s"), [(30, 5), (7, 3), (10, 10)])
def test_sliding_increase_matches_per_window_calculation(
    points, series, range_s, step_s
):
    windows = defaultdict(list)
    for key, values in series.items():
        for t, value in values:
            for end in range(t + 1, t + range_s + 1):
                if end % step_s == 0:
                    windows[key, end].append(value)
    expected = [
        (
            key,
            at(end),
            len(v),
            sum(b if b < a else b - a for a, b in itertools.pairwise(v)),
        )
        for (key, end), v in windows.items()
        if len(v) >= 2
    ]
    result_df = sliding_increase(
        points, ["key"], {"grown": "value"}, SlidingWindow(range_s, step_s)
    )
    assert_rows(result_df, "key window_end samples grown", expected)


@pytest.mark.parametrize(("range_s", "step_s"), [(30, 0), (5, 30)])
def test_sliding_window_rejects_zero_step_or_step_exceeding_range(range_s, step_s):
    with pytest.raises(ValueError, match="step"):
        SlidingWindow(range_s, step_s)


def test_aqe_skew_join_applies_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 1000).alias("key")
    skewed_df = session.range(0, 120_000, numPartitions=8).select(
        skewed_key, xxhash64("id").alias("value")
    )
    min_df = skewed_df.groupBy("key").agg(F.min("value").alias("least"))
    tie_count = count_if(col("value") == col("least")).alias("ties")
    result_df = look_up(skewed_df, min_df, ["key"]).groupBy("key").agg(tie_count)

    assert {row.ties for row in result_df.collect()} == {1}
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
