"""Tests for the as-of join, the point-in-interval join and the jobs that use them."""

from __future__ import annotations

import random

from loadlens.archive.queries import align_repetitions
from loadlens.cluster.queries import server_load_balance
from loadlens.operators.as_of import resample_as_of
from loadlens.operators.intervals import join_points_to_intervals
from tests.comparing import assert_rows
from tests.recordings import (
    RUN_FOLDER,
    at,
    make_file_copy,
    make_gauge_sample,
    job,
    poll,
    results_file,
)


def make_live_metrics_copy(repetition: int, offset_s: float, *rows: tuple) -> dict:
    lines = (
        f"{at(second + offset_s).isoformat()},,,,,{latency}" for second, latency in rows
    )
    path = f"{RUN_FOLDER}/seq/live_metrics_rep{repetition}.csv"
    return make_file_copy(path, "\r\n".join(["header", "no time,,,,,99", *lines]))


def test_resample_as_of_matches_nested_loop_reference(spark):
    rng = random.Random(0)
    times = [0, 1e-6, 2.999999, 3, 7, 9.5, 10.000001, 14, 21, 7800.25, 7803, 11_400]
    rows = [(rng.randrange(30), rng.choice(times), line_no) for line_no in range(200)]
    expected = []
    for key in {key for key, *_ in rows}:
        key_rows = [
            (round(1e6 * second), line_no)
            for row_key, second, line_no in rows
            if row_key == key
        ]
        for tick_us in range(min(key_rows)[0], max(key_rows)[0] + 1, 3_000_000):
            time_us, line_no = max(row for row in key_rows if row[0] <= tick_us)
            if tick_us - time_us < 7_000_000:
                expected.append(
                    (key, (tick_us - min(key_rows)[0]) // 1_000_000, line_no)
                )
    input_rows = [(key, at(second), line_no) for key, second, line_no in rows] + [
        (0, None, -1)
    ]
    df = spark.createDataFrame(input_rows, "key int, ts timestamp_ntz, line_no int")
    assert_rows(
        resample_as_of(df, ["key"], "line_no", 3, 7), "key elapsed_s line_no", expected
    )


def test_align_repetitions_matches_hand_computed_values(spark, source):
    first_copy = make_live_metrics_copy(
        0, 0, (0, 1), (0, 2), (35.000001, 6), (40, 8), (44.9, 9)
    )
    # This repetition starts later, in the hour skipped by DST in the session time zone.
    second_copy = make_live_metrics_copy(1, 7795.25, (0, 4), (4, ""), (10, 10))
    aligned_df = align_repetitions(
        spark, source.add(result_files=[first_copy, second_copy, results_file(0)])
    )
    two_repetition_rows = [(0, 2, 3.0, 2**0.5), (10, 2, 6.0, 32**0.5)]
    one_repetition_rows = [
        *((tick, 1, 2.0, None) for tick in (5, 15, 20, 25)),
        (40, 1, 8.0, None),
    ]
    expected = [
        ("latency_ms", *row) for row in two_repetition_rows + one_repetition_rows
    ]
    assert_rows(
        aligned_df, "panel elapsed_s repetitions value_mean value_std", expected
    )


def test_interval_join_matches_nested_loop_reference(spark):
    rng = random.Random(0)
    times = [0, 1e-6, 63, 64, 128, 500, 7800, 70_000, 1e8, -2e9, 4e9]
    points = [
        (rng.choice("ab"), at(rng.choice(times)), point_id) for point_id in range(60)
    ]
    intervals = [
        (rng.choice("abc"), *map(at, rng.choices(times, k=2)), n) for n in range(120)
    ]
    expected = [
        (point_id, interval_id)
        for key, time, point_id in points
        for interval_key, start, end, interval_id in intervals
        if key == interval_key and start <= time < end
    ]
    joined_df = join_points_to_intervals(
        spark.createDataFrame(points, "key string, ts timestamp_ntz, point int"),
        spark.createDataFrame(
            intervals, "key string, start timestamp_ntz, end timestamp_ntz, id int"
        ),
        ["key"],
    )
    assert_rows(joined_df, "point id", expected)


def test_server_load_balance_matches_hand_computed_values(spark, source):
    jobs = [job(1), job(2, created=10, mode="autoscaled"), job(3, created=30), job(4)]
    samples = [
        make_gauge_sample(0, 0.9, pod="a"),
        make_gauge_sample(0, 0.1, pod="a"),
        make_gauge_sample(10, 0.3, pod="a", gpu="1"),
    ]
    samples += [
        make_gauge_sample(15, 0.0, pod="b"),
        make_gauge_sample(20, 0.6, pod="b"),
        make_gauge_sample(35, 0.0, pod="b"),
    ]
    samples += [
        make_gauge_sample(5, 1.0),
        make_gauge_sample(5, None, pod="c"),
        make_gauge_sample(5, 1.0, pod="d", namespace="other"),
    ]
    polls = [poll(1, 5, 1), poll(2, 20, 1), poll(3, 25, 2), poll(4, 40, 3)]
    source.add(client_jobs=jobs, job_polls=polls, metric_samples=samples)
    assert_rows(
        server_load_balance(spark, source.path),
        "job_id mode servers idle_servers min_util mean_util max_util imbalance",
        [
            (1, "bare", 2, 1, 0.0, 0.3, 0.6, 2.0),
            (2, "autoscaled", 2, 0, 0.3, 0.3, 0.3, 1.0),
            (3, "bare", 1, 1, 0.0, 0.0, 0.0, None),
        ],
    )
