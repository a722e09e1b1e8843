"""Tests for percentiles pooled across a job's pods. All latencies are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from loadlens.performance.tails import PERCENTILE_LEVELS, pooled_percentiles
from tests.comparing import assert_rows

REPORT_SCHEMA = "job_id bigint, " + ", ".join(
    f"p{level}_latency_us bigint" for level in PERCENTILE_LEVELS
)


def test_pooled_percentiles_match_hand_computed_values(spark):
    reports = [
        (1, 1000, 2000, 3000, 7000),
        (2, 1000, 2000, 3000, 7000),
        (2, 10_000, 10_000, 20_000, 20_000),
        (2, 5, 4, 6, 7),
        (3, 0, 1, 2, 3),
        (3, 1, 2, 3, None),
    ]
    assert_rows(
        pooled_percentiles(spark.createDataFrame(reports, REPORT_SCHEMA)),
        "job_id level pods latency_ms lower_ms upper_ms",
        [
            *(
                (1, level, 1, ms, ms, ms)
                for level, ms in zip(PERCENTILE_LEVELS, (1.0, 2.0, 3.0, 7.0))
            ),
            # From 1 ms, the CDFs (in percent) are 10 + 40x and 5x, which sum to 100 at 2 ms.
            (2, 50, 2, 2.0, 1.0, 10.0),
            (2, 90, 2, 10.0, 10.0, 10.0),
            (2, 95, 2, 10.0, 10.0, 20.0),
            (2, 99, 2, 20.0, 20.0, 20.0),
        ],
    )


def test_steep_cdfs_do_not_add_rounding_error_to_flat_cdfs(spark):
    steep_reports = [
        (1, 10**6 + n, 10**6 + n + 3, 10**6 + n + 10, 10**6 + n + 17) for n in range(99)
    ]
    flat_reports = [(1, 10**15, 2 * 10**15, 3 * 10**15, 4 * 10**15)] * 99
    pooled_df = pooled_percentiles(
        spark.createDataFrame(steep_reports + flat_reports, REPORT_SCHEMA)
    ).filter("level > 50")
    assert_rows(
        pooled_df, "level latency_ms", [(90, 1.75e12), (95, 2e12), (99, 3.75e12)]
    )


def find_quantile_by_bisection(percentiles: np.ndarray, level: int) -> float:
    knots = [[0, *row, row[3] + (row[3] - row[2]) / 4] for row in percentiles]
    low, high = 0.0, 1e3
    for _ in range(50):
        middle = (low + high) / 2
        mean_cdf = np.mean(
            [
                np.interp(middle, pod_knots, [0, *PERCENTILE_LEVELS, 100])
                for pod_knots in knots
            ]
        )
        low, high = (low, middle) if mean_cdf >= level else (middle, high)
    return high


def test_bounds_contain_exact_percentile_and_estimate_inverts_mean_cdf(spark):
    rng = np.random.default_rng(0)
    reports = []
    latencies = []
    percentiles_ms = []
    for job_id, num_pods in enumerate([1, 2, 3, 5, 10, 10, 40, 500]):
        latencies_us = np.sort(
            rng.lognormal(rng.normal(9, 0.4, (num_pods, 1)), 0.3, (num_pods, 1000)) // 1
        )
        percentiles_us = latencies_us[
            :, [10 * level - 1 for level in PERCENTILE_LEVELS]
        ]
        reports += [(job_id, *row) for row in percentiles_us.astype(int).tolist()]
        latencies.append(np.sort(latencies_us, axis=None) / 1000)
        percentiles_ms.append(percentiles_us / 1000)
    rows = pooled_percentiles(spark.createDataFrame(reports, REPORT_SCHEMA)).collect()
    assert len(rows) == 8 * len(PERCENTILE_LEVELS)
    for row in rows:
        assert (
            row.lower_ms
            <= latencies[row.job_id][10 * row.pods * row.level - 1]
            <= row.upper_ms
        )
        assert row.latency_ms == pytest.approx(
            find_quantile_by_bisection(percentiles_ms[row.job_id], row.level), 1e-9
        )
