"""Tests for metrics computed from scraped samples, and for their storage."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loadlens.crosscheck import get_sql, prepend_dependencies
from loadlens.timeseries import queries, sketches
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.recordings import at, make_gauge_sample, sample, make_proxy_counter_samples


def filter_by_window_end(df, second):
    return df.filter(col("window_end").cast("string") == str(at(second)))


def test_rows_with_same_arrival_time_are_not_out_of_order(spark, source):
    arrivals = [(100, 101), (60, 101), (70, 102), (69, 9000)]
    rows = [
        sample("m", event_s, None, delay=arrival_s - event_s)
        for event_s, arrival_s in arrivals
    ]
    assert_rows(
        queries.late_sample_audit(spark, source.add(metric_samples=rows)),
        "day raw_rows late_rows out_of_order far_behind",
        [(date(2025, 3, 8), 3, 2, 1, 0), (date(2025, 3, 9), 1, 1, 1, 1)],
    )


def generate_gauge_samples(spark, count):
    """Generate gauge samples over two days, with one series per row and three series per pod."""
    row_id = col("id")
    return spark.range(count).select(
        lit("bed").alias("namespace"),
        lit("nv_gpu_utilization").alias("metric"),
        expr("map('gpu', string(id % 3), 'pod', string(id div 3))").alias("labels"),
        expr(
            f"TIMESTAMP_NTZ '2025-03-03' + INTERVAL 1 DAY * (2 * id div {count})"
        ).alias("ts"),
        F.pow(row_id / count, 3).alias("value"),
    )


def test_sketch_percentile_rank_error_is_within_one_percent(spark):
    daily_sketches_df = sketches.build_daily_utilisation_sketches(
        generate_gauge_samples(spark, 120_000)
    )
    _, samples, days, *estimates = sketches.estimate_utilisation_percentiles(
        daily_sketches_df
    ).first()
    assert (samples, days) == (120_000, 2)
    assert np.cbrt(estimates) == pytest.approx([0.1, 0.5, 0.9], abs=0.01)


def test_cardinality_estimate_is_within_tolerance_and_ignores_duplicates(spark):
    samples_df = generate_gauge_samples(spark, 120_000)
    estimates = collect_sorted_rows(
        sketches.estimate_daily_cardinality(samples_df), "series", "pods"
    )
    assert estimates == [pytest.approx((60_000, 20_000), rel=0.05)] * 2
    estimates_with_duplicates_df = sketches.estimate_daily_cardinality(
        samples_df.union(samples_df).repartition(5)
    )
    assert (
        collect_sorted_rows(estimates_with_duplicates_df, "series", "pods") == estimates
    )


def test_small_cardinalities_are_exact(spark, untidy):
    exact_sql = """
        SELECT metric, ts::DATE AS day, count(*) AS raw_rows,
            count(DISTINCT (namespace, label_set)) AS series,
            count(DISTINCT (namespace, pod)) FILTER (pod IS NOT NULL) AS pods
        FROM labelled_rows GROUP BY ALL
    """
    assert_matches_sql(
        queries.approx_series_cardinality(spark, untidy),
        untidy,
        prepend_dependencies(exact_sql),
    )
