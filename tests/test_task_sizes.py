"""Tests that sliding-window task counts scale with row count, regardless of shuffle settings."""

from __future__ import annotations

import re

import pytest

from loadlens.cluster.pods import extract_pod_roles
from loadlens.collection.live import recompute_live_rows
from loadlens.collection.queries import reconcile_live_measures
from loadlens.crosscheck import get_sql
from loadlens.execution import estimate_partitions
from loadlens.sources.tables import read_tables
from tests.comparing import assert_rows
from tests.recordings import make_gauge_sample, job, poll, make_proxy_counter_samples


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with two shuffle partitions and a target of 100 rows per task."""
    monkeypatch.setattr("loadlens.execution._USUAL_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def busy(source) -> str:
    """Return the path of a source with one job, 2,000 counter rows and 1,000 gauge rows."""
    scrapes = [(10 * n, f"pod-{pod}") for n in range(10) for pod in range(100)]
    rows = [
        row
        for n, pod in scrapes
        for row in make_proxy_counter_samples("down", n, 2 * n, n, pod=pod)
    ]
    rows += [make_gauge_sample(n, 0.5, pod=pod) for n, pod in scrapes]
    return source.add(metric_samples=rows, client_jobs=[job()], job_polls=[poll(1, 50)])


def test_rows_per_task_are_bounded_for_any_input_size(spark):
    sizes = [0, *(10**power for power in range(12))]
    assert all(size / estimate_partitions(spark, size) <= 2_000_000 for size in sizes)


def get_block_shuffle_task_counts(df) -> list[int]:
    """Return the sorted task counts of the shuffles that partition by block and series."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sorted(
        map(int, re.findall(r"hashpartitioning\(block#.*label_set#.*, (\d+)\)", plan))
    )


def test_live_row_tasks_scale_with_gauge_and_counter_rows(session, busy):
    table_names = "client_jobs", "job_polls", "pod_snapshots", "metric_samples"
    jobs_df, polls_df, snapshots_df, samples_df = read_tables(
        session, busy, *table_names
    )
    assert get_block_shuffle_task_counts(
        recompute_live_rows(
            jobs_df, polls_df, extract_pod_roles(snapshots_df), samples_df
        )
    ) == [10, 20]


def test_reconciliation_tasks_scale_with_gauge_and_counter_rows(session, busy):
    assert get_block_shuffle_task_counts(reconcile_live_measures(session, busy)) == [
        10,
        20,
    ]


def get_namespace_shuffle_task_counts(df) -> set[int]:
    """Return the distinct task counts of the shuffles whose keys include the namespace."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(map(int, re.findall(r"hashpartitioning\(.*namespace#.*, (\d+)\)", plan)))


def test_poll_window_join_uses_sample_partition_counts(session, busy):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_namespace_shuffle_task_counts(
        reconcile_live_measures(session, busy)
    ) == {10, 20}


def test_join_tasks_scale_with_poll_count_when_samples_are_few(session, source):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    polls = [poll(n, 5 * n) for n in range(3000)]
    path = source.add(
        metric_samples=[make_gauge_sample(0, 0.5)], client_jobs=[job()], job_polls=polls
    )
    reconciled_df = reconcile_live_measures(session, path)
    plan = reconciled_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(
        r"hashpartitioning\(namespace#.*, (\d+)\).*\n.*job_id#", plan
    ) == ["30"]
    assert_rows(
        reconciled_df,
        "measure only_recomputed neither",
        [
            ("envoy_overhead", 0, 3000),
            ("gpu_util", 6, 2994),
            ("total_latency", 0, 3000),
        ],
    )
