"""Tests for physical plan properties that only matter at scale."""

from __future__ import annotations

import re

import pytest

from loadlens.catalog import get_all_jobs


@pytest.fixture
def plan_of(spark, recorded):
    """Provide a function that runs a job with auto-broadcast disabled and returns its final plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def get_final_plan(name: str, **options: str) -> str:
        result_df = get_all_jobs()[name](session, recorded, **options)
        result_df.collect()
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )

    return get_final_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("series_health", 3),
        ("poll_measures", 1),
        ("extract_client_report", 1),
        ("audit_result_files", 1),
    ],
)
def test_plan_has_expected_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("late_sample_audit", "received_at"),
        ("barrier_release", "body"),
        ("straggler_pods", "log_text"),
        ("throughput_scaling", "log_text"),
        ("best_tradeoffs", "content"),
        ("run_over_run_change", "content"),
        ("legacy_sequence_summary", "content"),
        ("autoscaled_vs_fixed", "content"),
        ("panel_bounds", "content"),
    ],
)
def test_large_column_is_scanned_at_most_once(plan_of, name, column):
    assert len(re.findall(rf"ReadSchema: struct<.*\b{column}:", plan_of(name))) <= 1


def test_unused_metrics_are_not_extracted(plan_of):
    plan = plan_of("approx_latency_percentiles")
    assert "Avg latency" in plan and "Throughput" not in plan


def test_samples_join_jobs_on_namespace_and_time_bucket(plan_of):
    plan = plan_of("server_load_balance")
    assert re.search(r"Join.* \[namespace#\d+, cell_s#\d+L, cell#\d+L\]", plan)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
