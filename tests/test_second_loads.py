"""Tests that incremental loads with late-arriving data produce the same tables as a full load."""

from __future__ import annotations

from pathlib import Path

import pytest

from loadlens.catalog import get_all_jobs
from loadlens.collection import queries as collection
from loadlens.sinks.output import Output
from tests.comparing import assert_rows, collect_sorted_rows
from tests.recordings import (
    at,
    make_client_pod,
    make_gauge_sample,
    job,
    poll,
    reply,
    make_report_log,
    sample,
    servers,
    make_proxy_counter_samples,
)

CUMULATIVE_JOBS = (
    "collect_client_results",
    "resume_collection",
    "collect_live_metrics",
)


def list_visible_files(output_dir: Path) -> set[Path]:
    return set(output_dir.glob("[!_]*/**/*.parquet"))


def read_stored_rows(spark, output_dir: Path) -> dict[str, list[tuple]]:
    table_dirs = {*output_dir.glob("[!_]*"), *output_dir.glob("rejected/*")} - {
        output_dir / "rejected"
    }
    table_names = (str(table_dir.relative_to(output_dir)) for table_dir in table_dirs)
    tables = {name: Output(spark, str(output_dir)).read(name) for name in table_names}
    # Compare rejected samples by their full-row digest, since maps and NaN are not comparable.
    return {
        name: collect_sorted_rows(
            df.drop("labels", "value") if "row_digest" in df.columns else df
        )
        for name, df in tables.items()
    }


def test_late_arriving_data_updates_collected_rows(spark, source, output):
    source.add(
        client_jobs=[job()], job_polls=[poll(1, 0), poll(2, 5), poll(3, 9, succeeded=1)]
    )
    for batch in (
        {
            "pod_logs": [make_report_log("a", 1)],
            "metric_responses": [reply(1, "gpu_util", "0.2")],
        },
        {
            "pod_logs": [make_report_log("b", 1)],
            "metric_responses": [reply(2, "gpu_util", "0.8")],
            "pod_snapshots": [make_client_pod(2, "a"), *servers(2, 2)],
        },
    ):
        results_df = collection.collect_client_results(
            spark, source.add(**batch), output.root.path
        )
        live_df = collection.collect_live_metrics(spark, source.path, output.root.path)
    assert_rows(results_df, "pod_name gpu_util_avg", [("a", 0.5), ("b", 0.5)])
    assert_rows(
        live_df, "running_clients running_servers gpu_util", [(0, 0, 0.2), (1, 2, 0.8)]
    )
