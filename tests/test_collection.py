"""Tests for the collection jobs: stored results, rejected records and rerun behaviour."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from loadlens.archive.queries import scan_live_rows, scan_result_rows
from loadlens.collection import queries
from loadlens.collection.tables import RESULT_TABLE, read_run
from loadlens.crosscheck import prepend_dependencies
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.recordings import (
    at,
    make_client_pod,
    make_gauge_sample,
    job,
    log,
    phase,
    make_plan,
    poll,
    reply,
    make_report_log,
    make_run,
    servers,
    make_proxy_counter_samples,
)

DISTANT_RUN_ID = 250_000


@pytest.fixture
def recording(source):
    """Add two repetitions of a valid phase, plus invalid, unfinished, unplanned and unknown jobs."""
    source.add(
        load_runs=[make_run(repetitions=2)],
        run_plans=[make_plan(phase(), phase("typo"))],
        client_jobs=[
            job(1),
            job(2, repetition=1),
            job(3, phase_no=1),
            job(4, repetition=1, phase_no=1, mode="autoscaled"),
            job(5, run_id=DISTANT_RUN_ID),
        ],
        job_polls=[
            *(poll(n, 5, n) for n in (1, 2, 3, 4, 99)),
            *(poll(10 + n, 10, n, succeeded=1) for n in (1, 2, 3, 5)),
        ],
        pod_snapshots=[make_client_pod(1, "a")],
        metric_responses=[
            reply(1, "gpu_util", "0.2"),
            reply(2, "gpu_util", "0.4", job_id=2),
            reply(3, "gpu_util", job_id=3, http_status=503),
            reply(4, "gpu_util", "0.9", job_id=4),
        ],
        pod_logs=[
            *(make_report_log("a", 1000 * n, n) for n in (1, 2, 3, 4, 5, 99)),
            log("failed", ""),
        ],
    )
    return source


def list_parquet_files(output, table) -> set[Path]:
    return set(Path(output.root.path, table).rglob("*.parquet"))


def test_run_to_summary_summarises_valid_phases_and_is_idempotent(
    spark, recording, output
):
    for _ in range(2):
        assert_rows(
            queries.run_to_summary(spark, recording.path, output.root.path),
            "repetitions avg_latency_ms_mean gpu_util_percent_mean",
            [(2, 1.5, 30.0)],
        )
        assert_rows(output.read("planned_results"), "job_id", [(1,), (1,), (2,)])
        live_df = output.read("planned_live_metrics")
        assert_rows(live_df, "poll_id running_clients", [(1, 1), (2, 0)])
        assert_rows(output.read("rejected/phases"), "mode", [("typo",)])
        assert_rows(
            output.read("rejected/client_jobs"),
            "job_id reason",
            [(3, "bad_mode"), (4, "bad_mode"), (5, "not_planned")],
        )


def test_client_results_are_appended_once(spark, recording, output):
    initial_rows = collect_sorted_rows(
        queries.collect_client_results(spark, recording.path, output.root.path)
    )
    assert [row[:2] for row in initial_rows] == [
        (1, "a"),
        (1, "failed"),
        (2, "a"),
        (3, "a"),
        (5, "a"),
    ]
    assert (
        collect_sorted_rows(
            queries.collect_client_results(spark, recording.path, output.root.path)
        )
        == initial_rows
    )
    assert_rows(
        output.read("rejected/pod_logs"),
        "job_id reason",
        [(4, "unfinished_job"), (99, "unknown_job")],
    )
    assert_rows(
        output.read("rejected/metric_responses"), "poll_id reason", [(3, "http_error")]
    )
    assert_rows(
        read_run(output, RESULT_TABLE, 1, "seq", 1), "job_id gpu_util_avg", [(2, 0.4)]
    )
    assert_rows(read_run(output, RESULT_TABLE, DISTANT_RUN_ID), "job_id", [(5,)])


def test_live_metrics_are_appended_once_and_filtered_when_autoscaled(
    spark, recording, output
):
    for _ in range(2):
        live_df = queries.collect_live_metrics(spark, recording.path, output.root.path)
        assert_rows(live_df, "poll_id gpu_util", [(1, 0.2), (2, 0.4), (3, None)])
    assert_rows(
        output.read("rejected/job_polls"), "poll_id reason", [(99, "unknown_job")]
    )


def test_resume_backfills_partially_written_table(spark, recording, output):
    columns = "run_id repetition kept_rows added_rows"
    initial_df = queries.resume_collection(spark, recording.path, output.root.path)
    assert_rows(
        initial_df, columns, [(1, 0, 0, 3), (1, 1, 0, 1), (DISTANT_RUN_ID, 0, 0, 1)]
    )

    for file in list_parquet_files(output, f"{RESULT_TABLE}/run_block=2"):
        file.unlink()
    files_before_resume = list_parquet_files(output, RESULT_TABLE)
    recording.add(job_polls=[poll(14, 10, 4, failed=1)])
    resumed_df = queries.resume_collection(spark, recording.path, output.root.path)
    assert_rows(
        resumed_df, columns, [(1, 0, 3, 0), (1, 1, 1, 1), (DISTANT_RUN_ID, 0, 0, 1)]
    )
    files_after_resume = list_parquet_files(output, RESULT_TABLE)
    assert files_before_resume < files_after_resume

    rerun_df = queries.resume_collection(spark, recording.path, output.root.path)
    assert_rows(
        rerun_df, columns, [(1, 0, 3, 0), (1, 1, 2, 0), (DISTANT_RUN_ID, 0, 1, 0)]
    )
    assert list_parquet_files(output, RESULT_TABLE) == files_after_resume


def test_exported_folders_round_trip_collected_data(spark, recorded, output):
    queries.export_run_folders(spark, recorded, output.root.path)
    results_dir = (output.root / "results").path
    result_columns = "sequence, repetition, pod_name, throughput_ips, p99_latency_us, gpu_util_std, mode"
    assert_matches_sql(
        scan_result_rows(spark, results_dir).select(*result_columns.split(", ")),
        recorded,
        prepend_dependencies(f"SELECT {result_columns} FROM collect_client_results"),
    )
    live_columns = (
        "sequence, repetition, ts, running_clients, running_servers, gpu_util"
    )
    assert_matches_sql(
        scan_live_rows(spark, results_dir).select(*live_columns.split(", ")),
        recorded,
        prepend_dependencies(f"SELECT {live_columns} FROM collect_live_metrics"),
    )


def test_export_sorts_rows_overwrites_files_and_prevents_path_traversal(
    spark, source, output
):
    sequence_names = ["../../out", "..", "", "ü" * 200, "%..", "plain name"]
    source.add(
        load_runs=[make_run(namespace="/etc")],
        client_jobs=[job(n, sequence=name) for n, name in enumerate(sequence_names)],
        job_polls=[poll(1, 0, 5, succeeded=1)],
        pod_logs=[make_report_log('b,\n"', 2, 5), make_report_log("a", 1, 5)],
    )
    for _ in range(2):
        manifest = queries.export_run_folders(
            spark, source.path, output.root.path
        ).collect()
    assert sorted(row.data_rows for row in manifest) == [0] * 11 + [2]
    assert "/etc/multiseq_20250308_235000_1/../results_rep0.csv" in {
        row.path for row in manifest
    }

    results_dir = Path(output.root.path, "results")
    assert len(list(results_dir.glob("*/*/*/*"))) == 12
    (csv_path,) = results_dir.glob("*/*/plain name/results_rep0.csv")
    with csv_path.open(newline="") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert [(row["pod_name"], row["queue_us"], row["repetition"]) for row in rows] == [
        ("a", "", "0"),
        ('b,\n"', "", "0"),
    ]


def test_job_validity_reports_first_failed_check(spark, source):
    start_times = {1: 0, 2: 100, 3: 200, 4: 300, 5: 400, 6: 410}
    barrier_releases = [(5, "a", 401), (5, "b", 406.5), (6, "a", 411), (6, "b", 416)]
    path = source.add(
        client_jobs=[
            *(job(n, start, run_id=n) for n, start in start_times.items()),
            job(7, 305),
        ],
        job_polls=[
            *(
                poll(n, start + 10, n, succeeded=1)
                for n, start in start_times.items()
                if n != 1
            ),
            poll(7, 320, 7, failed=1),
        ],
        pod_logs=[
            log("a", "no report", 2),
            *(make_report_log("a", 9, n) for n in range(3, 8)),
        ],
        pod_snapshots=[*servers(2, 0), *servers(3, 2), *servers(6, 1)],
        barrier_replies=[
            {
                "job_id": n,
                "pod_name": name,
                "ts": at(second),
                "body": '"phase":"Running"',
            }
            for n, name, second in barrier_releases
        ],
    )
    assert_rows(
        queries.job_validity(spark, path),
        "job_id rival_jobs verdict",
        [
            (1, 0, "not_succeeded"),
            (2, 0, "missing_reports"),
            (3, 0, "wrong_fleet"),
            (4, 1, "shared_test_bed"),
            (5, 0, "ragged_start"),
            (6, 0, "ok"),
            (7, 1, "not_succeeded"),
        ],
    )


def test_warm_up_ends_one_window_after_job_start(spark, source):
    utilisations = {29.5: "0.2", 30: "0.8", 35: "0.0", 40: "+Inf"}
    path = source.add(
        client_jobs=[job()],
        job_polls=[poll(n, second) for n, second in enumerate(utilisations)],
        metric_responses=[
            *(
                reply(n, "gpu_util", text)
                for n, text in enumerate(utilisations.values())
            ),
            reply(0, "total_latency", "7"),
        ],
    )
    assert_rows(
        queries.warm_up_bias(spark, path),
        "measure samples settled_samples bias",
        [("gpu_util", 2, 1, -0.3), ("total_latency", 1, 0, None)],
    )
