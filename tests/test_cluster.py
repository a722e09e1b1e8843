"""Tests for job status, pod counts, wait times and server costs."""

from __future__ import annotations

from loadlens.cluster import queries
from tests.comparing import assert_rows
from tests.recordings import (
    at,
    make_client_pod,
    job,
    phase,
    make_plan,
    pod,
    poll,
    make_run,
    servers,
)


def test_first_terminal_poll_determines_job_status(spark, source):
    path = source.add(
        client_jobs=[job(job_id, n_clients=2) for job_id in (1, 2, 3, 4)],
        job_polls=[
            *[poll(1, 5.5, 1, succeeded=2, failed=2)] * 2,
            poll(2, 9, 1, failed=5),
            poll(4, 5, 2, succeeded=2),
            poll(3, 5, 2, failed=3),
            poll(5, 5, 3, succeeded=3),
            poll(6, 9, 3, succeeded=1, failed=1),
            poll(7, 5, 99, succeeded=2),
        ],
    )
    assert_rows(
        queries.job_completion(spark, path),
        "job_id status succeeded failed duration_s polls",
        [
            (1, "succeeded", 2, 2, 5.5, 2),
            (2, "failed", 0, 3, 5.0, 2),
            (3, "incomplete", 1, 1, None, 2),
            (4, "unpolled", 0, 0, None, 0),
        ],
    )


def test_counts_only_running_pods_of_polled_job_as_clients(spark, source):
    path = source.add(
        client_jobs=[job(1)],
        job_polls=[poll(1, 5), poll(2, 5, job_id=99)],
        pod_snapshots=[
            *[make_client_pod(1, "own")] * 2,
            make_client_pod(1, "waiting", phase="Pending"),
            make_client_pod(1, "leftover", job_id=0),
            *servers(1, 2),
            *servers(2, 1),
            make_client_pod(3, "own"),
        ],
    )
    assert_rows(
        queries.running_counts(spark, path),
        "poll_id job_id pods running_clients running_servers",
        [(1, 1, 6, 1, 2), (2, 99, 2, None, 1), (3, None, 1, None, 0)],
    )
    assert_rows(
        queries.leftover_pods(spark, path),
        "pods running_pods lingered_s",
        [(1, 1, 5.0)],
    )


def test_pod_lifecycle_spans_multiple_hours(spark, source):
    phases = {0: "Pending", 700.5: "Running", 9000: None, 9001: "Unknown"}
    snapshots = [
        pod(n, "p", phase=phases[second], second=second)
        for n, second in enumerate(phases)
    ]
    assert_rows(
        queries.pod_lifecycle(spark, source.add(pod_snapshots=snapshots * 2)),
        "sightings last_seen startup_s last_phase phase_changes",
        [(4, at(9001), 700.5, "Unknown", 2)],
    )


def test_barrier_releases_client_once_it_sees_all_peers_running(spark, source):
    # Synthetic pod list responses, deliberately truncated.
    one_running = '{"phase":"Running","phase":\n"Running"'
    two_running = '{"phase":"Running","phase" :\t"Running"'
    replies = [
        ("a", 0, one_running),
        ("a", 2, two_running),
        ("b", 3.5, two_running),
        ("c", 0, None),
    ]
    path = source.add(
        client_jobs=[job(n_clients=2)],
        barrier_replies=[
            {"job_id": 1, "pod_name": name, "ts": at(second), "body": body}
            for name, second, body in replies
        ],
    )
    assert_rows(
        queries.barrier_release(spark, path),
        "pod_name replies max_running wait_s lag_s",
        [("a", 2, 2, 2.0, 0.0), ("b", 1, 2, 0.0, 1.5), ("c", 1, 0, None, None)],
    )


def test_drain_waits_for_zero_replicas_and_scale_waits_for_target(spark, source):
    readings = [
        (0, 0, 2),
        (5, 0, None),
        (6, 2, 1),
        (11.5, 2, 3),
        (16, 2, 0),
        (20, 9, 8),
    ]
    path = source.add(
        replica_polls=[
            {"job_id": 1, "ts": at(second), "wanted": desired, "available": available}
            for second, desired, available in readings
        ]
    )
    assert_rows(
        queries.replica_readiness(spark, path),
        "wanted step readings wait_s",
        [(0, "drain", 2, 5.0), (2, "scale", 3, 5.5), (9, "scale", 1, None)],
    )


def test_derives_autoscale_reaction_and_gpu_cost_from_server_counts(spark, source):
    path = source.add(
        load_runs=[make_run()],
        run_plans=[make_plan(phase("autoscaled"))],
        client_jobs=[job(mode="autoscaled", n_clients=2)],
        job_polls=[
            poll(1, 10),
            poll(2, 20),
            poll(3, 1000),
            poll(4, 1005),
            poll(5, 1007, 1, 2),
        ],
        pod_snapshots=[*servers(1, 1), *servers(3, 3), *servers(4, 2)],
    )
    assert_rows(
        queries.autoscale_reaction(spark, path),
        "first_servers peak_servers last_servers ups downs first_up_s peak_s",
        [(1, 3, 2, 1, 1, 1000.0, 1000.0)],
    )
    assert_rows(
        queries.gpu_time_cost(spark, path),
        "gpu_seconds requests gpu_seconds_per_1000",
        [(1 * 10 + 3 * 5 + 2 * 2, 10_000, 2.9)],
    )


def test_overlaps_exclude_adjacent_and_same_run_jobs(spark, source):
    intervals = {
        1: (1, 0, 100),
        2: (1, 10, 20),
        3: (2, 100, 200),
        4: (3, 99.5, 100),
        5: (4, 50, 50),
    }
    path = source.add(
        client_jobs=[
            job(n, start, run_id=run_id) for n, (run_id, start, _) in intervals.items()
        ],
        job_polls=[poll(n, end, n) for n, (_, _, end) in intervals.items()],
    )
    overlaps_df = queries.overlapping_jobs(spark, path)
    assert_rows(overlaps_df, "job_id other_job_id overlap_s", [(1, 4, 0.5)])
