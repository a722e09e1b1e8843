"""Tests for latency and throughput metrics per job and configuration."""

from __future__ import annotations

from loadlens.crosscheck import get_sql
from loadlens.performance import queries
from tests.comparing import assert_rows, run_sql
from tests.recordings import job, make_report_log


def test_straggler_threshold_is_exclusive_and_uses_exact_median(spark, source):
    latencies = {1: [100, 100, 300, 301], 2: [100, 900], 3: [0, 10, 10, 15, 16, 10]}
    logs = [
        make_report_log(f"pod-{n}", latency, job_id)
        for job_id, values in latencies.items()
        for n, latency in enumerate(values)
    ]
    path = source.add(pod_logs=logs + logs[:1] * 5)
    assert_rows(
        queries.straggler_pods(spark, path),
        "job_id avg_latency_us reports median_latency_us",
        [(1, 301, 4, 200.0), (3, 16, 5, 10.0)],
    )
    assert queries.straggler_pods(spark, path, factor=1.2).count() == 4


def test_bottleneck_tie_resolves_to_earlier_stage(spark, source):
    max_long = 2**63 - 1
    stages = f"overhead 0 usec queue {max_long} usec compute input 0 usec compute infer {max_long} usec"
    logs = [
        make_report_log(name, max_long, more=f"{stages} compute output 0 usec")
        for name in "ab"
    ]
    assert_rows(
        queries.latency_breakdown(
            spark, source.add(client_jobs=[job()], pod_logs=logs)
        ),
        "reports queue_share outside_share bottleneck",
        [(2, 1.0, -1.0, "queue")],
    )


def test_fleet_sizes_are_compared_under_the_same_load(spark, source):
    trials = [(2, 100, 9_000), (2, 300, 26_000), (4, 300, 25_000), (8, 1000, 40_000)]
    path = source.add(
        client_jobs=[job(n, n_servers=trial[0]) for n, trial in enumerate(trials)],
        pod_logs=[
            make_report_log(
                "a",
                1,
                n,
                f"Throughput: {throughput} infer/sec p99 latency: {p99_us} usec",
            )
            for n, (_, throughput, p99_us) in enumerate(trials)
        ],
    )
    assert_rows(
        queries.throughput_scaling(spark, path),
        "n_servers base_servers speedup efficiency",
        [(2, 2, 1.0, 1.0), (4, 2, 1.5, 0.75), (8, 2, 5.0, 1.25)],
    )
    columns = "sizes_tested sizes_sufficient n_servers worst_p99_ms"
    assert_rows(
        queries.smallest_sufficient_fleet(spark, path), columns, [(3, 1, 4, 25.0)]
    )
    assert_rows(
        queries.smallest_sufficient_fleet(spark, path, 10),
        columns,
        [(3, 0, None, None)],
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, either):
    reports_pdf = run_sql(either, get_sql("job_reports")).to_pandas()
    latencies_by_config = dict(
        list(reports_pdf.groupby(["mode", "n_clients", "n_servers"]).avg_latency_us)
    )
    estimates = queries.approx_latency_percentiles(spark, either).collect()
    assert {row[:3]: row.reports for row in estimates} == {
        k: len(v) for k, v in latencies_by_config.items()
    }
    for row in estimates:
        values = latencies_by_config[row[:3]].to_numpy()
        for quantile, estimate in zip((0.5, 0.9, 0.95, 0.99), row[4:], strict=True):
            assert estimate in values
            assert (values < estimate).mean() - 0.005 <= quantile
            assert (values <= estimate).mean() + 0.005 >= quantile
