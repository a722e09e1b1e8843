"""Report tests with hand-computed results, each covering a null, a duplicate and an edge case."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

from loadlens.archive import queries as archive
from loadlens.cluster.queries import leftover_pods, run_time_budget
from loadlens.collection.queries import (
    job_validity,
    live_row_loss,
    reconcile_live_measures,
)
from loadlens.domain import MEASURES
from loadlens.measures.queries import reply_failures
from loadlens.performance.queries import client_vs_proxy_latency, phase_summary
from loadlens.reports.queries import report_quality
from loadlens.timeseries.queries import series_health
from tests.comparing import assert_rows
from tests.recordings import (
    RUN_FOLDER,
    at,
    make_client_pod,
    make_file_copy,
    make_gauge_sample,
    job,
    live_file,
    log,
    poll,
    reply,
    make_report_log,
    results_file,
    sample,
)

RUNNING_PHASE_JSON = '"phase":"Running"'


def make_live_metrics_copy(*lines: str, sequence: str = "seq") -> dict:
    path = f"{RUN_FOLDER}/{sequence}/live_metrics_rep0.csv"
    return make_file_copy(path, "\r\n".join(["header", *lines]))


def repetitions(folder: str, gpu_util, *latencies_ms: int) -> list[dict]:
    return [
        file
        for repetition, latency_ms in enumerate(latencies_ms)
        for file in (
            results_file(repetition, 1000 * latency_ms, folder=folder),
            live_file(repetition, gpu_util, folder=folder),
        )
    ]


def make_barrier_reply(
    pod_name: str, second: float, body: str | None, job_id: int = 1
) -> dict:
    return {"job_id": job_id, "pod_name": pod_name, "ts": at(second), "body": body}


def test_timeline_panels_keep_nulls_and_duplicates_but_require_results_file(
    spark, source
):
    complete_line = "2025-03-08T23:50:00,3,2,0.5,0.25,7.5"
    copies = [
        make_live_metrics_copy(complete_line, complete_line, "soon,0,,,1,"),
        make_live_metrics_copy(complete_line, sequence="no_results"),
    ]
    path = source.add(result_files=[*copies, *copies, results_file(7)])
    panels = ("clients", "servers", "latency_ms", "gpu_percent")
    lines = [(at(0), (3, 2, 7.5, 25))] * 2 + [(None, (0, None, None, 100))]
    assert_rows(
        archive.timeline_panels(spark, path),
        "sequence line_no ts panel value",
        [
            ("seq", line_no, ts, *point)
            for line_no, (ts, values) in enumerate(lines, start=1)
            for point in zip(panels, values)
        ],
    )


def test_downsampling_buckets_by_minute_and_orders_by_time_then_line(spark, source):
    latencies = [
        ("50:30", 9),
        ("50:00", 4),
        ("50:00", 1),
        ("50:59.999", 5),
        ("50:59.999", 5),
    ]
    latencies += [("51:00", 2), ("52:00", "")]
    lines = [f"2025-03-08T23:{time},,,,,{value}" for time, value in latencies]
    path = source.add(
        result_files=[results_file(0), make_live_metrics_copy(*lines, "never,,,,,99")]
    )
    assert_rows(
        archive.thin_panel_series(spark, path),
        "panel minute_start points open_value close_value min_value max_value",
        [("latency_ms", at(0), 5, 4, 5, 1, 9), ("latency_ms", at(60), 1, 2, 2, 2, 2)],
    )


def test_autoscaling_is_compared_with_fixed_fleets_in_same_run(spark, source):
    copies = [
        *repetitions("a/run/autoscaled", 0.8, 10, 14) * 2,
        *repetitions("a/run/fixed_1server", 0.5, 5, 7),
        *repetitions("a/run/fixed_", "", 0),
        *repetitions("a/run/Fixed_2servers", 0.5, 24),
        *repetitions("a/other/fixed_1server", 0.5, 1),
    ]
    path = source.add(result_files=copies)
    columns = "sequence latency_gap_ms latency_ratio gpu_gap_points latency_t"
    assert_rows(
        archive.autoscaled_vs_fixed(spark, path),
        columns,
        [
            ("fixed_1server", 6, 2, 30, 6 / sqrt(8 / 2 + 2 / 2)),
            ("fixed_", 12, None, None, None),
        ],
    )
    custom_names_df = archive.autoscaled_vs_fixed(
        spark, path, fixed_prefix="Fixed_", autoscaled_name="fixed_1server"
    )
    assert_rows(custom_names_df, columns, [("Fixed_2servers", -18, 0.25, 0, None)])


def test_run_is_compared_with_previous_usable_run(spark, source):
    copies = [
        *repetitions("a/multiseq_1/seq", 0.5, 10) * 2,
        *repetitions("a/multiseq_2/seq", 0.9, 0),
        *repetitions("a/multiseq_3/seq", 0.25, 15),
        *repetitions("a/multiseq_4/seq", "", 12),
        *repetitions("a/renamed/seq", 0.5, 1),
        *repetitions("b/multiseq_5/seq", 0.5, 1),
    ]
    assert_rows(
        archive.run_over_run_change(spark, source.add(result_files=copies)),
        "run_name previous_run latency_change gpu_change_points",
        [
            ("multiseq_1", None, None, None),
            ("multiseq_3", "multiseq_1", 0.5, -25),
            ("multiseq_4", "multiseq_3", -0.2, None),
            ("multiseq_5", None, None, None),
        ],
    )


def test_list_run_folders_counts_usable_and_unrecognised_files(spark, source):
    copies = [
        *repetitions(f"{RUN_FOLDER}/seq", 0.5, 1) * 2,
        make_file_copy(f"{RUN_FOLDER}/other/results_rep0.csv", None),
        make_file_copy("bed/multiseq_20250230_000000/notes.txt", ""),
        results_file(0, 5, folder="bed/renamed/seq"),
        make_file_copy("bed/multiseq_9", "a file, not a folder"),
    ]
    assert_rows(
        archive.list_run_folders(spark, source.add(result_files=copies)),
        "run_name started_at sequences files usable_files stray_files is_latest",
        [
            ("multiseq_20250101_000000", datetime(2025, 1, 1), 2, 3, 2, 0, False),
            ("multiseq_20250230_000000", None, 0, 1, 0, 1, True),
            ("renamed", None, 1, 1, 1, 0, False),
        ],
    )


def test_latency_is_split_at_the_proxy(spark, source):
    path = source.add(
        client_jobs=[job(1, mode="autoscaled"), job(2, mode="autoscaled"), job(3)],
        pod_logs=[
            *[make_report_log("a", 10_000, more="Avg request latency: 4000 usec")] * 2,
            *(make_report_log("b", 20_000, job_id) for job_id in (1, 2, 3)),
        ],
        metric_responses=[
            *[reply(1, "total_latency", "6", "0.0", "+Inf", "-3")] * 2,
            reply(2, "total_latency", "9", "12"),
            reply(2, "envoy_overhead", "99"),
        ],
    )
    assert_rows(
        client_vs_proxy_latency(spark, path),
        "job_id client_ms proxy_ms server_ms proxy_values before_proxy_ms behind_proxy_ms",
        [(1, 15, 9, 4, 3, 6, 5), (2, 20, None, None, 0, None, None)],
    )


def test_phase_summary_weights_jobs_equally(spark, source):
    throughput_line = "Throughput: 50 infer/sec"
    path = source.add(
        client_jobs=[job(1), job(2, repetition=1), job(3, phase_no=1)],
        pod_logs=[
            *[make_report_log("a", 1000, more=throughput_line)] * 2,
            make_report_log("b", 3000, more=throughput_line),
            make_report_log("a", 6000, job_id=2),
            make_report_log("a", 9000, job_id=3),
        ],
        metric_responses=[
            reply(1, "gpu_util", "0.4"),
            reply(2, "gpu_util", "+Inf", job_id=2),
        ],
    )
    assert_rows(
        phase_summary(spark, path),
        "phase_no repetitions latency_ms_mean latency_ms_std throughput_mean gpu_util_percent",
        [(0, 2, 4, sqrt(8), 100, 40), (1, 1, 9, None, None, None)],
    )


def test_only_autoscaled_polls_are_dropped_for_missing_measure(spark, source):
    polls = [
        poll(1, 0),
        poll(2, 5),
        poll(3, 12.5),
        poll(4, 99, succeeded=1),
        poll(5, 0, job_id=2),
    ]
    complete_replies = [
        reply(poll_id, measure, "1") for poll_id in (1, 3) for measure in MEASURES
    ]
    path = source.add(
        client_jobs=[job(1, mode="autoscaled"), job(2)],
        job_polls=polls * 2,
        metric_responses=[
            *complete_replies,
            reply(2, "gpu_util", "0.0"),
            reply(2, "total_latency", "0"),
        ],
    )
    assert_rows(
        live_row_loss(spark, path),
        "job_id open_polls no_overhead no_gpu no_latency dropped longest_gap_s",
        [(1, 3, 1, 0, 1, 1, 12.5), (2, 1, 1, 1, 1, 0, None)],
    )


def test_polled_and_recomputed_measures_are_matched_by_window(spark, source):
    # The sample at 0 s falls in the windows ending at 5 s through 30 s.
    seconds_by_poll = {1: 4.9, 2: 5, 3: 34.9, 4: 20, 5: 35}
    values_by_poll = {1: "0.9", 2: "0.4", 3: "0.8", 4: "+Inf"}
    path = source.add(
        client_jobs=[job()],
        job_polls=[poll(*poll_args) for poll_args in seconds_by_poll.items()] * 2,
        metric_responses=[
            reply(poll_id, "gpu_util", value)
            for poll_id, value in values_by_poll.items()
        ],
        metric_samples=[
            make_gauge_sample(0, 0.5),
            make_gauge_sample(0, 0.5),
            make_gauge_sample(1, None),
        ],
    )
    assert_rows(
        reconcile_live_measures(spark, path),
        "measure matched only_live only_recomputed neither live_mean recomputed_mean max_abs_gap",
        [
            ("gpu_util", 2, 1, 1, 1, 0.6, 0.5, 0.3),
            ("envoy_overhead", 0, 0, 0, 5, None, None, None),
            ("total_latency", 0, 0, 0, 5, None, None, None),
        ],
    )


def test_reply_failures_are_deduplicated_and_counted_by_day(spark, source):
    faults = [
        {},
        {"http_status": None},
        {"http_status": 400},
        {"body": None},
        {"body": "{"},
    ]
    replies = [reply(n, "gpu_util", "1", **fault) for n, fault in enumerate(faults)]
    replies += [
        reply(8, "gpu_util", "NaN", ts=at(599.9)),
        reply(9, "gpu_util", "1", ts=at(600)),
    ]
    failures_df = reply_failures(spark, source.add(metric_responses=replies * 2))
    assert_rows(
        failures_df,
        "day replies usable no_value no_reply http_error no_body malformed_json",
        [
            (date(2025, 3, 8), 6, 1, 1, 1, 1, 1, 1),
            (date(2025, 3, 9), 1, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_report_quality_counts_logs_by_completeness(spark, source):
    def make_complete_report(p90: int) -> str:
        percentiles = (
            f"p{n} latency: {p90 if n == 90 else 5} usec" for n in (50, 90, 95, 99)
        )
        stages = "overhead", "queue", "compute input", "compute infer", "compute output"
        other_fields = (
            "Batch size: 1 Throughput: 2 infer/sec Avg request latency: 3 usec"
        )
        return " ".join(
            [*percentiles, *(f"{stage} 1 usec" for stage in stages), other_fields]
        )

    path = source.add(
        client_jobs=[job(1), job(2, n_clients=2), job(3), job(4, run_id=2)],
        pod_logs=[
            *[make_report_log("a", 1, more=make_complete_report(p90=5))] * 2,
            make_report_log("b", 1, more=make_complete_report(p90=6)),
            make_report_log("a", 1, job_id=2),
            log("b", None, job_id=2),
            make_report_log("a", 1, job_id=99),
        ],
    )
    assert_rows(
        report_quality(spark, path),
        "run_id jobs logs complete partial blank disordered jobs_short jobs_surplus",
        [(1, 3, 4, 2, 1, 1, 1, 1, 1), (2, 1, 0, 0, 0, 0, 0, 1, 0)],
    )


def test_series_health_reports_gaps_conflicts_and_resets(spark, source):
    values = [
        (0, 5.0),
        (0, 5.0),
        (29.5, 5.0),
        (29.5, 1.0),
        (40, None),
        (59.5, 2.0),
        (700, 2.0),
    ]
    rows = [
        *(sample("x_sum", *point) for point in values),
        sample("level", 0, float("nan")),
    ]
    assert_rows(
        series_health(spark, source.add(metric_samples=rows)),
        "metric raw_rows bad_rows samples conflicts last_ts max_gap_s long_gaps resets",
        [
            ("x_sum", 7, 1, 4, 1, at(700), 640.5, 2, 1),
            ("level", 1, 1, 0, 0, None, None, 0, None),
        ],
    )


def test_unfinished_step_duration_ends_at_last_observation(spark, source):
    readings = [
        (1, 0, 0, 2),
        (1, 4, 0, None),
        (1, 4, 2, 0),
        (1, 10, 2, 2),
        (1, 99, 2, 2),
    ]
    readings += [(2, 0, 3, 1), (2, 50, 3, 2)]
    path = source.add(
        client_jobs=[job(1, 10), job(2, 50, run_id=2), job(3, run_id=3)],
        job_polls=[
            poll(1, 100, succeeded=1),
            poll(2, 200, succeeded=1),
            poll(3, 3600, 2),
        ]
        * 2,
        replica_polls=[
            {
                "job_id": job_id,
                "ts": at(second),
                "wanted": wanted,
                "available": available,
            }
            for job_id, second, wanted, available in readings * 2
        ],
        barrier_replies=[
            *(
                make_barrier_reply("a", 11, ""),
                make_barrier_reply("a", 14, RUNNING_PHASE_JSON),
            ),
            *(
                make_barrier_reply("a", 60, None, job_id=2),
                make_barrier_reply("a", 660, "", job_id=2),
            ),
        ],
    )
    assert_rows(
        run_time_budget(spark, path),
        "run_id drain_s scale_s barrier_s job_s preparation_share"
        " unended_jobs unended_server_waits unreleased_pods",
        [
            (1, 4, 6, 3, 90, 0.1, 0, 0, 0),
            (2, 0, 50, 600, 3550, 50 / 3600, 1, 1, 1),
            (3, 0, 0, 0, 0, None, 1, 0, 0),
        ],
    )


def test_pod_blocked_at_barrier_causes_ragged_start_verdict(spark, source):
    path = source.add(
        client_jobs=[job(1), job(2)],
        job_polls=[poll(job_id, 700, job_id, succeeded=1) for job_id in (1, 2)],
        pod_logs=[make_report_log("a", 9, job_id) for job_id in (1, 2)],
        barrier_replies=[
            *(
                make_barrier_reply("a", 1, RUNNING_PHASE_JSON),
                make_barrier_reply("b", 0, ""),
                make_barrier_reply("b", 600, ""),
            ),
            *(
                make_barrier_reply("a", 1, RUNNING_PHASE_JSON, job_id=2),
                make_barrier_reply("gone", 0, "", job_id=2),
            ),
        ],
    )
    assert_rows(
        job_validity(spark, path),
        "job_id start_spread_s unreleased_pods verdict",
        [(1, 599, 1, "ragged_start"), (2, 0, 1, "ok")],
    )


def test_leftover_pods_excludes_pods_of_later_jobs(spark, source):
    path = source.add(
        client_jobs=[job(1, 0), job(2, 10), job(3, 20)],
        job_polls=[poll(1, 30, job_id=1), poll(2, 30, job_id=2)],
        pod_snapshots=[
            make_client_pod(1, "later", 2),
            *(make_client_pod(2, f"of-{n}", n) for n in (1, 2, 3, 99)),
        ],
    )
    assert_rows(leftover_pods(spark, path), "job_id pods lingered_s", [(2, 2, 20)])
