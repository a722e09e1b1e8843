"""Generate a small random dataset covering a wide range of data quality problems.

All data is synthetic and includes corrupted text, ties, gaps, orphan records, hot keys and
duplicates. Rows that share a key are still exact duplicates, as in real recordings.
"""

from __future__ import annotations

import math
from random import Random

from tests import recordings as r

NAMESPACES = ("bed", "bed", "Bed", "_b/e d")
SEQUENCES = (
    "autoscaled",
    "fixed_1server",
    "fixed_10servers",
    "fixed_x_fixed_7",
    "größe",
    "..",
)
MODES = ("autoscaled", "autoscaled", "bare", "bare", "Bare")
MEASURES = ("envoy_overhead", "gpu_util", "total_latency", "GPU_util")
POD_PHASES = ("Running", "Running", "Running", "Pending", "running", "Failed", None)
VALUE_TEXTS = (
    "1.5",
    "0.25",
    "7",
    "-2",
    "1e-3",
    "0",
    "0.0",
    "-0",
    "NaN",
    "n/a",
    "",
    " 1",
    "Inf",
)
CSV_FIELD_VALUES = (
    "12",
    "12.",
    "120.0",
    "1e2",
    ".5",
    "-0.5",
    "1e-05",
    "",
    "inf",
    "nan",
    " 3",
    "1d",
    "3e10",
)
SCRAPE_GAPS = (0.25, 5, 5, 5, 10, 15, 25, 30, 30.5)
LOG_LINES = (
    "Batch size: {n}",
    "Throughput:\r\n {n}.5 infer/sec",
    "Avg latency: {n} usec (spread {n}. usec)",
    "p50 latency: {n} usec\np90 latency: 500 usec\np95 latency:\x0b700 usec"
    "\np99 latency: {n}0 usec",
    "Avg request latency: {n} usec (overhead 1 usec + queue {n} usec + compute input 9 usec"
    " + compute infer 400 usec + compute output 2 usec)",
)
LOG_NOISE = (
    "Throughput: 1.2.3 infer/sec",
    "Avg latency: 99999999999999999999 usec",
    "Avg latency: ٣ usec",
    "WARN: dequeue 17 usec",
    "ERROR: ",
    "ERROR: port 8001\rrefused   code 14",
    " ERROR: indented",
    "waiting for 3 peers",
)


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {
        **_generate_plan_tables(rng),
        "metric_samples": _generate_samples(rng),
        "result_files": _files(rng),
        "sequence_labels": [{"sequence": "autoscaled", "label": None, "dx": 1}],
    }
    tables_to_duplicate = _generate_job_records(rng, tables["client_jobs"])
    tables_to_duplicate.update(
        {name: tables[name] for name in ("metric_samples", "result_files")}
    )
    for name, rows in tables_to_duplicate.items():
        tables[name] = [
            *rows,
            *rng.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 2),
        ]
        rng.shuffle(tables[name])
    return tables


def _generate_plan_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    runs, plans, jobs = [], [], []
    for run_id in range(-1, 6):
        namespace = choice(NAMESPACES)
        schedule = {
            "repetitions": choice((None, 2, 2, 3, 0)),
            "start_rep": choice((None, None, 1)),
        }
        if run_id != 5:
            runs.append(
                r.make_run(
                    run_id, namespace=namespace, started_at=r.at(8000.9), **schedule
                )
            )
        for sequence in rng.sample(SEQUENCES, 3):
            phases = [
                r.phase(
                    choice((*MODES, None)),
                    choice((1, 4)),
                    choice((1, 2)),
                    request_count=count,
                )
                for count in rng.choices((None, 0, 70), k=choice((0, 2, 3)))
            ]
            sequence_key = {"run_id": run_id, "sequence": sequence}
            phases += choice(([], [None]))
            plans.append(
                r.make_plan(*phases, sequence_no=choice((0, 2000)), **sequence_key)
            )
            for repetition, phase_no in rng.sample([(0, 0), (0, 1), (1, 0), (1, 1)], 3):
                settings = r.phase(
                    choice(MODES), choice((0, 1, 2, 4, 4)), choice((0, 1, 2, 3))
                )
                job_fields = {
                    "repetition": repetition,
                    "phase_no": phase_no,
                    "namespace": namespace,
                }
                created_s = 50 * rng.randrange(180)
                jobs.append(
                    r.job(
                        len(jobs), created_s, **sequence_key, **job_fields, **settings
                    )
                )
    return {"load_runs": runs, "run_plans": plans, "client_jobs": jobs}


def _generate_job_records(rng: Random, jobs: list[dict]) -> dict[str, list[dict]]:
    choice = rng.choice
    polls = []
    pods = []
    replies = []
    logs = []
    barrier_replies = []
    replica_polls = []
    for job in [*jobs, r.job(999)]:
        job_id, second = job["job_id"], (job["created_at"] - r.START).total_seconds()
        for _ in range(200 if job_id == 3 else choice((0, 3, 8, 12))):
            second += choice((0, 5, 5.25, 15, 30, 700))
            poll_id = len(polls) * 7919 % 100_003 - 500
            counts = choice((None,) * 8 + (job["n_clients"], 9)), choice(
                (None,) * 12 + (1, 9)
            )
            polls.append(r.poll(poll_id, second, job_id, *counts))
            pods += _generate_pod_listing(
                rng, choice((poll_id,) * 9 + (poll_id + 10**12,)), job_id, second
            )
            reply_measures = (measure for measure in MEASURES if rng.random() < 0.9)
            replies += [
                _generate_reply(rng, poll_id, job_id, measure)
                for measure in reply_measures
            ]
        for n in range(choice((0, 1, 4, 7))):
            logs.append(r.log(f'pod, "{n}"', _generate_log_text(rng), job_id, second))
            for attempt in range(choice((1, 3))):
                phase_fragments = (
                    '"phase":"Running"',
                    '"phase" :\t"Running"',
                    '"phase":\n"Running"',
                )
                body = choice(
                    (None, *["{" + ",".join(rng.choices(phase_fragments, k=4))] * 4)
                )
                reply_key = {
                    "job_id": job_id,
                    "pod_name": f"pod-{n}",
                    "ts": r.at(2.5 * attempt + n),
                }
                barrier_replies.append({**reply_key, "body": body})
            replica_counts = {
                "wanted": choice((0, 2)),
                "available": choice((None, 1, 3)),
            }
            replica_polls.append(
                {"job_id": job_id, "ts": r.at(5.5 * n), **replica_counts}
            )
    return {
        "job_polls": polls,
        "pod_snapshots": pods,
        "metric_responses": replies,
        "pod_logs": logs,
        "barrier_replies": barrier_replies,
        "replica_polls": replica_polls,
    }


def _generate_pod_listing(
    rng: Random, poll_id: int, job_id: int, second: float
) -> list[dict]:
    dual_role_labels = {
        "job-name": f"job-{job_id}",
        "app.kubernetes.io/component": "triton",
    }
    pods = [
        *r.servers(poll_id, rng.randrange(4)),
        *(r.make_client_pod(poll_id, f"client-{n}", job_id - n // 2) for n in range(3)),
        r.pod(poll_id, "odd", rng.choice((None, {"job-name": None}, dual_role_labels))),
    ]
    snapshots = [
        {**pod, "ts": r.at(second), "phase": rng.choice(POD_PHASES)} for pod in pods
    ]
    return snapshots if rng.random() < 0.9 else []


def _generate_reply(rng: Random, poll_id: int, job_id: int, measure: str) -> dict:
    values = rng.choices((*VALUE_TEXTS * 6, "+Inf", "-Inf"), k=rng.randrange(6))
    valid_body = r.vector(*values)
    malformed_entries = (
        '"result": [7, null, {"value": "x"}, {"metric": 5, "value": [1, "4"]}, {}'
    )
    malformed_bodies = (
        *(
            None,
            "",
            "[]",
            "7",
            valid_body[:-2],
            valid_body + "}",
            valid_body + " x",
            valid_body.replace('"', "'"),
        ),
        *(
            '{"data": []}',
            '{"data": {"result": {}}}',
            '{"data": {' + malformed_entries + "]}}",
        ),
    )
    body = valid_body if rng.random() < 0.85 else rng.choice(malformed_bodies)
    status = rng.choice((200,) * 12 + (399, 400, None))
    return r.reply(poll_id, measure, job_id=job_id, body=body, http_status=status)


def _generate_log_text(rng: Random) -> str | None:
    lines = [
        line.format(n=rng.choice((0, 100, 100, 151, 900, 30_000))) for line in LOG_LINES
    ]
    lines = rng.sample(lines, rng.choice((0, 4, 5, 5))) + rng.sample(LOG_NOISE, 2)
    rng.shuffle(lines)
    return rng.choice(("\n", "\r\n")).join(lines) if rng.random() < 0.95 else None


def _generate_samples(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for namespace, num_scrapes in (("bed", 500), ("Bed", 80)):
        second = 7000.0
        latency_sum = 0.0
        request_count = 0.0
        for _ in range(num_scrapes):
            second += choice(SCRAPE_GAPS) if rng.random() < 0.99 else 1500
            new_requests = choice((0, 0, 1, 4))
            latency_sum, request_count = choice(
                [(latency_sum + 2.5 * new_requests, request_count + new_requests)] * 20
                + [(-1.0, 1.0)]
            )
            scrape = [
                *r.make_proxy_counter_samples(
                    "down", second, latency_sum, request_count
                ),
                *r.make_proxy_counter_samples(
                    "down",
                    second,
                    2 * latency_sum,
                    request_count,
                    pod=choice(("", None)),
                ),
                *r.make_proxy_counter_samples(
                    "down", second, latency_sum, request_count, release="Serving"
                ),
                *r.make_proxy_counter_samples(
                    "up",
                    second,
                    latency_sum / 4,
                    request_count,
                    **{"a": "1", "a-b": "x,pod=y"},
                ),
                *r.make_proxy_counter_samples(
                    "up", second, 2 * latency_sum, request_count, pod=None
                ),
                r.make_gauge_sample(
                    second, choice((0.0,) * 12 + (0.5,)), gpu="0", pod="a"
                ),
                r.make_gauge_sample(second, choice((0.0, 0.25)), gpu="0", pod="b"),
                r.make_gauge_sample(second, 0.0),
                r.sample("never_sum", second, None),
            ]
            for row in scrape:
                for _ in range(choice((0, *[1] * 15, 2))):
                    value = choice(
                        [row["value"]] * 40 + [None, math.nan, math.inf, 3.0]
                    )
                    received_at = r.at(
                        second + choice((0, 1, 1, 1, 1, 1, 1, 30, 30.5, 4000, -1))
                    )
                    labels = rng.sample(list(row["labels"].items()), len(row["labels"]))
                    overrides = {
                        "value": value,
                        "received_at": received_at,
                        "labels": labels,
                    }
                    rows.append({**row, **overrides, "namespace": namespace})
    return rows


def _files(rng: Random) -> list[dict]:
    copies = [
        r.make_file_copy(path, "x")
        for path in ("Bed/multiseq_9/notes", "bed/multiseq_9", "/a/b/c")
    ]
    runs = (
        "multiseq_20250101_0",
        "multiseq_20250101_1",
        "multiseq_20250203_0",
        "study",
    )
    folders = [
        f"{namespace}/{run}/{seq}"
        for namespace in ("bed", "Bed")
        for run in runs
        for seq in SEQUENCES
    ]
    for folder in rng.sample(folders, 40):
        for repetition in rng.sample(("0", "2", "9", "10", "10001", "01"), 4):
            for stem, num_columns in (("results_rep", 22), ("live_metrics_rep", 6)):
                for second in rng.sample(range(100), rng.choice((0, 1, 1, 1, 1, 2, 3))):
                    content = _generate_file_text(rng, num_columns)
                    copies.append(
                        r.make_file_copy(
                            f"{folder}/{stem}{repetition}.csv", content, second
                        )
                    )
    return copies


def _generate_file_text(rng: Random, num_columns: int) -> str | None:
    choice, lines = rng.choice, ["", "a,b"]
    for _ in range(choice((0, 1, 5, 9, 9))):
        timestamp = r.at(7790 + choice((0, 0.5, 20, 70))).isoformat()
        first_field = choice(
            [timestamp] * 6
            + ["2025-02-30T00:00:00", "2025-03-09 02:00:00", timestamp + "Z", "7"]
        )
        num_values = choice([num_columns] * 50 + [2, 5, num_columns + 1]) - 1
        lines.append(
            ",".join(
                [
                    first_field,
                    *rng.choices(CSV_FIELD_VALUES + ("1", "2") * 6, k=num_values),
                ]
            )
        )
    text = choice(("\n", "\r\n", "\n\n")).join(lines) + choice(("", "\n", "\r\n", "\r"))
    return choice([text] * 20 + [None, "", "\r\n"])
