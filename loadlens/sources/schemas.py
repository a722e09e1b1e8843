"""Schemas of the tables recorded by the load-test harness. Readers never infer a schema."""

SCHEMAS = {
    # One row per harness run.
    "load_runs": """
        run_id bigint, namespace string, started_at timestamp_ntz, repetitions int, start_rep int
    """,
    # One row per sequence in a run, with its phases in order.
    "run_plans": """
        run_id bigint, sequence string, sequence_no int,
        phases array<struct<
            mode string, n_clients int, n_servers int, request_count int, restart_servers boolean
        >>
    """,
    # One row per launched phase.
    "client_jobs": """
        job_id bigint, job_name string, namespace string, run_id bigint, sequence string,
        repetition int, phase_no int, mode string, n_clients int, n_servers int,
        created_at timestamp_ntz
    """,
    # One row per job status poll. Deduplication key: poll_id.
    "job_polls": "poll_id bigint, job_id bigint, ts timestamp_ntz, succeeded int, failed int",
    # One row per poll of the server deployment before a job. Deduplication key: (job_id, ts).
    "replica_polls": "job_id bigint, ts timestamp_ntz, wanted int, available int",
    # One row per pod listed in a poll. Deduplication key: (poll_id, pod_name).
    "pod_snapshots": """
        poll_id bigint, ts timestamp_ntz, namespace string, pod_name string,
        labels map<string, string>, phase string
    """,
    # One row per pod list fetched by a waiting client. Deduplication key: (job_id, pod_name, ts).
    "barrier_replies": "job_id bigint, pod_name string, ts timestamp_ntz, body string",
    # One row per metrics server response in a poll. Deduplication key: (poll_id, measure).
    "metric_responses": """
        poll_id bigint, job_id bigint, measure string, ts timestamp_ntz, http_status int,
        body string
    """,
    # One row per client pod, with its full log. Deduplication key: (job_id, pod_name).
    "pod_logs": "job_id bigint, pod_name string, fetched_at timestamp_ntz, log_text string",
    # One row per scraped sample. A redelivered sample may have a different value.
    "metric_samples": """
        namespace string, metric string, labels map<string, string>, ts timestamp_ntz,
        value double, received_at timestamp_ntz
    """,
    # One row per download of a file from a run directory. Deduplication key: (path, copied_at).
    "result_files": "path string, copied_at timestamp_ntz, content string",
    # Chart label settings for each sequence.
    "sequence_labels": "sequence string, label string, dx int, dy int",
}
