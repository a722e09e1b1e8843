WITH counted AS (
    SELECT *, regexp_extract(pod_name, '(?s)^(.*)-', 1) AS job_name, avg_latency_us > 0 AS is_report
    FROM scan_result_rows
    WHERE job_name <> '' AND row_repetition IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (
        PARTITION BY namespace, run_name, sequence, repetition, pod_name
    )
)
SELECT namespace, run_name, sequence, repetition, job_name,
    (row_number() OVER (
        PARTITION BY namespace, run_name, sequence, repetition ORDER BY min(line_no)
    ) - 1)::INT AS job_no,
    arg_min(mode, line_no) AS mode,
    arg_min(n_clients, line_no) AS n_clients,
    arg_min(n_servers, line_no) AS n_servers,
    count(*) AS pods,
    count(*) FILTER (is_report) AS reports,
    avg(avg_latency_us) FILTER (is_report) / 1000 AS latency_ms,
    sum(throughput_ips) FILTER (is_report) AS throughput_ips,
    max(p99_latency_us) FILTER (is_report) / 1000 AS worst_p99_ms,
    arg_min(envoy_overhead_avg, line_no) AS envoy_overhead_avg,
    arg_min(gpu_util_avg, line_no) AS gpu_util_avg
FROM counted
GROUP BY namespace, run_name, sequence, repetition, job_name
