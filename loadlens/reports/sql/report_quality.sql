WITH judged AS (
    SELECT job_id, pod_name,
        list_count(list_value(*COLUMNS(* EXCLUDE (job_id, pod_name)))) AS stated,
        [p50_latency_us, p90_latency_us, p95_latency_us, p99_latency_us] AS tail
    FROM extract_client_report
),
per_log AS (
    SELECT *, count(pod_name) OVER (PARTITION BY job_id) AS job_logs
    FROM client_jobs
    LEFT JOIN judged USING (job_id)
)
SELECT run_id,
    count(DISTINCT job_id) AS jobs,
    count(pod_name) AS logs,
    count(*) FILTER (stated = 13) AS complete,
    count(*) FILTER (stated BETWEEN 1 AND 12) AS partial,
    count(*) FILTER (stated = 0) AS blank,
    count(*) FILTER (list_count(tail) = 4 AND tail <> list_sort(tail)) AS disordered,
    count(DISTINCT job_id) FILTER (job_logs < n_clients) AS jobs_short,
    count(DISTINCT job_id) FILTER (job_logs > n_clients) AS jobs_surplus
FROM per_log
GROUP BY run_id
