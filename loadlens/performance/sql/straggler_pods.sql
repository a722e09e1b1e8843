SELECT *, avg_latency_us / median_latency_us AS slowdown
FROM (
    SELECT job_id, pod_name, avg_latency_us,
        count(*) OVER job AS reports,
        median(avg_latency_us::DOUBLE) OVER job AS median_latency_us
    FROM extract_client_report
    WHERE avg_latency_us > 0
    WINDOW job AS (PARTITION BY job_id)
)
WHERE reports >= 3 AND avg_latency_us > 1.5 * median_latency_us
