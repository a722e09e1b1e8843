WITH valid_jobs AS (
    SELECT job_id
    FROM client_jobs
    JOIN expand_plan USING (run_id, sequence, repetition, phase_no)
    JOIN validate_plans USING (run_id, sequence, phase_no)
    WHERE verdict = 'ok'
)
SELECT run_id, sequence,
    count(*) AS repetitions,
    avg(avg_latency_ms) AS avg_latency_ms_mean,
    stddev_samp(avg_latency_ms) AS avg_latency_ms_std,
    avg(gpu_util_percent) AS gpu_util_percent_mean,
    stddev_samp(gpu_util_percent) AS gpu_util_percent_std
FROM (
    SELECT run_id, sequence, repetition, avg(avg_latency_us) / 1000 AS avg_latency_ms
    FROM collect_client_results
    JOIN valid_jobs USING (job_id)
    GROUP BY ALL
)
JOIN (
    SELECT run_id, sequence, repetition,
        avg(gpu_util) FILTER (isfinite(gpu_util)) * 100 AS gpu_util_percent
    FROM collect_live_metrics
    JOIN valid_jobs USING (job_id)
    GROUP BY ALL
) USING (run_id, sequence, repetition)
GROUP BY ALL
