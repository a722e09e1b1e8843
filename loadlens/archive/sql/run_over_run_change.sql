SELECT namespace, run_name, sequence,
    avg_latency_ms_mean AS latency_ms,
    lag(run_name) OVER runs AS previous_run,
    avg_latency_ms_mean / lag(avg_latency_ms_mean) OVER runs - 1 AS latency_change,
    gpu_util_percent_mean - lag(gpu_util_percent_mean) OVER runs AS gpu_change_points
FROM summarise_result_folders
WHERE starts_with(run_name, 'multiseq_') AND avg_latency_ms_mean > 0
WINDOW runs AS (PARTITION BY namespace, sequence ORDER BY run_name)
