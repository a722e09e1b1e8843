SELECT namespace, run_name, sequence,
    count(*) AS repetitions,
    avg(avg_latency_ms) AS avg_latency_ms_mean,
    stddev_samp(avg_latency_ms) AS avg_latency_ms_std,
    avg(gpu_util_percent) AS gpu_util_percent_mean,
    stddev_samp(gpu_util_percent) AS gpu_util_percent_std
FROM repetition_summary
GROUP BY ALL
